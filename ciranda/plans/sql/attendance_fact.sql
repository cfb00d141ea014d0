WITH teachers AS (
    SELECT fk_turma AS pk_turma, min(fk_funcionario) AS lowest_link
    FROM tb_vinculo
    WHERE origem = 'tb_professor_turma'
    GROUP BY ALL
)
SELECT pk_frequencia AS nk_frequencia, pk_matricula AS nk_matricula, strftime(data_aula, '%Y%m%d')::INT AS sk_tempo,
       pk_aluno AS nk_aluno, pk_turma AS nk_turma,
       coalesce(pk_funcionario, (SELECT min(pk_funcionario) FROM tb_funcionario)) AS nk_funcionario,
       presente::INT AS presente, 1 - presente::INT AS ausente, motivo_falta,
       strftime(data_aula, '%Y-%m') AS mes_referencia
FROM (SELECT DISTINCT * FROM tb_frequencia)
JOIN tb_matricula ON pk_matricula = fk_matricula
JOIN tb_aluno ON pk_aluno = fk_aluno
JOIN tb_turma ON pk_turma = fk_turma
LEFT JOIN teachers USING (pk_turma)
LEFT JOIN tb_funcionario ON pk_funcionario = lowest_link
WHERE year(data_aula) BETWEEN 2020 AND 2030
