WITH absences AS (
    SELECT fk_matricula, count(DISTINCT pk_frequencia) AS missed FROM tb_frequencia WHERE NOT presente GROUP BY ALL
)
SELECT pk_matricula, nome_turma, nome_aluno,
       (sum(coalesce(missed, 0)) OVER (PARTITION BY pk_aluno, pk_turma))::BIGINT AS total_faltas
FROM tb_matricula
JOIN tb_aluno ON pk_aluno = fk_aluno
JOIN tb_turma ON pk_turma = fk_turma
LEFT JOIN absences ON fk_matricula = pk_matricula
QUALIFY situacao_matricula = 'ativa'
