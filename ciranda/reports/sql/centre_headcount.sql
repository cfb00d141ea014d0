WITH people AS (
    SELECT id_unidade, situacao_matricula = 'ativa' AS student, false AS staff
    FROM tb_turma LEFT JOIN tb_matricula ON fk_turma = pk_turma
    UNION ALL
    SELECT id_unidade, false, status_funcionario = 'ativo' FROM tb_funcionario
)
SELECT id_unidade, count(*) FILTER (student) AS total_alunos_ativos,
       count(*) FILTER (staff) AS total_funcionarios_ativos, count(*) FILTER (student OR staff) AS total_pessoas
FROM people
GROUP BY ALL
