WITH sessions AS (
    SELECT pk_matricula, pk_turma, nome_turma, nome_aluno,
           count(*) AS total_aulas, count(*) FILTER (presente) AS presencas
    FROM (SELECT DISTINCT * FROM tb_frequencia)
    JOIN tb_matricula ON pk_matricula = fk_matricula AND situacao_matricula = 'ativa'
    JOIN tb_aluno ON pk_aluno = fk_aluno
    JOIN tb_turma ON pk_turma = fk_turma
    WHERE strftime(data_aula, '%Y-%m') = '2025-03'
    GROUP BY ALL
), rated AS (
    SELECT *, (((2000 * presencas + total_aulas) // nullif(2 * total_aulas, 0))::INT * 0.1)::DECIMAL(4, 1) AS taxa_pct
    FROM sessions
)
SELECT *, (rank() OVER (PARTITION BY pk_turma ORDER BY taxa_pct DESC))::INT AS ranking_turma
FROM rated
