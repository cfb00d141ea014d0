WITH sessions AS (
    SELECT pk_aluno, nome_aluno, count(*) AS total_aulas, count(*) FILTER (presente) AS presencas,
           count(*) FILTER (NOT presente) AS ausencias
    FROM (SELECT DISTINCT * FROM tb_frequencia)
    JOIN tb_matricula ON pk_matricula = fk_matricula
    JOIN tb_aluno ON pk_aluno = fk_aluno
    WHERE strftime(data_aula, '%Y-%m') = '2025-03'
    GROUP BY ALL
)
SELECT *, (((2000 * presencas + total_aulas) // nullif(2 * total_aulas, 0))::INT * 0.1)::DECIMAL(4, 1)
    AS taxa_presenca_pct,
       CASE WHEN taxa_presenca_pct < 75 THEN 'RISCO DE EVASAO' ELSE 'Regular' END AS situacao_frequencia
FROM sessions
