WITH sessions AS (
    SELECT pk_aluno, strftime(data_aula, '%Y-%m') AS mes_referencia,
           count(*) AS total_aulas, count(*) FILTER (presente) AS presencas
    FROM (SELECT DISTINCT * FROM tb_frequencia)
    JOIN tb_matricula ON pk_matricula = fk_matricula
    JOIN tb_aluno ON pk_aluno = fk_aluno
    GROUP BY ALL
)
SELECT *, (((2000 * presencas + total_aulas) // nullif(2 * total_aulas, 0))::INT * 0.1)::DECIMAL(4, 1)
    AS taxa_presenca_pct,
       (taxa_presenca_pct < 75)::INT AS fl_risco_evasao
FROM sessions
