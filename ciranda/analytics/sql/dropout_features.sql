WITH sessions AS (
    SELECT fk_matricula AS pk_matricula, count(*) AS held, count(*) FILTER (presente) AS attended
    FROM (SELECT DISTINCT * FROM tb_frequencia)
    WHERE data_aula <= '2025-04-30'
    GROUP BY ALL
), alerts AS (
    SELECT fk_aluno, count(*) AS raised, count(*) FILTER (tipo_alerta = 'Evasao Iminente') AS imminent,
           max(list_position(['Baixo', 'Medio', 'Alto', 'Critico'], nivel_risco)) AS worst
    FROM tb_alerta
    WHERE data_alerta <= '2025-04-30'
    GROUP BY ALL
), past AS (
    SELECT fk_aluno, count(*) AS cancelled
    FROM tb_matricula
    WHERE situacao_matricula = 'cancelada' AND data_encerramento <= '2025-04-30'
    GROUP BY ALL
)
SELECT pk_matricula, ((20250430 - strftime(data_nascimento, '%Y%m%d')::INT) // 10000) AS idade,
       coalesce(held, 0) AS total_aulas, coalesce(attended, 0) AS presencas,
       (((2000 * attended + held) // nullif(2 * held, 0))::INT * 0.1)::DECIMAL(4, 1) AS taxa_presenca_pct,
       coalesce(raised, 0) AS alertas, coalesce(imminent, 0) AS alertas_evasao, coalesce(worst, 0) AS nivel_maximo,
       coalesce(cancelled, 0) AS cancelamentos, (situacao_matricula = 'cancelada')::INT AS evadiu
FROM tb_matricula
JOIN tb_aluno ON pk_aluno = fk_aluno
LEFT JOIN sessions USING (pk_matricula)
LEFT JOIN alerts USING (fk_aluno)
LEFT JOIN past USING (fk_aluno)
WHERE data_matricula BETWEEN '2025-01-01' AND '2025-04-30' AND (data_encerramento <= '2025-04-30') IS NOT TRUE
