WITH loaded AS (
    SELECT *, if(data_criacao < '2025-04-01', DATE '2025-04-01', DATE '2025-08-01') AS dt_inicio,
           (strftime(dt_inicio, '%Y%m%d')::INT - strftime(data_nascimento, '%Y%m%d')::INT) // 10000 AS age
    FROM tb_aluno
)
SELECT row_number() OVER (ORDER BY dt_inicio, pk_aluno) AS sk_aluno, pk_aluno AS nk_aluno,
       printf('CA%06d', pk_aluno) AS codigo_aluno, nome_aluno, sexo, raca_cor,
       CASE WHEN age IN (8, 9) THEN '8-10' WHEN age IN (10, 11) THEN '10-12' WHEN age IN (12, 13, 14) THEN '12-14'
            ELSE 'Fora da faixa' END AS faixa_etaria,
       situacao_aluno, dt_inicio, NULL::DATE AS dt_fim, true AS fl_atual
FROM loaded
