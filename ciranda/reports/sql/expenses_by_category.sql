WITH categories AS (
    SELECT nome_categoria, count(*) AS size, sum(valor) AS total, (total * 1000000)::HUGEINT AS millionths
    FROM tb_despesa
    WHERE origem = 'tb_gasto' AND nome_categoria IS NOT NULL
    GROUP BY nome_categoria
)
SELECT nome_categoria, size AS qtd_lancamentos, total::DECIMAL(22, 2) AS total_gasto,
       ((sign(millionths) * sign(size) * ((2 * abs(millionths) + abs(size))
           // nullif(2 * abs(size), 0)))::DECIMAL(30, 0)
        * 0.000001)::DECIMAL(16, 6) AS media_por_lancamento
FROM categories
