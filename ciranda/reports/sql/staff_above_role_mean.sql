WITH roles AS (
    SELECT nome_cargo, sum(salario) AS total, (total * 1000000)::HUGEINT AS millionths, count(*) AS size
    FROM tb_funcionario
    GROUP BY nome_cargo
)
SELECT pk_funcionario, nome_funcionario, nome_cargo, salario,
       ((sign(millionths) * sign(size) * ((2 * abs(millionths) + abs(size))
           // nullif(2 * abs(size), 0)))::DECIMAL(30, 0)
        * 0.000001)::DECIMAL(16, 6) AS media_salario_cargo
FROM tb_funcionario
JOIN roles USING (nome_cargo)
WHERE salario * size > total
