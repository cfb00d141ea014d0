WITH staff AS (
    SELECT pk_funcionario, nome_funcionario, nome_cargo, salario, carga_horaria_semanal,
           (salario * 100)::HUGEINT AS cents, carga_horaria_semanal::BIGINT AS hours, sum(valor) AS paid
    FROM tb_funcionario
    LEFT JOIN tb_despesa ON fk_funcionario = pk_funcionario AND origem = 'tb_pagamento_funcionario'
    WHERE status_funcionario = 'ativo'
    GROUP BY ALL
)
SELECT * EXCLUDE (cents, hours, paid),
       ((sign(cents) * sign(hours) * ((2 * abs(cents) + abs(hours)) // nullif(2 * abs(hours), 0)))::DECIMAL(30, 0)
        * 0.01)::DECIMAL(12, 2) AS custo_hora,
       coalesce(paid, 0)::DECIMAL(22, 2) AS total_pago_historico
FROM staff
