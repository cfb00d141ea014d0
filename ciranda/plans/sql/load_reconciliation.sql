WITH movements AS (
    SELECT spending.* EXCLUDE (mes_referencia), nome_programa, origem = 'tb_gasto' AS is_expense,
           if(is_expense, transfer.mes_referencia, spending.mes_referencia) AS mes_referencia
    FROM tb_despesa spending
    JOIN tb_repasse transfer ON pk_repasse = fk_repasse
    LEFT JOIN tb_funcionario ON pk_funcionario = fk_funcionario
    WHERE year(data_despesa) BETWEEN 2020 AND 2030
      AND (origem = 'tb_gasto' OR (origem = 'tb_pagamento_funcionario' AND pk_funcionario IS NOT NULL))
), sides AS (
    SELECT 'OLTP' AS side, sum(valor) FILTER (origem = 'tb_gasto') AS expenses,
           sum(valor) FILTER (origem = 'tb_pagamento_funcionario') AS payroll, expenses + payroll AS whole
    FROM tb_despesa
    UNION ALL
    SELECT 'OLAP', sum(valor) FILTER (is_expense), sum(valor) FILTER (NOT is_expense), sum(valor) FROM movements
)
SELECT side || unnest([' gastos', ' pagamentos', ' total']) AS origem,
       unnest([expenses, payroll, whole])::DECIMAL(22, 2) AS total
FROM sides
