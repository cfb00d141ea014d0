SELECT unnest(['Gastos operacionais', 'Pagamentos de pessoal', 'TOTAL DESEMBOLSADO']) AS categoria,
       unnest([expenses, payroll, expenses + payroll])::DECIMAL(22, 2) AS total
FROM (
    SELECT sum(valor) FILTER (origem = 'tb_gasto') AS expenses,
           sum(valor) FILTER (origem = 'tb_pagamento_funcionario') AS payroll
    FROM tb_despesa
)
