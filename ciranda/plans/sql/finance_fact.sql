WITH movements AS (
    SELECT spending.* EXCLUDE (mes_referencia), nome_programa, origem = 'tb_gasto' AS is_expense,
           if(is_expense, transfer.mes_referencia, spending.mes_referencia) AS mes_referencia
    FROM tb_despesa spending
    JOIN tb_repasse transfer ON pk_repasse = fk_repasse
    LEFT JOIN tb_funcionario ON pk_funcionario = fk_funcionario
    WHERE year(data_despesa) BETWEEN 2020 AND 2030
      AND (origem = 'tb_gasto' OR (origem = 'tb_pagamento_funcionario' AND pk_funcionario IS NOT NULL))
)
SELECT if(is_expense, 'gasto', 'pagamento') AS tipo_movimento, pk_despesa AS nk_movimento,
       strftime(data_despesa, '%Y%m%d')::INT AS sk_tempo, fk_repasse AS nk_repasse, nome_programa,
       if(is_expense, nome_categoria, 'Pagamento de Pessoal') AS nome_categoria,
       if(is_expense, NULL, fk_funcionario) AS nk_funcionario, valor AS valor_movimento, mes_referencia
FROM movements
