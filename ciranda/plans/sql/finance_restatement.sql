WITH corrections AS (
    SELECT if(operacao = 'corrigir_gasto', 'tb_gasto', 'tb_pagamento_funcionario') AS origem, fk_despesa AS pk_despesa,
           arg_max(valor, seq) AS amount, arg_max(data_informada, seq) FILTER (data_informada IS NOT NULL) AS day
    FROM tb_alteracao
    WHERE operacao IN ('corrigir_gasto', 'corrigir_pagamento') AND valor > 0
    GROUP BY ALL
), movements AS (
    SELECT origem = 'tb_gasto' AS is_expense, nome_programa,
           if(is_expense, transfer.mes_referencia, spending.mes_referencia) AS mes_referencia,
           if(year(data_despesa) BETWEEN 2020 AND 2030, valor, NULL) AS earlier, coalesce(amount, valor) AS later
    FROM tb_despesa spending
    JOIN tb_repasse transfer ON pk_repasse = fk_repasse
    LEFT JOIN tb_funcionario ON pk_funcionario = fk_funcionario
    LEFT JOIN corrections USING (origem, pk_despesa)
    WHERE (year(data_despesa) BETWEEN 2020 AND 2030 OR year(day) BETWEEN 2020 AND 2030)
      AND (origem = 'tb_gasto' OR (origem = 'tb_pagamento_funcionario' AND pk_funcionario IS NOT NULL))
)
SELECT mes_referencia, nome_programa, coalesce(sum(later) FILTER (is_expense), 0) AS total_gastos,
       coalesce(sum(later) FILTER (NOT is_expense), 0) AS total_pagamentos, sum(later) AS total_desembolsado,
       coalesce(sum(earlier), 0) AS total_anterior, total_desembolsado - total_anterior AS diferenca,
       count(*) FILTER (earlier IS DISTINCT FROM later) AS movimentos_alterados
FROM movements
GROUP BY mes_referencia, nome_programa
