WITH judged AS (
    SELECT origem, pk_despesa, origem = 'tb_pagamento_funcionario' AS payroll, list_sort(list_distinct([
        if(pk_repasse IS NULL, 'repasse', NULL),
        if(valor <= 0, 'valor', NULL),
        if(NOT payroll AND nome_categoria IS NULL, 'categoria', NULL),
        if(payroll AND pk_funcionario IS NULL, 'funcionario', NULL),
        if(payroll AND coalesce(tb_despesa.mes_referencia, '') NOT SIMILAR TO '[0-9]{4}-[0-9]{2}', 'mes', NULL),
        if(payroll AND coalesce(situacao, '') NOT IN ('pendente', 'pago'), 'situacao', NULL)
    ])) AS motivos
    FROM tb_despesa
    LEFT JOIN tb_repasse ON pk_repasse = fk_repasse
    LEFT JOIN tb_funcionario ON pk_funcionario = fk_funcionario
    WHERE origem IN ('tb_gasto', 'tb_pagamento_funcionario')
)
SELECT origem, pk_despesa, len(motivos) = 0 AS aceita, motivos FROM judged
