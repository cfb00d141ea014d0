WITH corrections AS (
    SELECT replace(operacao, 'corrigir_', '') AS tipo_movimento, fk_despesa AS nk_movimento,
           valor AS corrected, data_informada
    FROM tb_alteracao
    WHERE operacao IN ('corrigir_gasto', 'corrigir_pagamento') AND valor > 0
    QUALIFY row_number() OVER (PARTITION BY operacao, fk_despesa ORDER BY seq DESC) = 1
), movements AS (
    SELECT if(origem = 'tb_gasto', 'gasto', 'pagamento') AS tipo_movimento, pk_despesa AS nk_movimento,
           data_despesa, valor, data_criacao < '2025-07-01' AS known
    FROM tb_despesa
    WHERE origem IN ('tb_gasto', 'tb_pagamento_funcionario')
)
SELECT tipo_movimento, nk_movimento,
       strftime(if(known, data_despesa, coalesce(data_informada, data_despesa)), '%Y%m%d')::INT AS sk_tempo,
       coalesce(corrected, valor) AS valor_movimento,
       CASE WHEN NOT known THEN 'inserido' WHEN corrected <> valor THEN 'atualizado' ELSE 'mantido' END AS acao
FROM movements
LEFT JOIN corrections USING (tipo_movimento, nk_movimento)
