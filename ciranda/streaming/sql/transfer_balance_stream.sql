SELECT pk_repasse, count(*) AS movimentos, sum(valor)::DECIMAL(22, 2) AS total_desembolsado,
       (valor_repasse - sum(valor))::DECIMAL(22, 2) AS saldo_disponivel, saldo_disponivel < 0 AS estourado
FROM tb_despesa
JOIN tb_repasse ON pk_repasse = fk_repasse
WHERE origem IN ('tb_gasto', 'tb_pagamento_funcionario')
GROUP BY pk_repasse, valor_repasse
