SELECT mes_referencia, tipo_vinculo, count(*) AS qtd_funcionarios, sum(valor)::DECIMAL(22, 2) AS total_folha
FROM tb_despesa
JOIN tb_funcionario ON pk_funcionario = fk_funcionario
WHERE origem = 'tb_pagamento_funcionario'
GROUP BY ALL
