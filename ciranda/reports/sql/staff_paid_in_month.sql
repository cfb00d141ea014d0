SELECT pk_funcionario, nome_funcionario, salario, tipo_vinculo
FROM tb_funcionario
SEMI JOIN tb_despesa
    ON fk_funcionario = pk_funcionario AND origem = 'tb_pagamento_funcionario'
   AND mes_referencia = '2025-03' AND situacao = 'pago'
