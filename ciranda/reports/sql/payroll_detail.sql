SELECT pk_despesa, payment.mes_referencia, nome_funcionario, nome_cargo, tipo_vinculo, salario AS salario_base,
       valor AS valor_pago_mes, situacao AS status_pagamento, nome_programa AS fonte_do_repasse,
       valor_repasse AS total_repasse_do_mes
FROM tb_despesa payment
JOIN tb_funcionario ON pk_funcionario = fk_funcionario
JOIN tb_repasse ON pk_repasse = fk_repasse
WHERE origem = 'tb_pagamento_funcionario'
