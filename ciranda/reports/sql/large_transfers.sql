SELECT pk_repasse, mes_referencia, nome_programa, valor_repasse, data_repasse
FROM tb_repasse
WHERE valor_repasse > 10000
