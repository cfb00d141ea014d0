SELECT pk_despesa, nome_programa, transfer.mes_referencia, valor_repasse, nome_categoria,
       data_despesa AS data_gasto, valor AS valor_gasto, nota_fiscal, expense.descricao AS descricao_gasto
FROM tb_despesa expense
JOIN tb_repasse transfer ON pk_repasse = fk_repasse
WHERE origem = 'tb_gasto' AND nome_categoria IS NOT NULL
