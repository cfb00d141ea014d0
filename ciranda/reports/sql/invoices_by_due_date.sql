SELECT pk_despesa, descricao, nome_categoria, valor AS valor_fatura, data_despesa AS data_vencimento,
       situacao AS status_fatura, rank() OVER (ORDER BY data_despesa) AS posicao
FROM tb_despesa
WHERE origem = 'tb_fatura' AND nome_categoria IS NOT NULL
