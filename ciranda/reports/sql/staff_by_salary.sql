SELECT pk_funcionario, nome_funcionario, nome_cargo, salario, tipo_vinculo, data_admissao,
       rank() OVER (ORDER BY salario DESC, nome_funcionario) AS posicao
FROM tb_funcionario
