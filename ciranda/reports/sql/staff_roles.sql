SELECT pk_funcionario, nome_funcionario, nome_cargo, tipo_vinculo, salario, status_funcionario
FROM tb_funcionario
