SELECT pk_funcionario, nome_funcionario, salario, carga_horaria_semanal, data_admissao
FROM tb_funcionario
WHERE (status_funcionario, tipo_vinculo) = ('ativo', 'CLT') AND salario > 3000
