SELECT pk_alerta, nome_aluno, alert.* EXCLUDE (pk_alerta, fk_aluno, fk_funcionario, data_resolucao, data_criacao)
FROM tb_alerta alert
JOIN tb_aluno ON pk_aluno = fk_aluno
WHERE nivel_risco IN ('Alto', 'Critico') AND status_alerta <> 'Resolvido'
