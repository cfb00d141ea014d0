SELECT pk_alerta, pk_matricula, data_alerta, tipo_alerta, nivel_risco,
       coalesce(list_position(['Baixo', 'Medio', 'Alto', 'Critico'], nivel_risco), 0) AS gravidade,
       nome_aluno, ((20250801 - strftime(data_nascimento, '%Y%m%d')::INT) // 10000) AS idade_aluno,
       nome_turma, nome_funcionario AS responsavel_alerta, nome_cargo, descricao_alerta, status_alerta
FROM tb_alerta
JOIN tb_matricula USING (fk_aluno)
JOIN tb_aluno ON pk_aluno = fk_aluno
JOIN tb_turma ON pk_turma = fk_turma
JOIN tb_funcionario ON pk_funcionario = fk_funcionario
WHERE status_alerta <> 'Resolvido' AND situacao_matricula = 'ativa'
