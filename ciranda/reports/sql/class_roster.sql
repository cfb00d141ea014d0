SELECT pk_matricula, nome_aluno, ((20250801 - strftime(data_nascimento, '%Y%m%d')::INT) // 10000) AS idade,
       data_matricula, situacao_matricula
FROM tb_matricula
JOIN tb_aluno ON pk_aluno = fk_aluno
WHERE (fk_turma, situacao_matricula) = (3, 'ativa')
