SELECT pk_aluno, nome_aluno, data_nascimento,
       ((20250801 - strftime(data_nascimento, '%Y%m%d')::INT) // 10000) AS idade, raca_cor
FROM tb_aluno
WHERE (situacao_aluno, sexo) = ('ativo', 'Feminino')
