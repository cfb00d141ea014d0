SELECT pk_aluno, nome_aluno, data_nascimento,
       ((20250801 - strftime(data_nascimento, '%Y%m%d')::INT) // 10000) AS idade, situacao_aluno,
       rank() OVER (ORDER BY data_nascimento DESC) AS posicao
FROM tb_aluno
