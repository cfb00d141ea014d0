SELECT pk_aluno, printf('CA%06d', pk_aluno) AS codigo_aluno, nome_aluno, nis_aluno, cpf_aluno, sexo, data_nascimento,
       ((20250801 - strftime(data_nascimento, '%Y%m%d')::INT) // 10000) AS idade, raca_cor, situacao_aluno
FROM tb_aluno
