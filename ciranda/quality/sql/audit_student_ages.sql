SELECT pk_aluno, data_nascimento, data_criacao::DATE AS data_cadastro,
       (strftime(data_criacao, '%Y%m%d')::INT - strftime(data_nascimento, '%Y%m%d')::INT) // 10000 AS idade
FROM tb_aluno
WHERE idade NOT BETWEEN 8 AND 14
