SELECT pk_vinculo, fk_aluno, tipo_vinculo
FROM tb_vinculo
WHERE origem = 'tb_vinculo_familiar' AND fk_aluno = fk_aluno_2
