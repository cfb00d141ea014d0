SELECT pk_vinculo, one.nome_aluno AS aluno_1, other.nome_aluno AS aluno_2, tipo_vinculo
FROM tb_vinculo
JOIN tb_aluno one ON one.pk_aluno = fk_aluno
JOIN tb_aluno other ON other.pk_aluno = fk_aluno_2
WHERE origem = 'tb_vinculo_familiar'
