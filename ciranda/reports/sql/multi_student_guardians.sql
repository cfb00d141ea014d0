SELECT pk_responsavel, nome_responsavel, count(DISTINCT fk_aluno) AS qtd_alunos_vinculados
FROM tb_vinculo
JOIN tb_responsavel ON pk_responsavel = fk_responsavel
WHERE origem = 'tb_aluno_responsavel'
GROUP BY ALL
HAVING qtd_alunos_vinculados > 1
