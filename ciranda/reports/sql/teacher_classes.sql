SELECT pk_funcionario, nome_funcionario, nome_cargo, string_agg(nome_turma, ', ' ORDER BY nome_turma) AS turmas
FROM (SELECT DISTINCT fk_funcionario, fk_turma FROM tb_vinculo WHERE origem = 'tb_professor_turma')
JOIN tb_funcionario ON pk_funcionario = fk_funcionario
JOIN tb_turma ON pk_turma = fk_turma
GROUP BY ALL
