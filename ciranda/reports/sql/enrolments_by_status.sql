SELECT pk_turma, nome_turma, situacao_matricula, count(*) AS qtd_alunos
FROM tb_matricula
JOIN tb_turma ON pk_turma = fk_turma
GROUP BY ALL
