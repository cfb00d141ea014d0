SELECT DISTINCT pk_aluno, nome_aluno, situacao_aluno
FROM tb_frequencia
JOIN tb_matricula ON pk_matricula = fk_matricula
JOIN tb_aluno ON pk_aluno = fk_aluno
WHERE NOT presente
