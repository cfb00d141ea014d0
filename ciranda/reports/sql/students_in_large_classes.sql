SELECT pk_matricula, nome_aluno, nome_turma, capacidade_max
FROM tb_matricula
JOIN tb_aluno ON pk_aluno = fk_aluno
JOIN tb_turma ON pk_turma = fk_turma AND capacidade_max >= 60
