SELECT DISTINCT pk_frequencia, nome_aluno, nome_turma, data_aula,
       CASE WHEN presente THEN 'Presente' ELSE 'Ausente' END AS situacao, motivo_falta
FROM tb_frequencia
JOIN tb_matricula ON pk_matricula = fk_matricula
JOIN tb_aluno ON pk_aluno = fk_aluno
JOIN tb_turma ON pk_turma = fk_turma
