SELECT DISTINCT pk_frequencia, nome_aluno, data_aula, presente, motivo_falta
FROM tb_frequencia
JOIN tb_matricula ON pk_matricula = fk_matricula
JOIN tb_aluno ON pk_aluno = fk_aluno
WHERE strftime(data_aula, '%Y-%m') = '2025-03' AND NOT presente AND motivo_falta IS NOT NULL
