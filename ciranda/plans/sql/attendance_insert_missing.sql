SELECT DISTINCT ON (fk_matricula, data_aula)
       fk_matricula, data_aula, pk_frequencia, fk_repasse, presente, motivo_falta, data_criacao
FROM tb_frequencia
ORDER BY data_criacao >= '2025-04-01', pk_frequencia
