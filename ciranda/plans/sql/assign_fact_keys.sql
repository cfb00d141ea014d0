SELECT nk_frequencia, row_number() OVER (ORDER BY carga, nk_frequencia) AS pk_ft_frequencia, carga
FROM (SELECT DISTINCT pk_frequencia AS nk_frequencia, if(data_aula < '2025-04-01', 1, 2) AS carga FROM tb_frequencia)
