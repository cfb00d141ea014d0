SELECT * EXCLUDE (id_unidade, ano_letivo, status_turma, data_criacao)
FROM tb_turma
WHERE status_turma = 'ativa'
