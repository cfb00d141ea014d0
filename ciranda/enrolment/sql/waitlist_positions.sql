SELECT pk_lista_espera, fk_turma, fk_aluno,
       row_number() OVER (PARTITION BY fk_turma ORDER BY data_solicitacao DESC, pk_lista_espera DESC) AS posicao,
       (DATE '2025-08-01' - data_solicitacao)::INT AS dias_espera
FROM tb_lista_espera
JOIN tb_aluno ON pk_aluno = fk_aluno
JOIN tb_turma ON pk_turma = fk_turma
WHERE status_espera = 'aguardando'
