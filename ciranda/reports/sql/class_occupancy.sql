WITH enrolled AS (
    SELECT fk_turma AS pk_turma, count(*) FILTER (situacao_matricula = 'ativa') AS taken FROM tb_matricula GROUP BY ALL
), queued AS (
    SELECT fk_turma AS pk_turma, count(*) FILTER (status_espera = 'aguardando') AS waiting
        FROM tb_lista_espera GROUP BY ALL
)
SELECT pk_turma, nome_turma, turno, faixa_etaria_inicio, faixa_etaria_fim, capacidade_max,
       coalesce(taken, 0) AS alunos_matriculados, capacidade_max - alunos_matriculados AS vagas_disponiveis,
       coalesce(waiting, 0) AS alunos_em_espera
FROM tb_turma
LEFT JOIN enrolled USING (pk_turma)
LEFT JOIN queued USING (pk_turma)
