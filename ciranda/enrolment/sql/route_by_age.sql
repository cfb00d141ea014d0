WITH waiting AS (
    SELECT pk_lista_espera, fk_aluno, fk_turma, id_unidade,
           ((20250801 - strftime(data_nascimento, '%Y%m%d')::INT) // 10000) AS idade,
           CASE WHEN idade BETWEEN 8 AND 14 THEN least(idade - idade % 2, 12) END AS band_start
    FROM tb_lista_espera
    JOIN tb_aluno ON pk_aluno = fk_aluno
    JOIN tb_turma ON pk_turma = fk_turma
    WHERE status_espera = 'aguardando'
)
SELECT pk_lista_espera, fk_aluno, fk_turma, idade, min(pk_turma) AS turma_destino
FROM waiting
LEFT JOIN tb_turma ON tb_turma.id_unidade = waiting.id_unidade AND status_turma = 'ativa'
    AND faixa_etaria_inicio = band_start AND faixa_etaria_fim = band_start + 2
GROUP BY ALL
