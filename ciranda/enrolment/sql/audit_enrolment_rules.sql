WITH active AS (
    SELECT *, ((20250801 - strftime(data_nascimento, '%Y%m%d')::INT) // 10000) AS age
    FROM tb_matricula
    LEFT JOIN tb_turma ON pk_turma = fk_turma
    LEFT JOIN tb_aluno ON pk_aluno = fk_aluno
    WHERE situacao_matricula = 'ativa'
), counted (regra, chave, allowed) AS (
    SELECT 'matricula_unica', fk_aluno, 1 FROM active
    UNION ALL SELECT 'capacidade', pk_turma, capacidade_max FROM active
    UNION ALL SELECT 'limite_unidade', id_unidade, 200 FROM active
    UNION ALL SELECT 'limite_unidade', id_unidade, 200 FROM tb_funcionario WHERE status_funcionario = 'ativo'
    UNION ALL SELECT 'limite_fila', id_unidade, 40
        FROM tb_lista_espera JOIN tb_turma ON pk_turma = fk_turma WHERE status_espera = 'aguardando'
)
SELECT regra, chave, count(*) AS valor FROM counted WHERE chave IS NOT NULL GROUP BY ALL HAVING valor > max(allowed)
UNION ALL
SELECT 'faixa_etaria', pk_matricula, age
FROM active
WHERE age NOT BETWEEN faixa_etaria_inicio AND faixa_etaria_fim - (faixa_etaria_fim <> 14)::INT
