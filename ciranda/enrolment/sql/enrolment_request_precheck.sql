WITH active AS (
    SELECT fk_aluno, fk_turma, id_unidade
    FROM tb_matricula LEFT JOIN tb_turma ON pk_turma = fk_turma
    WHERE situacao_matricula = 'ativa'
), requests AS (
    SELECT DISTINCT seq, pk_aluno, da_fila, tb_turma.*,
           ((20250801 - strftime(data_nascimento, '%Y%m%d')::INT) // 10000) AS age
    FROM tb_alteracao
    JOIN tb_aluno ON pk_aluno = fk_aluno
    JOIN tb_turma ON pk_turma = fk_turma
    WHERE operacao = 'matricular' AND situacao = 'ativa'
)
SELECT seq, pk_aluno AS fk_aluno, pk_turma AS fk_turma,
       EXISTS (FROM active WHERE active.fk_aluno = pk_aluno) AS ja_ativa,
       age NOT BETWEEN faixa_etaria_inicio AND faixa_etaria_fim - (faixa_etaria_fim <> 14)::INT AS fora_da_faixa,
       (SELECT count(*) FROM active WHERE active.fk_turma = pk_turma) >= capacidade_max AS turma_cheia,
       (SELECT count(*)
        FROM (SELECT id_unidade FROM active
              UNION ALL SELECT id_unidade FROM tb_funcionario WHERE status_funcionario = 'ativo') people
        WHERE people.id_unidade = requests.id_unidade) >= 200 AS limite_unidade,
       da_fila IS NOT TRUE AND EXISTS (
           FROM tb_lista_espera entry WHERE entry.fk_turma = pk_turma AND status_espera = 'aguardando'
       ) AS fura_fila
FROM requests
