WITH phones AS (
    SELECT pk_responsavel, entry.valor_contato AS phone
    FROM (SELECT pk_responsavel, unnest(contatos) AS entry FROM tb_responsavel)
    WHERE entry.tipo_contato = 'telefone' AND entry.principal
), sessions AS (
    SELECT fk_matricula, count(*) AS held, count(*) FILTER (presente) AS attended
    FROM (SELECT DISTINCT * FROM tb_frequencia)
    WHERE strftime(data_aula, '%Y-%m') = '2025-03'
    GROUP BY ALL
)
SELECT pk_matricula, printf('CA%06d', pk_aluno) AS codigo_aluno, nome_aluno,
       ((20250801 - strftime(data_nascimento, '%Y%m%d')::INT) // 10000) AS idade,
       sexo, raca_cor, nome_turma, turno, nome_responsavel, parentesco,
       coalesce(phone, 'Nao informado') AS telefone_responsavel,
       coalesce((((2000 * attended + held) // nullif(2 * held, 0))::INT * 0.1)::DECIMAL(4, 1) || '%',
                'Sem registros') AS taxa_presenca_marco
FROM tb_matricula enrolment
JOIN tb_aluno ON pk_aluno = enrolment.fk_aluno
JOIN tb_turma ON pk_turma = enrolment.fk_turma
JOIN tb_vinculo link ON link.fk_aluno = pk_aluno AND origem = 'tb_aluno_responsavel' AND responsavel_legal
JOIN tb_responsavel ON pk_responsavel = fk_responsavel
LEFT JOIN phones USING (pk_responsavel)
LEFT JOIN sessions ON fk_matricula = pk_matricula
WHERE situacao_matricula = 'ativa'
