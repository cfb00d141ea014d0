WITH statuses (nk_aluno, situacao_aluno, dt_inicio, changed_on) AS (
    SELECT pk_aluno, situacao_aluno, data_criacao::DATE, NULL FROM tb_aluno
    UNION ALL
    SELECT pk_aluno, arg_max(situacao, seq), recebido_em::DATE, recebido_em::DATE
    FROM tb_alteracao
    JOIN tb_aluno ON pk_aluno = fk_aluno AND recebido_em::DATE > data_criacao::DATE
    WHERE operacao = 'alterar_situacao' AND situacao IN ('ativo', 'inativo', 'transferido', 'concluido')
    GROUP BY ALL
), versions AS (
    FROM statuses
    QUALIFY situacao_aluno IS DISTINCT FROM lag(situacao_aluno) OVER (PARTITION BY nk_aluno ORDER BY dt_inicio)
)
SELECT row_number() OVER (ORDER BY changed_on NULLS FIRST, nk_aluno) AS sk_aluno, nk_aluno, situacao_aluno, dt_inicio,
       lead(dt_inicio) OVER (PARTITION BY nk_aluno ORDER BY dt_inicio) AS dt_fim, dt_fim IS NULL AS fl_atual
FROM versions
