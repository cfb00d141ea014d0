WITH statuses (nk_aluno, situacao_aluno, dt_inicio, changed_on) AS (
    SELECT pk_aluno, situacao_aluno, data_criacao::DATE, NULL FROM tb_aluno
    UNION ALL
    SELECT pk_aluno, arg_max(situacao, seq), recebido_em::DATE, recebido_em::DATE
    FROM tb_alteracao
    JOIN tb_aluno ON pk_aluno = fk_aluno AND recebido_em::DATE > data_criacao::DATE
    WHERE operacao = 'alterar_situacao' AND situacao IN ('ativo', 'inativo', 'transferido', 'concluido')
    GROUP BY ALL
), changes AS (
    FROM statuses
    QUALIFY situacao_aluno IS DISTINCT FROM lag(situacao_aluno) OVER (PARTITION BY nk_aluno ORDER BY dt_inicio)
), versions AS (
    SELECT *, row_number() OVER (ORDER BY changed_on NULLS FIRST, nk_aluno) AS sk_aluno,
           dt_inicio = max(dt_inicio) OVER (PARTITION BY nk_aluno) AS fl_atual,
           arg_max(situacao_aluno, dt_inicio) OVER (PARTITION BY nk_aluno) AS situacao_atual
    FROM changes
), enrolments AS (
    SELECT pk_matricula, fk_aluno, data_matricula, data_nascimento,
           greatest(tb_matricula.data_criacao, tb_aluno.data_criacao, tb_turma.data_criacao)::DATE AS ready
    FROM tb_matricula
    JOIN tb_aluno ON pk_aluno = fk_aluno
    JOIN tb_turma ON pk_turma = fk_turma
), facts (tabela, chave, data_carga, own_date, fk_aluno, data_nascimento) AS (
    SELECT 'ft_matricula', pk_matricula, ready, data_matricula, fk_aluno, data_nascimento FROM enrolments
    UNION
    SELECT 'ft_frequencia', pk_frequencia, greatest(ready, data_criacao::DATE), data_aula, fk_aluno, data_nascimento
    FROM tb_frequencia
    JOIN enrolments ON pk_matricula = fk_matricula
), tied AS (
    SELECT *, (strftime(dt_inicio, '%Y%m%d')::INT - strftime(data_nascimento, '%Y%m%d')::INT) // 10000 AS age
    FROM facts
    ASOF JOIN versions ON fk_aluno = nk_aluno AND data_carga >= dt_inicio
    WHERE year(own_date) BETWEEN 2020 AND 2030
)
SELECT tabela, chave, data_carga, sk_aluno, nk_aluno, dt_inicio, situacao_aluno,
       CASE WHEN age IN (8, 9) THEN '8-10' WHEN age IN (10, 11) THEN '10-12' WHEN age IN (12, 13, 14) THEN '12-14'
            ELSE 'Fora da faixa' END AS faixa_etaria,
       fl_atual, situacao_atual
FROM tied
