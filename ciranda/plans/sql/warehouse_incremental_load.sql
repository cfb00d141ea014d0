-- A candidate can be loaded once it and all the rows that it needs have been entered.
WITH enrolments AS (
    SELECT pk_matricula, data_matricula,
           [tb_matricula.data_criacao, tb_aluno.data_criacao, tb_turma.data_criacao] AS entered
    FROM tb_matricula
    LEFT JOIN tb_aluno ON pk_aluno = fk_aluno
    LEFT JOIN tb_turma ON pk_turma = fk_turma
), candidates (tabela, own_date, entered) AS (
    SELECT 'ft_matricula', data_matricula, entered FROM enrolments
    UNION ALL
    SELECT 'ft_frequencia', data_aula, coalesce(entered, [NULL]) || [data_criacao]
    FROM (SELECT DISTINCT * FROM tb_frequencia) LEFT JOIN enrolments ON pk_matricula = fk_matricula
    UNION ALL
    SELECT 'ft_financeiro', data_despesa,
           [tb_despesa.data_criacao, tb_repasse.data_criacao]
               || if(origem = 'tb_gasto', [], [tb_funcionario.data_criacao])
    FROM tb_despesa
    LEFT JOIN tb_repasse ON pk_repasse = fk_repasse
    LEFT JOIN tb_funcionario ON pk_funcionario = fk_funcionario
    WHERE origem IN ('tb_gasto', 'tb_pagamento_funcionario')
), timed AS (
    SELECT tabela, strftime(own_date, '%Y-%m') AS mes,
           if(list_count(entered) = len(entered) AND year(own_date) BETWEEN 2020 AND 2030, list_max(entered), NULL)
               AS ready
    FROM candidates
)
SELECT tabela, mes, count(*) FILTER (ready < '2025-04-01') AS primeira_carga,
       count(*) FILTER (ready >= '2025-04-01') AS segunda_carga, count(*) FILTER (ready IS NULL) AS rejeitadas
FROM timed
GROUP BY ALL
