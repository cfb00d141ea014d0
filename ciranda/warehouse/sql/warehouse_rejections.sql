WITH enrolments AS (
    SELECT pk_matricula, data_matricula,
           CASE WHEN pk_aluno IS NULL THEN 'aluno_desconhecido' WHEN pk_turma IS NULL THEN 'turma_desconhecida' END
               AS gap
    FROM tb_matricula
    LEFT JOIN tb_aluno ON pk_aluno = fk_aluno
    LEFT JOIN tb_turma ON pk_turma = fk_turma
), candidates (tabela, own_date, gap, amount) AS (
    SELECT 'ft_matricula', data_matricula, gap, NULL FROM enrolments
    UNION ALL
    SELECT 'ft_frequencia', data_aula, if(pk_matricula IS NULL, 'matricula_desconhecida', gap), NULL
    FROM (SELECT DISTINCT * FROM tb_frequencia) LEFT JOIN enrolments ON pk_matricula = fk_matricula
    UNION ALL
    SELECT 'ft_financeiro', data_despesa,
           CASE WHEN pk_repasse IS NULL THEN 'repasse_desconhecido'
                WHEN origem <> 'tb_gasto' AND pk_funcionario IS NULL THEN 'funcionario_desconhecido' END,
           valor
    FROM tb_despesa
    LEFT JOIN tb_repasse ON pk_repasse = fk_repasse
    LEFT JOIN tb_funcionario ON pk_funcionario = fk_funcionario
    WHERE origem IN ('tb_gasto', 'tb_pagamento_funcionario')
)
SELECT tabela, coalesce(gap, 'fora_do_calendario') AS motivo, count(*) AS registros, sum(amount)::DECIMAL(22, 2)
    AS valor
FROM candidates
WHERE gap IS NOT NULL OR year(own_date) NOT BETWEEN 2020 AND 2030
GROUP BY ALL
