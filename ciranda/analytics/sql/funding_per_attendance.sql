WITH served AS (
    SELECT pk_repasse, nome_programa, mes_referencia, count(pk_frequencia) AS total_aulas,
           count(*) FILTER (presente) AS presencas, count(DISTINCT fk_aluno) FILTER (presente) AS alunos_atendidos
    FROM tb_repasse
    LEFT JOIN (SELECT DISTINCT * FROM tb_frequencia) ON fk_repasse = pk_repasse
    LEFT JOIN tb_matricula ON pk_matricula = fk_matricula
    GROUP BY ALL
), spent AS (
    SELECT pk_repasse, coalesce(sum(valor), 0) AS total, (total * 100)::HUGEINT AS cents
    FROM tb_repasse
    LEFT JOIN tb_despesa ON fk_repasse = pk_repasse AND origem IN ('tb_gasto', 'tb_pagamento_funcionario')
    GROUP BY pk_repasse
)
SELECT served.*, total::DECIMAL(22, 2) AS total_desembolsado,
       ((sign(cents) * sign(presencas) * ((2 * abs(cents) + abs(presencas))
           // nullif(2 * abs(presencas), 0)))::DECIMAL(30, 0)
        * 0.01)::DECIMAL(22, 2) AS custo_por_presenca
FROM served
JOIN spent USING (pk_repasse)
