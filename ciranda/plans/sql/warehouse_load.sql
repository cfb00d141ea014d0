WITH movements AS (
    SELECT spending.* EXCLUDE (mes_referencia), nome_programa, origem = 'tb_gasto' AS is_expense,
           if(is_expense, transfer.mes_referencia, spending.mes_referencia) AS mes_referencia
    FROM tb_despesa spending
    JOIN tb_repasse transfer ON pk_repasse = fk_repasse
    LEFT JOIN tb_funcionario ON pk_funcionario = fk_funcionario
    WHERE year(data_despesa) BETWEEN 2020 AND 2030
      AND (origem = 'tb_gasto' OR (origem = 'tb_pagamento_funcionario' AND pk_funcionario IS NOT NULL))
), enrolments AS (
    FROM tb_matricula SEMI JOIN tb_aluno ON pk_aluno = fk_aluno SEMI JOIN tb_turma ON pk_turma = fk_turma
)
SELECT 'dim_tempo' AS tabela, DATE '2031-01-01' - DATE '2020-01-01' AS registros
UNION ALL SELECT 'dim_aluno', count(pk_aluno) FROM tb_aluno
UNION ALL SELECT 'dim_turma', count(pk_turma) FROM tb_turma
UNION ALL SELECT 'dim_funcionario', count(pk_funcionario) FROM tb_funcionario
UNION ALL SELECT 'dim_programa_social', count(DISTINCT nome_programa) FROM tb_repasse
UNION ALL SELECT 'dim_categoria_gastos', count(DISTINCT nullif(nome_categoria, 'Pagamento de Pessoal')) + 1
    FROM tb_despesa
UNION ALL SELECT 'ft_matricula', count(*) FROM enrolments WHERE year(data_matricula) BETWEEN 2020 AND 2030
UNION ALL SELECT 'ft_frequencia', count(DISTINCT pk_frequencia)
    FROM tb_frequencia JOIN enrolments ON pk_matricula = fk_matricula WHERE year(data_aula) BETWEEN 2020 AND 2030
UNION ALL SELECT 'ft_financeiro', count(*) FROM movements
