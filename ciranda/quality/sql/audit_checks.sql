WITH verdicts (tabela, chave, coluna, holds) AS (
    SELECT 'tb_aluno', pk_aluno, 'nis_aluno', nis_aluno SIMILAR TO '\d{11}' FROM tb_aluno
    UNION ALL SELECT 'tb_aluno', pk_aluno, 'cpf_aluno', cpf_aluno SIMILAR TO '\d{11}' FROM tb_aluno
    UNION ALL SELECT 'tb_responsavel', pk_responsavel, 'cpf_responsavel', cpf_responsavel SIMILAR TO '\d{11}'
        FROM tb_responsavel
    UNION ALL SELECT 'tb_turma', pk_turma, 'capacidade_max', capacidade_max > 0 FROM tb_turma
    UNION ALL SELECT 'tb_turma', pk_turma, 'faixa_etaria_inicio', faixa_etaria_inicio >= 8 FROM tb_turma
    UNION ALL SELECT 'tb_turma', pk_turma, 'faixa_etaria_fim', faixa_etaria_fim <= 14 FROM tb_turma
    UNION ALL SELECT 'tb_funcionario', pk_funcionario, 'cpf_funcionario', cpf_funcionario SIMILAR TO '\d{11}'
        FROM tb_funcionario
    UNION ALL SELECT 'tb_funcionario', pk_funcionario, 'salario', salario > 0 FROM tb_funcionario
    UNION ALL SELECT 'tb_funcionario', pk_funcionario, 'carga_horaria_semanal', carga_horaria_semanal > 0
        FROM tb_funcionario
    UNION ALL SELECT 'tb_funcionario', pk_funcionario, 'jornada.hora_saida', shift.hora_saida > shift.hora_entrada
        FROM (SELECT pk_funcionario, unnest(jornada) AS shift FROM tb_funcionario)
    UNION ALL SELECT 'tb_repasse', pk_repasse, 'valor_repasse', valor_repasse > 0 FROM tb_repasse
    UNION ALL SELECT 'tb_repasse', pk_repasse, 'mes_referencia', mes_referencia SIMILAR TO '\d{4}-\d\d' FROM tb_repasse
    UNION ALL SELECT origem, pk_despesa, 'mes_referencia', mes_referencia SIMILAR TO '\d{4}-\d\d'
        FROM tb_despesa WHERE origem = 'tb_pagamento_funcionario'
    UNION ALL SELECT origem, pk_despesa, 'valor', valor > 0
        FROM tb_despesa WHERE origem IN ('tb_gasto', 'tb_pagamento_funcionario', 'tb_fatura')
)
SELECT DISTINCT tabela, chave, coluna FROM verdicts WHERE NOT holds
