WITH keyed (tabela, pk) AS (
    SELECT unnest([
        'tb_aluno', 'tb_responsavel', 'tb_turma', 'tb_funcionario', 'tb_matricula', 'tb_lista_espera', 'tb_frequencia',
        'tb_alerta', 'tb_repasse', 'tb_aluno_responsavel', 'tb_vinculo_familiar', 'tb_professor_turma', 'tb_gasto',
        'tb_pagamento_funcionario', 'tb_fatura'
    ]), NULL::BIGINT
    UNION ALL SELECT 'tb_aluno', pk_aluno FROM tb_aluno
    UNION ALL SELECT 'tb_responsavel', pk_responsavel FROM tb_responsavel
    UNION ALL SELECT 'tb_turma', pk_turma FROM tb_turma
    UNION ALL SELECT 'tb_funcionario', pk_funcionario FROM tb_funcionario
    UNION ALL SELECT 'tb_matricula', pk_matricula FROM tb_matricula
    UNION ALL SELECT 'tb_lista_espera', pk_lista_espera FROM tb_lista_espera
    UNION ALL SELECT 'tb_frequencia', pk_frequencia FROM tb_frequencia
    UNION ALL SELECT 'tb_alerta', pk_alerta FROM tb_alerta
    UNION ALL SELECT 'tb_repasse', pk_repasse FROM tb_repasse
    UNION ALL SELECT origem, pk_vinculo FROM tb_vinculo
        WHERE origem IN ('tb_aluno_responsavel', 'tb_vinculo_familiar', 'tb_professor_turma')
    UNION ALL SELECT origem, pk_despesa FROM tb_despesa
        WHERE origem IN ('tb_gasto', 'tb_pagamento_funcionario', 'tb_fatura')
)
SELECT tabela, count(pk) AS registros, count(DISTINCT pk) AS chaves_distintas FROM keyed GROUP BY tabela
