WITH pointers (tabela, chave, coluna, valor) AS (
    SELECT 'tb_matricula', pk_matricula, unnest(['fk_aluno', 'fk_turma']), unnest([fk_aluno, fk_turma])
        FROM tb_matricula
    UNION SELECT 'tb_lista_espera', pk_lista_espera, unnest(['fk_aluno', 'fk_turma']), unnest([fk_aluno, fk_turma])
        FROM tb_lista_espera
    UNION SELECT 'tb_frequencia', pk_frequencia, unnest(['fk_matricula', 'fk_repasse']),
        unnest([fk_matricula, fk_repasse]) FROM tb_frequencia
    UNION SELECT 'tb_alerta', pk_alerta, unnest(['fk_aluno', 'fk_funcionario']), unnest([fk_aluno, fk_funcionario])
        FROM tb_alerta
    UNION SELECT origem, pk_vinculo, unnest(['fk_aluno', 'fk_responsavel']), unnest([fk_aluno, fk_responsavel])
        FROM tb_vinculo WHERE origem = 'tb_aluno_responsavel'
    UNION SELECT origem, pk_vinculo, unnest(['fk_aluno', 'fk_aluno_2']), unnest([fk_aluno, fk_aluno_2])
        FROM tb_vinculo WHERE origem = 'tb_vinculo_familiar'
    UNION SELECT origem, pk_vinculo, unnest(['fk_funcionario', 'fk_turma']), unnest([fk_funcionario, fk_turma])
        FROM tb_vinculo WHERE origem = 'tb_professor_turma'
    UNION SELECT origem, pk_despesa, 'fk_repasse', fk_repasse FROM tb_despesa WHERE origem = 'tb_gasto'
    UNION SELECT origem, pk_despesa, unnest(['fk_funcionario', 'fk_repasse']), unnest([fk_funcionario, fk_repasse])
        FROM tb_despesa WHERE origem = 'tb_pagamento_funcionario'
), targets (coluna, valor) AS (
    SELECT unnest(['fk_aluno', 'fk_aluno_2']), pk_aluno FROM tb_aluno
    UNION ALL SELECT 'fk_responsavel', pk_responsavel FROM tb_responsavel
    UNION ALL SELECT 'fk_turma', pk_turma FROM tb_turma
    UNION ALL SELECT 'fk_funcionario', pk_funcionario FROM tb_funcionario
    UNION ALL SELECT 'fk_matricula', pk_matricula FROM tb_matricula
    UNION ALL SELECT 'fk_repasse', pk_repasse FROM tb_repasse
)
SELECT * FROM pointers ANTI JOIN targets USING (coluna, valor) WHERE valor IS NOT NULL
