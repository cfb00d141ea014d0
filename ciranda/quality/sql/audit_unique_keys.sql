WITH keyed (tabela, colunas, pk, parts) AS (
    SELECT 'tb_aluno', 'nis_aluno', pk_aluno, [nis_aluno] FROM tb_aluno
    UNION ALL SELECT 'tb_aluno', 'cpf_aluno', pk_aluno, [cpf_aluno] FROM tb_aluno
    UNION ALL SELECT 'tb_responsavel', 'cpf_responsavel', pk_responsavel, [cpf_responsavel] FROM tb_responsavel
    UNION ALL SELECT 'tb_turma', 'nome_turma,ano_letivo', pk_turma, [nome_turma, ano_letivo::TEXT] FROM tb_turma
    UNION ALL SELECT 'tb_funcionario', 'cpf_funcionario', pk_funcionario, [cpf_funcionario] FROM tb_funcionario
    UNION ALL SELECT origem, 'fk_aluno,fk_responsavel', pk_vinculo, [fk_aluno, fk_responsavel]::TEXT[]
        FROM tb_vinculo WHERE origem = 'tb_aluno_responsavel'
    UNION ALL SELECT origem, 'fk_aluno,fk_aluno_2', pk_vinculo, [fk_aluno, fk_aluno_2]::TEXT[]
        FROM tb_vinculo WHERE origem = 'tb_vinculo_familiar'
    UNION ALL SELECT origem, 'fk_funcionario,fk_turma', pk_vinculo, [fk_funcionario, fk_turma]::TEXT[]
        FROM tb_vinculo WHERE origem = 'tb_professor_turma'
    UNION ALL SELECT 'tb_matricula', 'fk_aluno,fk_turma,data_matricula', pk_matricula,
        [fk_aluno::TEXT, fk_turma::TEXT, data_matricula::TEXT] FROM tb_matricula
    UNION ALL SELECT 'tb_lista_espera', 'fk_aluno,fk_turma', pk_lista_espera, [fk_aluno, fk_turma]::TEXT[]
        FROM tb_lista_espera
    UNION ALL SELECT 'tb_frequencia', 'fk_matricula,data_aula', pk_frequencia, [fk_matricula::TEXT, data_aula::TEXT]
        FROM tb_frequencia
    UNION ALL SELECT 'tb_alerta', 'fk_aluno,tipo_alerta,data_alerta', pk_alerta,
        [fk_aluno::TEXT, tipo_alerta, data_alerta::TEXT] FROM tb_alerta
    UNION ALL SELECT 'tb_repasse', 'nome_programa,mes_referencia', pk_repasse, [nome_programa, mes_referencia]
        FROM tb_repasse
    UNION ALL SELECT origem, 'fk_repasse,nota_fiscal', pk_despesa, [fk_repasse::TEXT, nota_fiscal]
        FROM tb_despesa WHERE origem = 'tb_gasto'
    UNION ALL SELECT origem, 'fk_funcionario,mes_referencia', pk_despesa, [fk_funcionario::TEXT, mes_referencia]
        FROM tb_despesa WHERE origem = 'tb_pagamento_funcionario'
    UNION ALL SELECT origem, 'nome_categoria,descricao,data_despesa', pk_despesa,
        [nome_categoria, descricao, data_despesa::TEXT] FROM tb_despesa WHERE origem = 'tb_fatura'
), listed (tabela, colunas, pk, value) AS (
    SELECT 'tb_responsavel', 'contatos.valor_contato', pk_responsavel, unnest(contatos).valor_contato
        FROM tb_responsavel
    UNION ALL SELECT 'tb_funcionario', 'contatos.valor_contato', pk_funcionario, unnest(contatos).valor_contato
        FROM tb_funcionario
    UNION ALL SELECT 'tb_funcionario', 'jornada.dia_semana', pk_funcionario, unnest(jornada).dia_semana
        FROM tb_funcionario
)
SELECT tabela, colunas, min(pk) AS menor_chave, count(DISTINCT pk) AS ocorrencias
FROM keyed
WHERE list_count(parts) = len(parts)
GROUP BY tabela, colunas, parts
HAVING ocorrencias > 1
UNION ALL
SELECT 'tb_frequencia', 'pk_frequencia', pk_frequencia, count(*)
FROM tb_frequencia
GROUP BY pk_frequencia
HAVING count(*) > 1
UNION ALL
SELECT tabela, colunas, pk, count(*)
FROM (FROM listed QUALIFY count(value) OVER (PARTITION BY tabela, colunas, pk, value) > 1)
GROUP BY ALL
