WITH guardian_links AS (FROM tb_vinculo WHERE origem = 'tb_aluno_responsavel'),
family AS (FROM tb_vinculo WHERE origem = 'tb_vinculo_familiar'),
teaching AS (FROM tb_vinculo WHERE origem = 'tb_professor_turma'),
expenses AS (FROM tb_despesa WHERE origem = 'tb_gasto'),
payroll AS (FROM tb_despesa WHERE origem = 'tb_pagamento_funcionario'),
invoices AS (FROM tb_despesa WHERE origem = 'tb_fatura'),
contacts AS (
    SELECT 'tb_responsavel' AS owner, pk_responsavel AS pk, unnest(contatos) AS entry FROM tb_responsavel
    UNION ALL SELECT 'tb_funcionario', pk_funcionario, unnest(contatos) FROM tb_funcionario
),
shifts AS (SELECT pk_funcionario AS pk, unnest(jornada) AS entry FROM tb_funcionario),
-- Every tested value, with whether it is required, its longest length and its labels.
cells (tabela, chave, coluna, value, required, longest, labels) AS (
    SELECT 'tb_aluno', pk_aluno, 'nome_aluno', nome_aluno, true, 60, NULL::TEXT FROM tb_aluno
    UNION ALL SELECT 'tb_aluno', pk_aluno, 'nis_aluno', nis_aluno, true, 11, NULL FROM tb_aluno
    UNION ALL SELECT 'tb_aluno', pk_aluno, 'cpf_aluno', cpf_aluno, true, 11, NULL FROM tb_aluno
    UNION ALL SELECT 'tb_aluno', pk_aluno, 'sexo', sexo, true, NULL, 'Masculino|Feminino' FROM tb_aluno
    UNION ALL SELECT 'tb_aluno', pk_aluno, 'raca_cor', raca_cor, true, NULL,
        'Branca|Preta|Parda|Amarela|Indigena|Nao declarada' FROM tb_aluno
    UNION ALL SELECT 'tb_aluno', pk_aluno, 'situacao_aluno', situacao_aluno, true, NULL,
        'ativo|inativo|transferido|concluido' FROM tb_aluno
    UNION ALL SELECT 'tb_responsavel', pk_responsavel, 'cpf_responsavel', cpf_responsavel, true, 11, NULL
        FROM tb_responsavel
    UNION ALL SELECT 'tb_responsavel', pk_responsavel, 'nome_responsavel', nome_responsavel, true, 120, NULL
        FROM tb_responsavel
    UNION ALL SELECT 'tb_turma', pk_turma, 'nome_turma', nome_turma, true, 50, NULL FROM tb_turma
    UNION ALL SELECT 'tb_turma', pk_turma, 'turno', turno, true, NULL, 'Manha|Tarde' FROM tb_turma
    UNION ALL SELECT 'tb_turma', pk_turma, 'status_turma', status_turma, true, NULL, 'ativa|encerrada' FROM tb_turma
    UNION ALL SELECT 'tb_funcionario', pk_funcionario, 'cpf_funcionario', cpf_funcionario, true, 11, NULL
        FROM tb_funcionario
    UNION ALL SELECT 'tb_funcionario', pk_funcionario, 'nome_funcionario', nome_funcionario, true, 50, NULL
        FROM tb_funcionario
    UNION ALL SELECT 'tb_funcionario', pk_funcionario, 'nome_cargo', nome_cargo, true, 30, NULL FROM tb_funcionario
    UNION ALL SELECT 'tb_funcionario', pk_funcionario, 'tipo_vinculo', tipo_vinculo, true, NULL,
        'CLT|Estatutario|Voluntario' FROM tb_funcionario
    UNION ALL SELECT 'tb_funcionario', pk_funcionario, 'status_funcionario', status_funcionario, true, NULL,
        'ativo|afastado|desligado' FROM tb_funcionario
    UNION ALL SELECT owner, pk, 'contatos.tipo_contato', entry.tipo_contato, true, NULL, 'telefone|email' FROM contacts
    UNION ALL SELECT owner, pk, 'contatos.valor_contato', entry.valor_contato, true, 120, NULL FROM contacts
    UNION ALL SELECT owner, pk, 'contatos.principal', entry.principal::TEXT, true, NULL, NULL FROM contacts
    UNION ALL SELECT 'tb_funcionario', pk, 'jornada.dia_semana', entry.dia_semana, true, NULL,
        'Segunda|Terca|Quarta|Quinta|Sexta' FROM shifts
    UNION ALL SELECT 'tb_funcionario', pk, 'jornada.hora_entrada', entry.hora_entrada::TEXT, true, NULL, NULL
        FROM shifts
    UNION ALL SELECT 'tb_funcionario', pk, 'jornada.hora_saida', entry.hora_saida::TEXT, true, NULL, NULL FROM shifts
    UNION ALL SELECT origem, pk_vinculo, 'fk_aluno', fk_aluno::TEXT, true, NULL, NULL FROM guardian_links
    UNION ALL SELECT origem, pk_vinculo, 'fk_responsavel', fk_responsavel::TEXT, true, NULL, NULL FROM guardian_links
    UNION ALL SELECT origem, pk_vinculo, 'parentesco', parentesco, true, NULL,
        'Pai|Mae|Avo|Ava|Tio|Tia|Padrasto|Madrasta|Tutor|Responsavel Legal|Outro' FROM guardian_links
    UNION ALL SELECT origem, pk_vinculo, 'responsavel_legal', responsavel_legal::TEXT, true, NULL, NULL
        FROM guardian_links
    UNION ALL SELECT origem, pk_vinculo, 'fk_aluno', fk_aluno::TEXT, true, NULL, NULL FROM family
    UNION ALL SELECT origem, pk_vinculo, 'fk_aluno_2', fk_aluno_2::TEXT, true, NULL, NULL FROM family
    UNION ALL SELECT origem, pk_vinculo, 'tipo_vinculo', tipo_vinculo, true, NULL, 'irmao|gemeo|primo|outro' FROM family
    UNION ALL SELECT origem, pk_vinculo, 'fk_funcionario', fk_funcionario::TEXT, true, NULL, NULL FROM teaching
    UNION ALL SELECT origem, pk_vinculo, 'fk_turma', fk_turma::TEXT, true, NULL, NULL FROM teaching
    UNION ALL SELECT 'tb_matricula', pk_matricula, 'situacao_matricula', situacao_matricula, true, NULL,
        'ativa|cancelada|concluida' FROM tb_matricula
    UNION ALL SELECT 'tb_lista_espera', pk_lista_espera, 'status_espera', status_espera, true, NULL,
        'aguardando|chamado|matriculado|cancelado' FROM tb_lista_espera
    UNION ALL SELECT 'tb_frequencia', pk_frequencia, 'motivo_falta', motivo_falta, false, 100, NULL FROM tb_frequencia
    UNION ALL SELECT 'tb_alerta', pk_alerta, 'tipo_alerta', tipo_alerta, true, NULL,
        'Frequencia Critica|Vulnerabilidade|Evasao Iminente' FROM tb_alerta
    UNION ALL SELECT 'tb_alerta', pk_alerta, 'nivel_risco', nivel_risco, true, NULL, 'Baixo|Medio|Alto|Critico'
        FROM tb_alerta
    UNION ALL SELECT 'tb_alerta', pk_alerta, 'descricao_alerta', descricao_alerta, true, 200, NULL FROM tb_alerta
    UNION ALL SELECT 'tb_alerta', pk_alerta, 'status_alerta', status_alerta, true, NULL,
        'Aberto|Em Acompanhamento|Resolvido' FROM tb_alerta
    UNION ALL SELECT 'tb_repasse', pk_repasse, 'nome_programa', nome_programa, true, 50, NULL FROM tb_repasse
    UNION ALL SELECT 'tb_repasse', pk_repasse, 'mes_referencia', mes_referencia, true, 7, NULL FROM tb_repasse
    UNION ALL SELECT 'tb_repasse', pk_repasse, 'descricao', descricao, false, 200, NULL FROM tb_repasse
    UNION ALL SELECT origem, pk_despesa, 'fk_repasse', fk_repasse::TEXT, true, NULL, NULL FROM expenses
    UNION ALL SELECT origem, pk_despesa, 'nome_categoria', nome_categoria, true, 60, NULL FROM expenses
    UNION ALL SELECT origem, pk_despesa, 'descricao', descricao, false, 200, NULL FROM expenses
    UNION ALL SELECT origem, pk_despesa, 'nota_fiscal', nota_fiscal, false, 50, NULL FROM expenses
    UNION ALL SELECT origem, pk_despesa, 'fk_funcionario', fk_funcionario::TEXT, true, NULL, NULL FROM payroll
    UNION ALL SELECT origem, pk_despesa, 'fk_repasse', fk_repasse::TEXT, true, NULL, NULL FROM payroll
    UNION ALL SELECT origem, pk_despesa, 'mes_referencia', mes_referencia, true, 7, NULL FROM payroll
    UNION ALL SELECT origem, pk_despesa, 'situacao', situacao, true, NULL, 'pendente|pago' FROM payroll
    UNION ALL SELECT origem, pk_despesa, 'nome_categoria', nome_categoria, true, 60, NULL FROM invoices
    UNION ALL SELECT origem, pk_despesa, 'descricao', descricao, true, 200, NULL FROM invoices
    UNION ALL SELECT origem, pk_despesa, 'situacao', situacao, true, NULL, 'pendente|paga|vencida' FROM invoices
)
SELECT tabela, chave, coluna, 'nulo' AS regra FROM cells WHERE required AND value IS NULL
UNION SELECT tabela, chave, coluna, 'tamanho' FROM cells WHERE length(value) > longest
UNION SELECT tabela, chave, coluna, 'dominio' FROM cells WHERE NOT list_contains(string_split(labels, '|'), value)
