WITH per_student AS (
    SELECT fk_aluno, min(seq) AS first_seq, arg_min(nova_chave, seq) AS valor_novo
    FROM tb_alteracao
    SEMI JOIN tb_aluno known ON known.pk_aluno = fk_aluno
    ANTI JOIN tb_aluno used ON used.pk_aluno = nova_chave
    WHERE operacao = 'trocar_chave' AND nova_chave IS NOT NULL
    GROUP BY fk_aluno
), mapping AS (
    SELECT arg_min(fk_aluno, first_seq) AS valor_antigo, valor_novo FROM per_student GROUP BY valor_novo
), held (tabela, chave, coluna, valor_antigo) AS (
    SELECT 'tb_aluno', pk_aluno, 'pk_aluno', pk_aluno FROM tb_aluno
    UNION ALL SELECT 'tb_matricula', pk_matricula, 'fk_aluno', fk_aluno FROM tb_matricula
    UNION ALL SELECT 'tb_lista_espera', pk_lista_espera, 'fk_aluno', fk_aluno FROM tb_lista_espera
    UNION ALL SELECT 'tb_alerta', pk_alerta, 'fk_aluno', fk_aluno FROM tb_alerta
    UNION ALL SELECT origem, pk_vinculo, 'fk_aluno', fk_aluno FROM tb_vinculo
        WHERE origem IN ('tb_aluno_responsavel', 'tb_vinculo_familiar')
    UNION ALL SELECT origem, pk_vinculo, 'fk_aluno_2', fk_aluno_2 FROM tb_vinculo WHERE origem = 'tb_vinculo_familiar'
)
SELECT held.*, valor_novo FROM held JOIN mapping USING (valor_antigo)
