WITH keyed (tabela, pk, parts) AS (
    SELECT 'tb_turma', pk_turma, [nome_turma, ano_letivo::TEXT] FROM tb_turma
    UNION ALL SELECT 'tb_repasse', pk_repasse, [nome_programa, mes_referencia] FROM tb_repasse
    UNION ALL SELECT origem, pk_despesa, [fk_repasse::TEXT, nota_fiscal] FROM tb_despesa WHERE origem = 'tb_gasto'
    UNION ALL SELECT origem, pk_despesa, [nome_categoria, descricao, data_despesa::TEXT]
        FROM tb_despesa WHERE origem = 'tb_fatura'
)
SELECT tabela, min(pk) AS menor_chave, count(*) AS ocorrencias, count(DISTINCT parts) AS grafias
FROM keyed
WHERE list_count(parts) = len(parts)
GROUP BY tabela, [lower(strip_accents(rtrim(part, ' '))) FOR part IN parts]
HAVING ocorrencias > 1
