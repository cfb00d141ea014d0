WITH owners (tabela, chave, contatos) AS (
    SELECT 'tb_responsavel', pk_responsavel, contatos FROM tb_responsavel
    UNION ALL SELECT 'tb_funcionario', pk_funcionario, contatos FROM tb_funcionario
), entries AS (
    SELECT tabela, chave, generate_subscripts(contatos, 1)::INT AS posicao, unnest(contatos, recursive := true)
    FROM owners
)
SELECT * EXCLUDE (principal)
FROM entries
WHERE CASE tipo_contato
    WHEN 'email' THEN coalesce(valor_contato, '') NOT SIMILAR TO '[\w.%+-]+@[[:alnum:].-]+\.[[:alpha:]]{2,}'
    WHEN 'telefone' THEN coalesce(valor_contato, '') NOT SIMILAR TO '\(\d\d\) \d?\d{4}-\d{4}'
END
