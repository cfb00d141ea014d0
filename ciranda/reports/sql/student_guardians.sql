WITH phones AS (
    SELECT pk_responsavel, entry.valor_contato AS telefone_responsavel
    FROM (SELECT pk_responsavel, unnest(contatos) AS entry FROM tb_responsavel)
    WHERE entry.tipo_contato = 'telefone' AND entry.principal
)
SELECT pk_vinculo, nome_aluno, nome_responsavel, parentesco, responsavel_legal, telefone_responsavel
FROM tb_vinculo
JOIN tb_aluno ON pk_aluno = fk_aluno
JOIN tb_responsavel ON pk_responsavel = fk_responsavel
LEFT JOIN phones USING (pk_responsavel)
WHERE origem = 'tb_aluno_responsavel'
