WITH forms AS (
    SELECT DISTINCT seq, try_cast(dados AS JSON) AS form FROM tb_alteracao WHERE operacao = 'inserir_aluno'
)
SELECT seq, form ->> 'nome_aluno' AS nome_aluno, form ->> 'nis_aluno' AS nis_aluno, form ->> 'cpf_aluno' AS cpf_aluno,
       form ->> 'sexo' AS sexo, form ->> 'data_nascimento' AS data_nascimento,
       if(json_exists(form, 'raca_cor'), form ->> 'raca_cor', 'Nao declarada') AS raca_cor,
       if(json_exists(form, 'situacao_aluno'), form ->> 'situacao_aluno', 'ativo') AS situacao_aluno,
       TIMESTAMP '2025-08-01' AS data_criacao
FROM forms
WHERE json_type(form) = 'OBJECT'
