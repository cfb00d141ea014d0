WITH people (tabela, chave, cpf) AS (
    SELECT 'tb_aluno', pk_aluno, cpf_aluno FROM tb_aluno
    UNION ALL SELECT 'tb_responsavel', pk_responsavel, cpf_responsavel FROM tb_responsavel
    UNION ALL SELECT 'tb_funcionario', pk_funcionario, cpf_funcionario FROM tb_funcionario
), weighed AS (
    SELECT *, [list_sum([try_cast(cpf[i] AS INT) * (place + 1 - i) FOR i IN range(1, place)]) % 11
               FOR place IN [10, 11]] AS remainders
    FROM people
)
SELECT tabela, chave, cpf,
       CASE WHEN cpf NOT SIMILAR TO '\d{11}' THEN 'formato'
            WHEN replace(cpf, cpf[1], '') = '' OR cpf = '12345678909' THEN 'sequencia'
            WHEN array_to_string([if(r < 2, 0, 11 - r) FOR r IN remainders], '') <> cpf[10:] THEN 'digito'
       END AS regra
FROM weighed
WHERE regra IS NOT NULL
