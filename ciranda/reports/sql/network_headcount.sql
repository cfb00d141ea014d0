SELECT max(students) AS total_alunos_ativos, max(staff) AS total_funcionarios_ativos,
       total_alunos_ativos + total_funcionarios_ativos AS total_pessoas
FROM (
    SELECT count(*) FILTER (situacao_matricula = 'ativa') AS students FROM tb_matricula
    UNION ALL BY NAME
    SELECT count(*) FILTER (status_funcionario = 'ativo') AS staff FROM tb_funcionario
)
