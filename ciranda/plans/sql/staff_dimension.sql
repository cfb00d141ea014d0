SELECT row_number() OVER (ORDER BY pk_funcionario) AS sk_funcionario, pk_funcionario AS nk_funcionario,
       nome_funcionario, nome_cargo AS cargo, tipo_vinculo, carga_horaria_semanal, status_funcionario
FROM tb_funcionario
