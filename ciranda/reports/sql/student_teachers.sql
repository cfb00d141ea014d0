SELECT pk_matricula, nome_aluno, nome_turma, turno,
       ((20250801 - strftime(data_nascimento, '%Y%m%d')::INT) // 10000) AS idade,
       CASE nome_cargo WHEN 'Professora' THEN nome_funcionario END AS professor
FROM tb_matricula enrolment
JOIN tb_aluno ON pk_aluno = enrolment.fk_aluno
JOIN tb_turma ON pk_turma = enrolment.fk_turma
LEFT JOIN tb_vinculo link ON link.fk_turma = pk_turma AND origem = 'tb_professor_turma'
LEFT JOIN tb_funcionario ON pk_funcionario = fk_funcionario
WHERE situacao_matricula = 'ativa'
