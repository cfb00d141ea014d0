SELECT pk_matricula AS nk_matricula, strftime(data_matricula, '%Y%m%d')::INT AS sk_tempo_inicio,
       strftime(data_encerramento, '%Y%m%d')::INT AS sk_tempo_fim, pk_aluno AS nk_aluno, pk_turma AS nk_turma,
       situacao_matricula, (coalesce(data_encerramento, DATE '2025-08-01') - data_matricula)::INT AS dias_matriculado,
       (situacao_matricula = 'cancelada')::INT AS fl_cancelada, (situacao_matricula = 'concluida')::INT AS fl_concluida,
       (situacao_matricula = 'ativa')::INT AS fl_ativa
FROM tb_matricula
JOIN tb_aluno ON pk_aluno = fk_aluno
JOIN tb_turma ON pk_turma = fk_turma
WHERE year(data_matricula) BETWEEN 2020 AND 2030
