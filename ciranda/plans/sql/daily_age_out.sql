WITH leavers AS (FROM tb_aluno WHERE data_nascimento <= '2011-08-01')
SELECT 'tb_matricula' AS tabela, pk_matricula AS chave, pk_aluno, 'concluida' AS situacao_nova,
       DATE '2025-08-01' AS data_encerramento
FROM leavers
JOIN tb_matricula ON fk_aluno = pk_aluno AND situacao_matricula = 'ativa'
UNION ALL
SELECT 'tb_aluno', pk_aluno, pk_aluno, 'concluido', NULL FROM leavers WHERE situacao_aluno = 'ativo'
