WITH members AS (
    SELECT pk_turma, nome_turma, raca_cor, count(*) OVER (PARTITION BY pk_turma) AS size
    FROM tb_matricula
    JOIN tb_aluno ON pk_aluno = fk_aluno AND situacao_aluno = 'ativo'
    JOIN tb_turma ON pk_turma = fk_turma
    WHERE situacao_matricula = 'ativa'
)
SELECT * EXCLUDE (size), (((2000 * qtd + size) // nullif(2 * size, 0))::INT * 0.1)::DECIMAL(4, 1) AS pct_na_turma
FROM (SELECT *, count(*) AS qtd FROM members GROUP BY ALL)
