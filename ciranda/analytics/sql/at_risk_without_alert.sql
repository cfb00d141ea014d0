WITH months AS (
    SELECT pk_aluno, nome_aluno, strftime(data_aula, '%Y-%m') AS mes_referencia,
           count(*) AS total_aulas, count(*) FILTER (presente) AS presencas
    FROM (SELECT DISTINCT * FROM tb_frequencia)
    JOIN tb_matricula ON pk_matricula = fk_matricula
    JOIN tb_aluno ON pk_aluno = fk_aluno
    WHERE data_aula < '2025-08-01'
    GROUP BY ALL
)
SELECT *, (((2000 * presencas + total_aulas) // nullif(2 * total_aulas, 0))::INT * 0.1)::DECIMAL(4, 1)
    AS taxa_presenca_pct
FROM (FROM months QUALIFY mes_referencia = max(mes_referencia) OVER (PARTITION BY pk_aluno))
SEMI JOIN tb_matricula ON tb_matricula.fk_aluno = pk_aluno AND situacao_matricula = 'ativa'
ANTI JOIN tb_alerta ON tb_alerta.fk_aluno = pk_aluno AND status_alerta <> 'Resolvido'
WHERE taxa_presenca_pct < 75
