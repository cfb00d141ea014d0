WITH student_months AS (
    SELECT pk_aluno, nome_aluno, strftime(data_aula, '%Y-%m') AS mes_referencia,
           count(DISTINCT pk_frequencia) AS total_faltas_no_mes
    FROM tb_frequencia
    JOIN tb_matricula ON pk_matricula = fk_matricula
    JOIN tb_aluno ON pk_aluno = fk_aluno
    WHERE NOT presente
    GROUP BY ALL
)
SELECT *
FROM student_months
WINDOW same_month AS (PARTITION BY mes_referencia)
QUALIFY total_faltas_no_mes * count(*) OVER same_month >= sum(total_faltas_no_mes) OVER same_month
ORDER BY mes_referencia, total_faltas_no_mes DESC, pk_aluno
LIMIT 1000
