WITH levels AS (
    SELECT id_unidade, pk_aluno, presente, unnest(['ano', 'semestre', 'trimestre', 'mes']) AS nivel,
           year(data_aula) || unnest([
               '', '-S' || (month(data_aula) + 5) // 6, '-T' || quarter(data_aula), strftime(data_aula, '-%m')
           ]) AS periodo
    FROM (SELECT DISTINCT * FROM tb_frequencia)
    JOIN tb_matricula ON pk_matricula = fk_matricula
    JOIN tb_aluno ON pk_aluno = fk_aluno
    JOIN tb_turma ON pk_turma = fk_turma
    WHERE year(data_aula) BETWEEN 2020 AND 2030
), counted AS (
    SELECT id_unidade, nivel, periodo, count(*) AS total_aulas, count(*) FILTER (presente) AS presencas,
           count(DISTINCT pk_aluno) AS alunos
    FROM levels
    GROUP BY ALL
)
SELECT *, (((2000 * presencas + total_aulas) // nullif(2 * total_aulas, 0))::INT * 0.1)::DECIMAL(4, 1)
    AS taxa_presenca_pct
FROM counted
