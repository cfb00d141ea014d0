WITH days AS (SELECT range::DATE AS d FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY))
SELECT strftime(d, '%Y%m%d')::INT AS sk_tempo, d AS data_completa, day(d)::INT AS dia, month(d)::INT AS mes,
       string_split('Janeiro Fevereiro Marco Abril Maio Junho Julho Agosto Setembro Outubro Novembro Dezembro',
           ' ')[mes]
           AS nome_mes,
       (mes + 2) // 3 AS trimestre, (mes + 5) // 6 AS semestre, year(d)::INT AS ano, week(d)::INT AS semana_ano,
       dayofweek(d)::INT + 1 AS dia_semana_num,
       string_split('Domingo Segunda Terca Quarta Quinta Sexta Sabado', ' ')[dia_semana_num] AS nome_dia_semana,
       isodow(d) <= 5 AS dia_util, ano AS ano_letivo,
       (SELECT count(DISTINCT pk_frequencia) FROM tb_frequencia WHERE data_aula = d) AS total_aulas
FROM days
