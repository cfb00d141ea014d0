WITH tested AS (
    SELECT pk_frequencia, fk_matricula, data_aula,
           CASE WHEN length(motivo_falta) > 100 THEN 'invalida'
                WHEN pk_matricula IS NULL OR fk_repasse IS DISTINCT FROM pk_repasse THEN 'orfa' END AS fault
    FROM (SELECT DISTINCT * FROM tb_frequencia)
    LEFT JOIN tb_matricula ON pk_matricula = fk_matricula
    LEFT JOIN tb_repasse ON pk_repasse = fk_repasse
)
SELECT * EXCLUDE (fault), coalesce(fault, if(row_number() OVER same_session = 1, 'aceita', 'repetida')) AS resultado
FROM tested
WINDOW same_session AS (PARTITION BY fk_matricula, data_aula, fault ORDER BY pk_frequencia)
