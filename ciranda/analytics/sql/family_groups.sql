WITH RECURSIVE links AS (
    SELECT unnest([fk_aluno, fk_aluno_2]) AS here, unnest([fk_aluno_2, fk_aluno]) AS there
    FROM tb_vinculo
    SEMI JOIN tb_aluno one ON one.pk_aluno = fk_aluno
    SEMI JOIN tb_aluno other ON other.pk_aluno = fk_aluno_2
    WHERE origem = 'tb_vinculo_familiar'
), reach (start, pk_aluno) AS (
    SELECT pk_aluno, pk_aluno FROM tb_aluno
    UNION
    SELECT start, there FROM reach JOIN links ON here = pk_aluno WHERE there > start
)
SELECT *, count(*) OVER (PARTITION BY id_familia) AS tamanho
FROM (SELECT pk_aluno, min(start) AS id_familia FROM reach GROUP BY pk_aluno)
