WITH named AS (
    SELECT pk_aluno, if(EXISTS (FROM tb_alerta WHERE fk_aluno = pk_aluno), NULL, pk_aluno) AS deleted
    FROM tb_aluno
    SEMI JOIN tb_alteracao ON fk_aluno = pk_aluno AND operacao = 'excluir_aluno'
)
SELECT pk_aluno, if(deleted IS NULL, 'bloqueado', 'excluido') AS resultado,
       (SELECT count(*) FROM tb_matricula WHERE fk_aluno = deleted) AS matriculas,
       (SELECT count(DISTINCT pk_frequencia) FROM tb_frequencia JOIN tb_matricula ON pk_matricula = fk_matricula
        WHERE fk_aluno = deleted) AS frequencias,
       (SELECT count(*) FROM tb_lista_espera WHERE fk_aluno = deleted) AS esperas,
       (SELECT count(*) FROM tb_vinculo
        WHERE origem = 'tb_aluno_responsavel' AND fk_aluno = deleted) AS vinculos_responsavel,
       (SELECT count(DISTINCT pk_vinculo)
        FROM (SELECT pk_vinculo, unnest([fk_aluno, fk_aluno_2]) AS linked
              FROM tb_vinculo WHERE origem = 'tb_vinculo_familiar')
        WHERE linked = deleted) AS vinculos_familiares
FROM named
