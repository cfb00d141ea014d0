SELECT row_number() OVER (ORDER BY pk_turma) AS sk_turma, pk_turma AS nk_turma, nome_turma, turno,
       faixa_etaria_inicio || '-' || faixa_etaria_fim AS faixa_etaria,
       * EXCLUDE (pk_turma, id_unidade, nome_turma, turno, data_criacao)
FROM tb_turma
