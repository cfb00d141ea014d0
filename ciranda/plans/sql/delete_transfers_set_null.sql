WITH named AS (
    SELECT pk_repasse,
           (SELECT count(*) FROM tb_despesa
            WHERE fk_repasse = pk_repasse AND origem IN ('tb_gasto', 'tb_pagamento_funcionario')) AS movimentos,
           (SELECT count(DISTINCT pk_frequencia) FROM tb_frequencia WHERE fk_repasse = pk_repasse) AS funded
    FROM tb_repasse
    SEMI JOIN tb_alteracao ON fk_repasse = pk_repasse AND operacao = 'excluir_repasse'
)
SELECT pk_repasse, if(movimentos > 0, 'bloqueado', 'excluido') AS resultado, movimentos,
       if(movimentos > 0, 0, funded) AS frequencias_desvinculadas
FROM named
