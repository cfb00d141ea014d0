SELECT pk_repasse, mes_referencia, valor_repasse, descricao
FROM tb_repasse
QUALIFY valor_repasse * count(*) OVER () > sum(valor_repasse) OVER ()
