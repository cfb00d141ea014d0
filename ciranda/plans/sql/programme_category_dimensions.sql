WITH members (dimensao, nome) AS (
    SELECT 'dim_programa_social', nome_programa FROM tb_repasse
    UNION SELECT 'dim_categoria_gastos', nome_categoria FROM tb_despesa WHERE nome_categoria IS NOT NULL
    UNION SELECT 'dim_categoria_gastos', 'Pagamento de Pessoal'
)
SELECT *, row_number() OVER (PARTITION BY dimensao ORDER BY nome) AS sk FROM members
