-- masked_advisor_table: advisor figures with coded keys and masked measures.
-- Uses the views advisor_monthly and label_encoding.
SELECT
    m.code AS data_referencia,
    a.code AS codigo_assessor,
    CASE WHEN f.net_total IS NULL THEN NULL WHEN f.net_total = 0 THEN '0' ELSE (CASE WHEN f.net_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.net_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.net_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS net_total,
    CASE WHEN f.net_renda_fixa IS NULL THEN NULL WHEN f.net_renda_fixa = 0 THEN '0' ELSE (CASE WHEN f.net_renda_fixa < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.net_renda_fixa AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.net_renda_fixa AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS net_renda_fixa,
    CASE WHEN f.net_fundos_imobiliarios IS NULL THEN NULL WHEN f.net_fundos_imobiliarios = 0 THEN '0' ELSE (CASE WHEN f.net_fundos_imobiliarios < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.net_fundos_imobiliarios AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.net_fundos_imobiliarios AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS net_fundos_imobiliarios,
    CASE WHEN f.net_renda_variavel IS NULL THEN NULL WHEN f.net_renda_variavel = 0 THEN '0' ELSE (CASE WHEN f.net_renda_variavel < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.net_renda_variavel AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.net_renda_variavel AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS net_renda_variavel,
    CASE WHEN f.net_fundos IS NULL THEN NULL WHEN f.net_fundos = 0 THEN '0' ELSE (CASE WHEN f.net_fundos < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.net_fundos AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.net_fundos AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS net_fundos,
    CASE WHEN f.net_financeiro IS NULL THEN NULL WHEN f.net_financeiro = 0 THEN '0' ELSE (CASE WHEN f.net_financeiro < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.net_financeiro AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.net_financeiro AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS net_financeiro,
    CASE WHEN f.net_previdencia IS NULL THEN NULL WHEN f.net_previdencia = 0 THEN '0' ELSE (CASE WHEN f.net_previdencia < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.net_previdencia AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.net_previdencia AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS net_previdencia,
    CASE WHEN f.net_outros IS NULL THEN NULL WHEN f.net_outros = 0 THEN '0' ELSE (CASE WHEN f.net_outros < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.net_outros AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.net_outros AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS net_outros,
    CASE WHEN f.captacao_bruta_total IS NULL THEN NULL WHEN f.captacao_bruta_total = 0 THEN '0' ELSE (CASE WHEN f.captacao_bruta_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.captacao_bruta_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.captacao_bruta_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS captacao_bruta_total,
    CASE WHEN f.resgate_total IS NULL THEN NULL WHEN f.resgate_total = 0 THEN '0' ELSE (CASE WHEN f.resgate_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.resgate_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.resgate_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS resgate_total,
    CASE WHEN f.captacao_liquida_total IS NULL THEN NULL WHEN f.captacao_liquida_total = 0 THEN '0' ELSE (CASE WHEN f.captacao_liquida_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.captacao_liquida_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.captacao_liquida_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS captacao_liquida_total,
    CASE WHEN f.captacao_ted_total IS NULL THEN NULL WHEN f.captacao_ted_total = 0 THEN '0' ELSE (CASE WHEN f.captacao_ted_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.captacao_ted_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.captacao_ted_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS captacao_ted_total,
    CASE WHEN f.captacao_st_total IS NULL THEN NULL WHEN f.captacao_st_total = 0 THEN '0' ELSE (CASE WHEN f.captacao_st_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.captacao_st_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.captacao_st_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS captacao_st_total,
    CASE WHEN f.captacao_ota_total IS NULL THEN NULL WHEN f.captacao_ota_total = 0 THEN '0' ELSE (CASE WHEN f.captacao_ota_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.captacao_ota_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.captacao_ota_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS captacao_ota_total,
    CASE WHEN f.captacao_rf_total IS NULL THEN NULL WHEN f.captacao_rf_total = 0 THEN '0' ELSE (CASE WHEN f.captacao_rf_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.captacao_rf_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.captacao_rf_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS captacao_rf_total,
    CASE WHEN f.captacao_td_total IS NULL THEN NULL WHEN f.captacao_td_total = 0 THEN '0' ELSE (CASE WHEN f.captacao_td_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.captacao_td_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.captacao_td_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS captacao_td_total,
    CASE WHEN f.captacao_prev_total IS NULL THEN NULL WHEN f.captacao_prev_total = 0 THEN '0' ELSE (CASE WHEN f.captacao_prev_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.captacao_prev_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.captacao_prev_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS captacao_prev_total,
    CASE WHEN f.receita_bruta_total IS NULL THEN NULL WHEN f.receita_bruta_total = 0 THEN '0' ELSE (CASE WHEN f.receita_bruta_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.receita_bruta_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.receita_bruta_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS receita_bruta_total,
    CASE WHEN f.receita_bovespa_total IS NULL THEN NULL WHEN f.receita_bovespa_total = 0 THEN '0' ELSE (CASE WHEN f.receita_bovespa_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.receita_bovespa_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.receita_bovespa_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS receita_bovespa_total,
    CASE WHEN f.receita_futuros_total IS NULL THEN NULL WHEN f.receita_futuros_total = 0 THEN '0' ELSE (CASE WHEN f.receita_futuros_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.receita_futuros_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.receita_futuros_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS receita_futuros_total,
    CASE WHEN f.receita_rf_bancarios_total IS NULL THEN NULL WHEN f.receita_rf_bancarios_total = 0 THEN '0' ELSE (CASE WHEN f.receita_rf_bancarios_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.receita_rf_bancarios_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.receita_rf_bancarios_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS receita_rf_bancarios_total,
    CASE WHEN f.receita_rf_privados_total IS NULL THEN NULL WHEN f.receita_rf_privados_total = 0 THEN '0' ELSE (CASE WHEN f.receita_rf_privados_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.receita_rf_privados_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.receita_rf_privados_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS receita_rf_privados_total,
    CASE WHEN f.receita_rf_publicos_total IS NULL THEN NULL WHEN f.receita_rf_publicos_total = 0 THEN '0' ELSE (CASE WHEN f.receita_rf_publicos_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.receita_rf_publicos_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.receita_rf_publicos_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS receita_rf_publicos_total,
    CASE WHEN f.receita_aluguel_total IS NULL THEN NULL WHEN f.receita_aluguel_total = 0 THEN '0' ELSE (CASE WHEN f.receita_aluguel_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.receita_aluguel_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.receita_aluguel_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS receita_aluguel_total,
    CASE WHEN f.receita_complemento_total IS NULL THEN NULL WHEN f.receita_complemento_total = 0 THEN '0' ELSE (CASE WHEN f.receita_complemento_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.receita_complemento_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.receita_complemento_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS receita_complemento_total,
    CASE WHEN f.clientes_novos IS NULL THEN NULL WHEN f.clientes_novos = 0 THEN '0' ELSE left(CAST(f.clientes_novos AS VARCHAR), 1) || '*' END AS clientes_novos,
    CASE WHEN f.clientes_perdidos IS NULL THEN NULL WHEN f.clientes_perdidos = 0 THEN '0' ELSE left(CAST(f.clientes_perdidos AS VARCHAR), 1) || '*' END AS clientes_perdidos,
    CASE WHEN f.clientes_pj IS NULL THEN NULL WHEN f.clientes_pj = 0 THEN '0' ELSE left(CAST(f.clientes_pj AS VARCHAR), 1) || '*' END AS clientes_pj,
    CASE WHEN f.clientes_pf IS NULL THEN NULL WHEN f.clientes_pf = 0 THEN '0' ELSE left(CAST(f.clientes_pf AS VARCHAR), 1) || '*' END AS clientes_pf,
    CASE WHEN f.volume_operado_rf IS NULL THEN NULL WHEN f.volume_operado_rf = 0 THEN '0' ELSE (CASE WHEN f.volume_operado_rf < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.volume_operado_rf AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.volume_operado_rf AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS volume_operado_rf,
    CASE WHEN f.volume_operado_rv IS NULL THEN NULL WHEN f.volume_operado_rv = 0 THEN '0' ELSE (CASE WHEN f.volume_operado_rv < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.volume_operado_rv AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.volume_operado_rv AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS volume_operado_rv,
    CASE WHEN f.saldo_cliente_total IS NULL THEN NULL WHEN f.saldo_cliente_total = 0 THEN '0' ELSE (CASE WHEN f.saldo_cliente_total < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.saldo_cliente_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.saldo_cliente_total AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS saldo_cliente_total,
    CASE WHEN f.saldo_cliente_medio IS NULL THEN NULL WHEN f.saldo_cliente_medio = 0 THEN '0' ELSE (CASE WHEN f.saldo_cliente_medio < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(f.saldo_cliente_medio AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(f.saldo_cliente_medio AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS saldo_cliente_medio
FROM advisor_monthly f
JOIN label_encoding a ON a.column_name = 'codigo_assessor'
    AND a.value IS NOT DISTINCT FROM f.codigo_assessor
JOIN label_encoding m ON m.column_name = 'data_referencia'
    AND m.value IS NOT DISTINCT FROM strftime(f.data_referencia, '%Y-%m-%d')
