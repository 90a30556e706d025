-- kpi_reconciliation: office figure against the sum of advisor figures per month and measure.
-- Uses the views office_monthly and advisor_monthly.
WITH o AS (
    UNPIVOT (SELECT data_referencia, CAST(net_total AS DECIMAL(38,4)) AS net_total, CAST(net_renda_fixa AS DECIMAL(38,4)) AS net_renda_fixa, CAST(net_fundos_imobiliarios AS DECIMAL(38,4)) AS net_fundos_imobiliarios, CAST(net_renda_variavel AS DECIMAL(38,4)) AS net_renda_variavel, CAST(net_fundos AS DECIMAL(38,4)) AS net_fundos, CAST(net_financeiro AS DECIMAL(38,4)) AS net_financeiro, CAST(net_previdencia AS DECIMAL(38,4)) AS net_previdencia, CAST(net_outros AS DECIMAL(38,4)) AS net_outros, CAST(captacao_bruta_total AS DECIMAL(38,4)) AS captacao_bruta_total, CAST(resgate_total AS DECIMAL(38,4)) AS resgate_total, CAST(captacao_liquida_total AS DECIMAL(38,4)) AS captacao_liquida_total, CAST(captacao_ted_total AS DECIMAL(38,4)) AS captacao_ted_total, CAST(captacao_st_total AS DECIMAL(38,4)) AS captacao_st_total, CAST(captacao_ota_total AS DECIMAL(38,4)) AS captacao_ota_total, CAST(captacao_rf_total AS DECIMAL(38,4)) AS captacao_rf_total, CAST(captacao_td_total AS DECIMAL(38,4)) AS captacao_td_total, CAST(captacao_prev_total AS DECIMAL(38,4)) AS captacao_prev_total, CAST(receita_bruta_total AS DECIMAL(38,4)) AS receita_bruta_total, CAST(receita_bovespa_total AS DECIMAL(38,4)) AS receita_bovespa_total, CAST(receita_futuros_total AS DECIMAL(38,4)) AS receita_futuros_total, CAST(receita_rf_bancarios_total AS DECIMAL(38,4)) AS receita_rf_bancarios_total, CAST(receita_rf_privados_total AS DECIMAL(38,4)) AS receita_rf_privados_total, CAST(receita_rf_publicos_total AS DECIMAL(38,4)) AS receita_rf_publicos_total, CAST(receita_aluguel_total AS DECIMAL(38,4)) AS receita_aluguel_total, CAST(receita_complemento_total AS DECIMAL(38,4)) AS receita_complemento_total, CAST(clientes_novos AS DECIMAL(38,4)) AS clientes_novos, CAST(clientes_perdidos AS DECIMAL(38,4)) AS clientes_perdidos, CAST(clientes_pj AS DECIMAL(38,4)) AS clientes_pj, CAST(clientes_pf AS DECIMAL(38,4)) AS clientes_pf, CAST(volume_operado_rf AS DECIMAL(38,4)) AS volume_operado_rf, CAST(volume_operado_rv AS DECIMAL(38,4)) AS volume_operado_rv, CAST(saldo_cliente_total AS DECIMAL(38,4)) AS saldo_cliente_total FROM office_monthly)
    ON net_total, net_renda_fixa, net_fundos_imobiliarios, net_renda_variavel, net_fundos, net_financeiro, net_previdencia, net_outros, captacao_bruta_total, resgate_total, captacao_liquida_total, captacao_ted_total, captacao_st_total, captacao_ota_total, captacao_rf_total, captacao_td_total, captacao_prev_total, receita_bruta_total, receita_bovespa_total, receita_futuros_total, receita_rf_bancarios_total, receita_rf_privados_total, receita_rf_publicos_total, receita_aluguel_total, receita_complemento_total, clientes_novos, clientes_perdidos, clientes_pj, clientes_pf, volume_operado_rf, volume_operado_rv, saldo_cliente_total INTO NAME measure VALUE office_value
),
a AS (
    UNPIVOT (SELECT data_referencia, CAST(SUM(net_total) AS DECIMAL(38,4)) AS net_total, CAST(SUM(net_renda_fixa) AS DECIMAL(38,4)) AS net_renda_fixa, CAST(SUM(net_fundos_imobiliarios) AS DECIMAL(38,4)) AS net_fundos_imobiliarios, CAST(SUM(net_renda_variavel) AS DECIMAL(38,4)) AS net_renda_variavel, CAST(SUM(net_fundos) AS DECIMAL(38,4)) AS net_fundos, CAST(SUM(net_financeiro) AS DECIMAL(38,4)) AS net_financeiro, CAST(SUM(net_previdencia) AS DECIMAL(38,4)) AS net_previdencia, CAST(SUM(net_outros) AS DECIMAL(38,4)) AS net_outros, CAST(SUM(captacao_bruta_total) AS DECIMAL(38,4)) AS captacao_bruta_total, CAST(SUM(resgate_total) AS DECIMAL(38,4)) AS resgate_total, CAST(SUM(captacao_liquida_total) AS DECIMAL(38,4)) AS captacao_liquida_total, CAST(SUM(captacao_ted_total) AS DECIMAL(38,4)) AS captacao_ted_total, CAST(SUM(captacao_st_total) AS DECIMAL(38,4)) AS captacao_st_total, CAST(SUM(captacao_ota_total) AS DECIMAL(38,4)) AS captacao_ota_total, CAST(SUM(captacao_rf_total) AS DECIMAL(38,4)) AS captacao_rf_total, CAST(SUM(captacao_td_total) AS DECIMAL(38,4)) AS captacao_td_total, CAST(SUM(captacao_prev_total) AS DECIMAL(38,4)) AS captacao_prev_total, CAST(SUM(receita_bruta_total) AS DECIMAL(38,4)) AS receita_bruta_total, CAST(SUM(receita_bovespa_total) AS DECIMAL(38,4)) AS receita_bovespa_total, CAST(SUM(receita_futuros_total) AS DECIMAL(38,4)) AS receita_futuros_total, CAST(SUM(receita_rf_bancarios_total) AS DECIMAL(38,4)) AS receita_rf_bancarios_total, CAST(SUM(receita_rf_privados_total) AS DECIMAL(38,4)) AS receita_rf_privados_total, CAST(SUM(receita_rf_publicos_total) AS DECIMAL(38,4)) AS receita_rf_publicos_total, CAST(SUM(receita_aluguel_total) AS DECIMAL(38,4)) AS receita_aluguel_total, CAST(SUM(receita_complemento_total) AS DECIMAL(38,4)) AS receita_complemento_total, CAST(SUM(clientes_novos) AS DECIMAL(38,4)) AS clientes_novos, CAST(SUM(clientes_perdidos) AS DECIMAL(38,4)) AS clientes_perdidos, CAST(SUM(clientes_pj) AS DECIMAL(38,4)) AS clientes_pj, CAST(SUM(clientes_pf) AS DECIMAL(38,4)) AS clientes_pf, CAST(SUM(volume_operado_rf) AS DECIMAL(38,4)) AS volume_operado_rf, CAST(SUM(volume_operado_rv) AS DECIMAL(38,4)) AS volume_operado_rv, CAST(SUM(saldo_cliente_total) AS DECIMAL(38,4)) AS saldo_cliente_total FROM advisor_monthly GROUP BY data_referencia)
    ON net_total, net_renda_fixa, net_fundos_imobiliarios, net_renda_variavel, net_fundos, net_financeiro, net_previdencia, net_outros, captacao_bruta_total, resgate_total, captacao_liquida_total, captacao_ted_total, captacao_st_total, captacao_ota_total, captacao_rf_total, captacao_td_total, captacao_prev_total, receita_bruta_total, receita_bovespa_total, receita_futuros_total, receita_rf_bancarios_total, receita_rf_privados_total, receita_rf_publicos_total, receita_aluguel_total, receita_complemento_total, clientes_novos, clientes_perdidos, clientes_pj, clientes_pf, volume_operado_rf, volume_operado_rv, saldo_cliente_total INTO NAME measure VALUE advisor_sum
)
SELECT o.data_referencia, o.measure, o.office_value, a.advisor_sum,
       CAST(o.office_value - a.advisor_sum AS DECIMAL(38,4)) AS difference
FROM o JOIN a ON o.data_referencia IS NOT DISTINCT FROM a.data_referencia AND o.measure = a.measure
