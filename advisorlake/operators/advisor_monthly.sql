-- advisor_monthly: monthly figures per month and advisor.
-- Rows of all four tables are stacked with the measures each can fill, then grouped once.
WITH stacked AS (
    SELECT data_posicao AS day, codigo_assessor, 1 AS position_rows,
           net_em_m AS net_total,
           net_renda_fixa AS net_renda_fixa,
           net_fundos_imobiliarios AS net_fundos_imobiliarios,
           net_renda_variavel AS net_renda_variavel,
           net_fundos AS net_fundos,
           net_financeiro AS net_financeiro,
           net_previdencia AS net_previdencia,
           net_outros AS net_outros,
           captacao_bruta_em_m AS captacao_bruta_total,
           resgate_em_m AS resgate_total,
           captacao_liquida_em_m AS captacao_liquida_total,
           captacao_ted AS captacao_ted_total,
           captacao_st AS captacao_st_total,
           captacao_ota AS captacao_ota_total,
           captacao_rf AS captacao_rf_total,
           captacao_td AS captacao_td_total,
           captacao_prev AS captacao_prev_total,
           receita_no_mes AS receita_bruta_total,
           receita_bovespa AS receita_bovespa_total,
           receita_futuros AS receita_futuros_total,
           receita_rf_bancarios AS receita_rf_bancarios_total,
           receita_rf_privados AS receita_rf_privados_total,
           receita_rf_publicos AS receita_rf_publicos_total,
           receita_aluguel AS receita_aluguel_total,
           receita_complemento_pacote_corretagem AS receita_complemento_total,
           ativou_em_m = 'Sim' AS new_client, evadiu_em_m = 'Sim' AS lost_client, sexo IS NULL AS company
    FROM positions
    UNION ALL BY NAME
    SELECT data_ordem AS day, codigo_assessor, volume AS fixed_income FROM fixed_income_orders WHERE data_ordem IS NOT NULL AND codigo_assessor IS NOT NULL
    UNION ALL BY NAME
    SELECT data_ordem AS day, codigo_assessor, volume AS equity FROM equity_orders WHERE data_ordem IS NOT NULL AND codigo_assessor IS NOT NULL
    UNION ALL BY NAME
    SELECT data_saldo AS day, codigo_assessor, COALESCE(saldo_total, 0) AS cash FROM balances WHERE data_saldo IS NOT NULL AND codigo_assessor IS NOT NULL
)
SELECT CAST(date_trunc('month', day) AS DATE) AS data_referencia, codigo_assessor,
       COALESCE(SUM(net_total), 0) AS net_total,
       COALESCE(SUM(net_renda_fixa), 0) AS net_renda_fixa,
       COALESCE(SUM(net_fundos_imobiliarios), 0) AS net_fundos_imobiliarios,
       COALESCE(SUM(net_renda_variavel), 0) AS net_renda_variavel,
       COALESCE(SUM(net_fundos), 0) AS net_fundos,
       COALESCE(SUM(net_financeiro), 0) AS net_financeiro,
       COALESCE(SUM(net_previdencia), 0) AS net_previdencia,
       COALESCE(SUM(net_outros), 0) AS net_outros,
       COALESCE(SUM(captacao_bruta_total), 0) AS captacao_bruta_total,
       COALESCE(SUM(resgate_total), 0) AS resgate_total,
       COALESCE(SUM(captacao_liquida_total), 0) AS captacao_liquida_total,
       COALESCE(SUM(captacao_ted_total), 0) AS captacao_ted_total,
       COALESCE(SUM(captacao_st_total), 0) AS captacao_st_total,
       COALESCE(SUM(captacao_ota_total), 0) AS captacao_ota_total,
       COALESCE(SUM(captacao_rf_total), 0) AS captacao_rf_total,
       COALESCE(SUM(captacao_td_total), 0) AS captacao_td_total,
       COALESCE(SUM(captacao_prev_total), 0) AS captacao_prev_total,
       COALESCE(SUM(receita_bruta_total), 0) AS receita_bruta_total,
       COALESCE(SUM(receita_bovespa_total), 0) AS receita_bovespa_total,
       COALESCE(SUM(receita_futuros_total), 0) AS receita_futuros_total,
       COALESCE(SUM(receita_rf_bancarios_total), 0) AS receita_rf_bancarios_total,
       COALESCE(SUM(receita_rf_privados_total), 0) AS receita_rf_privados_total,
       COALESCE(SUM(receita_rf_publicos_total), 0) AS receita_rf_publicos_total,
       COALESCE(SUM(receita_aluguel_total), 0) AS receita_aluguel_total,
       COALESCE(SUM(receita_complemento_total), 0) AS receita_complemento_total,
       COALESCE(COUNT_IF(new_client), 0) AS clientes_novos, COALESCE(COUNT_IF(lost_client), 0) AS clientes_perdidos,
       COALESCE(COUNT_IF(company), 0) AS clientes_pj, COALESCE(COUNT_IF(NOT company), 0) AS clientes_pf,
       ABS(COALESCE(SUM(fixed_income), 0)) AS volume_operado_rf,
       ABS(COALESCE(SUM(equity), 0)) AS volume_operado_rv,
       COALESCE(SUM(cash), 0) AS saldo_cliente_total,
       COALESCE(CAST(SUM(cash) AS DOUBLE) / COUNT(cash), 0.0) AS saldo_cliente_medio
FROM stacked
GROUP BY ALL
HAVING SUM(position_rows) > 0
