-- advisor_month_over_month: custody, net inflow and revenue against the previous calendar month.
-- Uses the view advisor_monthly.
SELECT c.data_referencia, c.codigo_assessor,
       c.net_total, p.net_total AS net_total_anterior,
       c.net_total - p.net_total AS net_total_variacao,
       c.captacao_liquida_total, p.captacao_liquida_total AS captacao_liquida_total_anterior,
       c.captacao_liquida_total - p.captacao_liquida_total AS captacao_liquida_total_variacao,
       c.receita_bruta_total, p.receita_bruta_total AS receita_bruta_total_anterior,
       c.receita_bruta_total - p.receita_bruta_total AS receita_bruta_total_variacao
FROM advisor_monthly c
LEFT JOIN advisor_monthly p
    ON p.codigo_assessor = c.codigo_assessor
   AND CAST(p.data_referencia + INTERVAL 1 MONTH AS DATE) = c.data_referencia
