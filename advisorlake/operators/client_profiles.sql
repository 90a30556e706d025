-- client_profiles: distinct profile variants joined to names, suitability and 300K month.
-- Uses the activation query registered as the view activation_300k.
SELECT DISTINCT
    p.codigo_cliente,
    s.nome_cliente,
    p.profissao,
    p.sexo,
    p.segmento,
    CAST(p.data_nascimento AS DATE) AS data_nascimento,
    rv.suitability,
    CAST(date_trunc('month', p.data_cadastro) AS DATE) AS data_cadastro,
    CASE WHEN p.ativou_em_m = 'Sim' THEN CAST(date_trunc('month', p.data_posicao) AS DATE) END
        AS data_ativacao,
    a.data_ativacao_300k,
    CASE WHEN p.evadiu_em_m = 'Sim' THEN CAST(date_trunc('month', p.data_posicao) AS DATE) END
        AS data_evasao,
    p.aplicacao_financeira_declarada_ajustada AS patrimonio_declarado,
    CASE WHEN p.tipo_pessoa = 'PESSOA JURÍDICA' THEN 'PJ' ELSE 'PF' END AS tipo_pessoa,
    p.codigo_assessor
FROM positions p
JOIN balances s ON p.codigo_cliente = s.codigo_cliente AND s.nome_cliente IS NOT NULL
LEFT JOIN equity_orders rv ON p.codigo_cliente = rv.codigo_cliente
LEFT JOIN activation_300k a ON p.codigo_cliente = a.codigo_cliente
WHERE p.codigo_cliente IS NOT NULL
