-- client_profile_conflicts: clients with several profile variants and the fields that differ.
-- Uses the view client_profiles.
SELECT codigo_cliente, COUNT(*) AS variants,
    list_sort(list_filter([
        CASE WHEN COUNT(DISTINCT {'v': nome_cliente}) > 1 THEN 'nome_cliente' END,
        CASE WHEN COUNT(DISTINCT {'v': profissao}) > 1 THEN 'profissao' END,
        CASE WHEN COUNT(DISTINCT {'v': sexo}) > 1 THEN 'sexo' END,
        CASE WHEN COUNT(DISTINCT {'v': segmento}) > 1 THEN 'segmento' END,
        CASE WHEN COUNT(DISTINCT {'v': data_nascimento}) > 1 THEN 'data_nascimento' END,
        CASE WHEN COUNT(DISTINCT {'v': suitability}) > 1 THEN 'suitability' END,
        CASE WHEN COUNT(DISTINCT {'v': data_cadastro}) > 1 THEN 'data_cadastro' END,
        CASE WHEN COUNT(DISTINCT {'v': data_ativacao}) > 1 THEN 'data_ativacao' END,
        CASE WHEN COUNT(DISTINCT {'v': data_ativacao_300k}) > 1 THEN 'data_ativacao_300k' END,
        CASE WHEN COUNT(DISTINCT {'v': data_evasao}) > 1 THEN 'data_evasao' END,
        CASE WHEN COUNT(DISTINCT {'v': patrimonio_declarado}) > 1 THEN 'patrimonio_declarado' END,
        CASE WHEN COUNT(DISTINCT {'v': tipo_pessoa}) > 1 THEN 'tipo_pessoa' END,
        CASE WHEN COUNT(DISTINCT {'v': codigo_assessor}) > 1 THEN 'codigo_assessor' END
    ], lambda x: x IS NOT NULL)) AS varying_columns
FROM client_profiles
GROUP BY codigo_cliente
HAVING COUNT(*) > 1
