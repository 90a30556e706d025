-- wide_number_columns: string columns holding a plain number of magnitude >= 1e9.
SELECT 'positions' AS table_name, 'codigo_assessor' AS column_name, COALESCE(bool_or(regexp_full_match(trim(codigo_assessor), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM positions
UNION ALL
SELECT 'positions' AS table_name, 'profissao' AS column_name, COALESCE(bool_or(regexp_full_match(trim(profissao), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM positions
UNION ALL
SELECT 'positions' AS table_name, 'sexo' AS column_name, COALESCE(bool_or(regexp_full_match(trim(sexo), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM positions
UNION ALL
SELECT 'positions' AS table_name, 'segmento' AS column_name, COALESCE(bool_or(regexp_full_match(trim(segmento), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM positions
UNION ALL
SELECT 'positions' AS table_name, 'fez_segundo_aporte' AS column_name, COALESCE(bool_or(regexp_full_match(trim(fez_segundo_aporte), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM positions
UNION ALL
SELECT 'positions' AS table_name, 'status' AS column_name, COALESCE(bool_or(regexp_full_match(trim(status), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM positions
UNION ALL
SELECT 'positions' AS table_name, 'ativou_em_m' AS column_name, COALESCE(bool_or(regexp_full_match(trim(ativou_em_m), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM positions
UNION ALL
SELECT 'positions' AS table_name, 'evadiu_em_m' AS column_name, COALESCE(bool_or(regexp_full_match(trim(evadiu_em_m), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM positions
UNION ALL
SELECT 'positions' AS table_name, 'operou_bolsa' AS column_name, COALESCE(bool_or(regexp_full_match(trim(operou_bolsa), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM positions
UNION ALL
SELECT 'positions' AS table_name, 'operou_fundo' AS column_name, COALESCE(bool_or(regexp_full_match(trim(operou_fundo), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM positions
UNION ALL
SELECT 'positions' AS table_name, 'operou_renda_fixa' AS column_name, COALESCE(bool_or(regexp_full_match(trim(operou_renda_fixa), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM positions
UNION ALL
SELECT 'positions' AS table_name, 'tipo_pessoa' AS column_name, COALESCE(bool_or(regexp_full_match(trim(tipo_pessoa), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM positions
UNION ALL
SELECT 'balances' AS table_name, 'nome_cliente' AS column_name, COALESCE(bool_or(regexp_full_match(trim(nome_cliente), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM balances
UNION ALL
SELECT 'balances' AS table_name, 'codigo_assessor' AS column_name, COALESCE(bool_or(regexp_full_match(trim(codigo_assessor), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM balances
UNION ALL
SELECT 'fixed_income_orders' AS table_name, 'codigo_assessor' AS column_name, COALESCE(bool_or(regexp_full_match(trim(codigo_assessor), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM fixed_income_orders
UNION ALL
SELECT 'fixed_income_orders' AS table_name, 'tipo_ativo' AS column_name, COALESCE(bool_or(regexp_full_match(trim(tipo_ativo), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM fixed_income_orders
UNION ALL
SELECT 'fixed_income_orders' AS table_name, 'ticker' AS column_name, COALESCE(bool_or(regexp_full_match(trim(ticker), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM fixed_income_orders
UNION ALL
SELECT 'fixed_income_orders' AS table_name, 'nome_papel' AS column_name, COALESCE(bool_or(regexp_full_match(trim(nome_papel), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM fixed_income_orders
UNION ALL
SELECT 'fixed_income_orders' AS table_name, 'indexador' AS column_name, COALESCE(bool_or(regexp_full_match(trim(indexador), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM fixed_income_orders
UNION ALL
SELECT 'fixed_income_orders' AS table_name, 'tipo_operacao' AS column_name, COALESCE(bool_or(regexp_full_match(trim(tipo_operacao), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM fixed_income_orders
UNION ALL
SELECT 'equity_orders' AS table_name, 'suitability' AS column_name, COALESCE(bool_or(regexp_full_match(trim(suitability), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM equity_orders
UNION ALL
SELECT 'equity_orders' AS table_name, 'codigo_assessor' AS column_name, COALESCE(bool_or(regexp_full_match(trim(codigo_assessor), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM equity_orders
UNION ALL
SELECT 'equity_orders' AS table_name, 'matriz' AS column_name, COALESCE(bool_or(regexp_full_match(trim(matriz), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM equity_orders
UNION ALL
SELECT 'equity_orders' AS table_name, 'ticker' AS column_name, COALESCE(bool_or(regexp_full_match(trim(ticker), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM equity_orders
UNION ALL
SELECT 'equity_orders' AS table_name, 'tipo_produto' AS column_name, COALESCE(bool_or(regexp_full_match(trim(tipo_produto), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM equity_orders
UNION ALL
SELECT 'equity_orders' AS table_name, 'canal' AS column_name, COALESCE(bool_or(regexp_full_match(trim(canal), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM equity_orders
UNION ALL
SELECT 'equity_orders' AS table_name, 'tipo_corretagem' AS column_name, COALESCE(bool_or(regexp_full_match(trim(tipo_corretagem), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM equity_orders
UNION ALL
SELECT 'equity_orders' AS table_name, 'mercado' AS column_name, COALESCE(bool_or(regexp_full_match(trim(mercado), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM equity_orders
UNION ALL
SELECT 'equity_orders' AS table_name, 'lado' AS column_name, COALESCE(bool_or(regexp_full_match(trim(lado), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM equity_orders
UNION ALL
SELECT 'asset_types' AS table_name, 'tipo_ativo' AS column_name, COALESCE(bool_or(regexp_full_match(trim(tipo_ativo), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM asset_types
UNION ALL
SELECT 'asset_types' AS table_name, 'categoria' AS column_name, COALESCE(bool_or(regexp_full_match(trim(categoria), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM asset_types
UNION ALL
SELECT 'professions' AS table_name, 'profissao' AS column_name, COALESCE(bool_or(regexp_full_match(trim(profissao), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM professions
UNION ALL
SELECT 'file_ledger' AS table_name, 'nome_arquivo' AS column_name, COALESCE(bool_or(regexp_full_match(trim(nome_arquivo), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM file_ledger
UNION ALL
SELECT 'file_ledger' AS table_name, 'nome_tabela' AS column_name, COALESCE(bool_or(regexp_full_match(trim(nome_tabela), '[+-]?0*[1-9][0-9]{9,}(\.[0-9]+)?')), false) AS wide FROM file_ledger
