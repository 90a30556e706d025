-- clean_positions_report: typed client snapshot rows of every position report.
WITH files AS (
    SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name
    FROM landed_files
    WHERE regexp_extract(regexp_extract(file_path, '[^/]*$'), '^(positivador|saldo|ordens_rf|ordens_rv)_.*_.*\.xlsx$', 1) = 'positivador'
),
h AS (
    SELECT rr.file_path, list_transform(rr.cells, lambda c: c."text") AS labels
    FROM report_rows rr JOIN files USING (file_path) WHERE rr.row_num = 1
)
SELECT r.file_path, r.row_num,
    CASE WHEN r.cells[list_position(h.labels, 'Assessor')]."text" IS NULL OR trim(r.cells[list_position(h.labels, 'Assessor')]."text") = '' THEN NULL WHEN starts_with(r.cells[list_position(h.labels, 'Assessor')]."text", 'A') THEN r.cells[list_position(h.labels, 'Assessor')]."text" ELSE 'A' || r.cells[list_position(h.labels, 'Assessor')]."text" END AS codigo_assessor,
    CASE WHEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Cliente')]."text") AS DECIMAL(38,8)) = floor(TRY_CAST(trim(r.cells[list_position(h.labels, 'Cliente')]."text") AS DECIMAL(38,8))) THEN CAST(TRY_CAST(trim(r.cells[list_position(h.labels, 'Cliente')]."text") AS DECIMAL(38,8)) AS BIGINT) END AS codigo_cliente,
    r.cells[list_position(h.labels, 'Profissão')]."text" AS profissao,
    r.cells[list_position(h.labels, 'Sexo')]."text" AS sexo,
    r.cells[list_position(h.labels, 'Segmento')]."text" AS segmento,
    CASE WHEN r.cells[list_position(h.labels, 'Data de Cadastro')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(r.cells[list_position(h.labels, 'Data de Cadastro')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(r.cells[list_position(h.labels, 'Data de Cadastro')]."text"), '%Y-%m-%d'), try_strptime(trim(r.cells[list_position(h.labels, 'Data de Cadastro')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END AS data_cadastro,
    r.cells[list_position(h.labels, 'Fez Segundo Aporte?')]."text" AS fez_segundo_aporte,
    CASE WHEN r.cells[list_position(h.labels, 'Data de Nascimento')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(r.cells[list_position(h.labels, 'Data de Nascimento')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(r.cells[list_position(h.labels, 'Data de Nascimento')]."text"), '%Y-%m-%d'), try_strptime(trim(r.cells[list_position(h.labels, 'Data de Nascimento')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END AS data_nascimento,
    r.cells[list_position(h.labels, 'Status')]."text" AS status,
    r.cells[list_position(h.labels, 'Ativou em M?')]."text" AS ativou_em_m,
    r.cells[list_position(h.labels, 'Evadiu em M?')]."text" AS evadiu_em_m,
    r.cells[list_position(h.labels, 'Operou Bolsa?')]."text" AS operou_bolsa,
    r.cells[list_position(h.labels, 'Operou Fundo?')]."text" AS operou_fundo,
    r.cells[list_position(h.labels, 'Operou Renda Fixa?')]."text" AS operou_renda_fixa,
    CASE WHEN r.cells[list_position(h.labels, 'Aplicação Financeira Declarada Ajustada')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Aplicação Financeira Declarada Ajustada')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Aplicação Financeira Declarada Ajustada')]."text") AS DECIMAL(20,4)) END AS aplicacao_financeira_declarada_ajustada,
    CASE WHEN r.cells[list_position(h.labels, 'Receita no Mês')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Receita no Mês')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Receita no Mês')]."text") AS DECIMAL(20,4)) END AS receita_no_mes,
    CASE WHEN r.cells[list_position(h.labels, 'Receita Bovespa')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Receita Bovespa')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Receita Bovespa')]."text") AS DECIMAL(20,4)) END AS receita_bovespa,
    CASE WHEN r.cells[list_position(h.labels, 'Receita Futuros')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Receita Futuros')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Receita Futuros')]."text") AS DECIMAL(20,4)) END AS receita_futuros,
    CASE WHEN r.cells[list_position(h.labels, 'Receita RF Bancários')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Receita RF Bancários')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Receita RF Bancários')]."text") AS DECIMAL(20,4)) END AS receita_rf_bancarios,
    CASE WHEN r.cells[list_position(h.labels, 'Receita RF Privados')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Receita RF Privados')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Receita RF Privados')]."text") AS DECIMAL(20,4)) END AS receita_rf_privados,
    CASE WHEN r.cells[list_position(h.labels, 'Receita RF Públicos')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Receita RF Públicos')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Receita RF Públicos')]."text") AS DECIMAL(20,4)) END AS receita_rf_publicos,
    CASE WHEN r.cells[list_position(h.labels, 'Captação Bruta em M')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Captação Bruta em M')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Captação Bruta em M')]."text") AS DECIMAL(20,4)) END AS captacao_bruta_em_m,
    CASE WHEN r.cells[list_position(h.labels, 'Resgate em M')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Resgate em M')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Resgate em M')]."text") AS DECIMAL(20,4)) END AS resgate_em_m,
    CASE WHEN r.cells[list_position(h.labels, 'Captação Líquida em M')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Captação Líquida em M')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Captação Líquida em M')]."text") AS DECIMAL(20,4)) END AS captacao_liquida_em_m,
    CASE WHEN r.cells[list_position(h.labels, 'Captação TED')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Captação TED')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Captação TED')]."text") AS DECIMAL(20,4)) END AS captacao_ted,
    CASE WHEN r.cells[list_position(h.labels, 'Captação ST')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Captação ST')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Captação ST')]."text") AS DECIMAL(20,4)) END AS captacao_st,
    CASE WHEN r.cells[list_position(h.labels, 'Captação OTA')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Captação OTA')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Captação OTA')]."text") AS DECIMAL(20,4)) END AS captacao_ota,
    CASE WHEN r.cells[list_position(h.labels, 'Captação RF')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Captação RF')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Captação RF')]."text") AS DECIMAL(20,4)) END AS captacao_rf,
    CASE WHEN r.cells[list_position(h.labels, 'Captação TD')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Captação TD')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Captação TD')]."text") AS DECIMAL(20,4)) END AS captacao_td,
    CASE WHEN r.cells[list_position(h.labels, 'Captação PREV')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Captação PREV')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Captação PREV')]."text") AS DECIMAL(20,4)) END AS captacao_prev,
    CASE WHEN r.cells[list_position(h.labels, 'Net em M 1')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Net em M 1')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Net em M 1')]."text") AS DECIMAL(20,4)) END AS net_em_m_1,
    CASE WHEN r.cells[list_position(h.labels, 'Net Em M')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Net Em M')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Net Em M')]."text") AS DECIMAL(20,4)) END AS net_em_m,
    CASE WHEN r.cells[list_position(h.labels, 'Net Renda Fixa')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Net Renda Fixa')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Net Renda Fixa')]."text") AS DECIMAL(20,4)) END AS net_renda_fixa,
    CASE WHEN r.cells[list_position(h.labels, 'Net Fundos Imobiliários')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Net Fundos Imobiliários')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Net Fundos Imobiliários')]."text") AS DECIMAL(20,4)) END AS net_fundos_imobiliarios,
    CASE WHEN r.cells[list_position(h.labels, 'Net Renda Variável')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Net Renda Variável')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Net Renda Variável')]."text") AS DECIMAL(20,4)) END AS net_renda_variavel,
    CASE WHEN r.cells[list_position(h.labels, 'Net Fundos')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Net Fundos')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Net Fundos')]."text") AS DECIMAL(20,4)) END AS net_fundos,
    CASE WHEN r.cells[list_position(h.labels, 'Net Financeiro')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Net Financeiro')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Net Financeiro')]."text") AS DECIMAL(20,4)) END AS net_financeiro,
    CASE WHEN r.cells[list_position(h.labels, 'Net Previdência')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Net Previdência')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Net Previdência')]."text") AS DECIMAL(20,4)) END AS net_previdencia,
    CASE WHEN r.cells[list_position(h.labels, 'Net Outros')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Net Outros')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Net Outros')]."text") AS DECIMAL(20,4)) END AS net_outros,
    CASE WHEN r.cells[list_position(h.labels, 'Receita Aluguel')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Receita Aluguel')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Receita Aluguel')]."text") AS DECIMAL(20,4)) END AS receita_aluguel,
    CASE WHEN r.cells[list_position(h.labels, 'Receita Complemento Pacote Corretagem')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Receita Complemento Pacote Corretagem')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Receita Complemento Pacote Corretagem')]."text") AS DECIMAL(20,4)) END AS receita_complemento_pacote_corretagem,
    r.cells[list_position(h.labels, 'Tipo Pessoa')]."text" AS tipo_pessoa,
    CASE WHEN r.cells[list_position(h.labels, 'Data Posição')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(r.cells[list_position(h.labels, 'Data Posição')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(r.cells[list_position(h.labels, 'Data Posição')]."text"), '%Y-%m-%d'), try_strptime(trim(r.cells[list_position(h.labels, 'Data Posição')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END AS data_posicao,
    CASE WHEN r.cells[list_position(h.labels, 'Data Atualização')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(r.cells[list_position(h.labels, 'Data Atualização')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(r.cells[list_position(h.labels, 'Data Atualização')]."text"), '%Y-%m-%d'), try_strptime(trim(r.cells[list_position(h.labels, 'Data Atualização')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END AS data_atualizacao
FROM report_rows r JOIN files USING (file_path) LEFT JOIN h USING (file_path)
WHERE r.row_num > 1
