-- header_drift: expected headers a file lacks and unexpected headers it carries.
WITH spec(report, header) AS (
    VALUES
    ('positivador', 'Assessor'),
    ('positivador', 'Cliente'),
    ('positivador', 'Profissão'),
    ('positivador', 'Sexo'),
    ('positivador', 'Segmento'),
    ('positivador', 'Data de Cadastro'),
    ('positivador', 'Fez Segundo Aporte?'),
    ('positivador', 'Data de Nascimento'),
    ('positivador', 'Status'),
    ('positivador', 'Ativou em M?'),
    ('positivador', 'Evadiu em M?'),
    ('positivador', 'Operou Bolsa?'),
    ('positivador', 'Operou Fundo?'),
    ('positivador', 'Operou Renda Fixa?'),
    ('positivador', 'Aplicação Financeira Declarada Ajustada'),
    ('positivador', 'Receita no Mês'),
    ('positivador', 'Receita Bovespa'),
    ('positivador', 'Receita Futuros'),
    ('positivador', 'Receita RF Bancários'),
    ('positivador', 'Receita RF Privados'),
    ('positivador', 'Receita RF Públicos'),
    ('positivador', 'Captação Bruta em M'),
    ('positivador', 'Resgate em M'),
    ('positivador', 'Captação Líquida em M'),
    ('positivador', 'Captação TED'),
    ('positivador', 'Captação ST'),
    ('positivador', 'Captação OTA'),
    ('positivador', 'Captação RF'),
    ('positivador', 'Captação TD'),
    ('positivador', 'Captação PREV'),
    ('positivador', 'Net em M 1'),
    ('positivador', 'Net Em M'),
    ('positivador', 'Net Renda Fixa'),
    ('positivador', 'Net Fundos Imobiliários'),
    ('positivador', 'Net Renda Variável'),
    ('positivador', 'Net Fundos'),
    ('positivador', 'Net Financeiro'),
    ('positivador', 'Net Previdência'),
    ('positivador', 'Net Outros'),
    ('positivador', 'Receita Aluguel'),
    ('positivador', 'Receita Complemento Pacote Corretagem'),
    ('positivador', 'Tipo Pessoa'),
    ('positivador', 'Data Posição'),
    ('positivador', 'Data Atualização'),
    ('saldo', 'Conta'),
    ('saldo', 'Cliente'),
    ('saldo', 'Assessor'),
    ('saldo', 'D0'),
    ('saldo', 'D+1'),
    ('saldo', 'D+2'),
    ('saldo', 'D+3'),
    ('saldo', 'Total'),
    ('ordens_rf', 'Data'),
    ('ordens_rf', 'Cód. assessor'),
    ('ordens_rf', 'Cód. conta'),
    ('ordens_rf', 'Tipo ativo'),
    ('ordens_rf', 'Ticker'),
    ('ordens_rf', 'Nome papel'),
    ('ordens_rf', 'Indexador'),
    ('ordens_rf', 'Vencimento'),
    ('ordens_rf', 'Tipo operação'),
    ('ordens_rf', 'Quantidade'),
    ('ordens_rf', 'Volume'),
    ('ordens_rf', 'Receita a dividir'),
    ('ordens_rf', 'PU Cliente'),
    ('ordens_rf', 'PU TMR'),
    ('ordens_rf', 'Taxa Cliente'),
    ('ordens_rf', 'Taxa TMR'),
    ('ordens_rv', 'Conta'),
    ('ordens_rv', 'Suitability'),
    ('ordens_rv', 'Cod A'),
    ('ordens_rv', 'Matriz'),
    ('ordens_rv', 'Ativo'),
    ('ordens_rv', 'Qtd'),
    ('ordens_rv', 'Corretagem'),
    ('ordens_rv', 'Volume Negociado'),
    ('ordens_rv', 'Produto'),
    ('ordens_rv', 'Canal'),
    ('ordens_rv', 'Tipo de Corretagem'),
    ('ordens_rv', 'Mercado'),
    ('ordens_rv', 'Lado'),
    ('ordens_rv', 'Data')
),
files AS (
    SELECT file_path,
           regexp_extract(regexp_extract(file_path, '[^/]*$'), '^(positivador|saldo|ordens_rf|ordens_rv)_.*_.*\.xlsx$', 1) AS report
    FROM landed_files
),
with_rows AS (
    SELECT file_path, report FROM files
    WHERE report <> '' AND file_path IN (SELECT file_path FROM report_rows)
),
labels AS (
    SELECT DISTINCT w.file_path, w.report, c."text" AS header
    FROM with_rows w
    JOIN (SELECT file_path, unnest(cells) AS c FROM report_rows WHERE row_num = 1) u USING (file_path)
    WHERE c."text" IS NOT NULL AND trim(c."text") <> ''
)
SELECT w.file_path, s.header, 'missing' AS status
FROM with_rows w JOIN spec s USING (report)
WHERE NOT EXISTS (SELECT 1 FROM labels l WHERE l.file_path = w.file_path AND l.header = s.header)
UNION ALL
SELECT l.file_path, l.header, 'extra'
FROM labels l
WHERE NOT EXISTS (SELECT 1 FROM spec s WHERE s.report = l.report AND s.header = l.header)
