"""Table schemas, report header maps and the measure lists of the KPIs.

Column names stay in Portuguese because they are the data contract that the
office's users read; everything else in the package is English.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 4)
PRICE = T.DecimalType(20, 8)
STR = T.StringType()
LONG = T.LongType()
DATE = T.DateType()
TS_NTZ = T.TimestampNTZType()
TS = T.TimestampType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Position report: header label -> column, in the table's column order.
POSITION_HEADERS: list[tuple[str, str, str]] = [
    # (report header, column, kind of value)
    ("Assessor", "codigo_assessor", "advisor"),
    ("Cliente", "codigo_cliente", "whole"),
    ("Profissão", "profissao", "text"),
    ("Sexo", "sexo", "text"),
    ("Segmento", "segmento", "text"),
    ("Data de Cadastro", "data_cadastro", "timestamp"),
    ("Fez Segundo Aporte?", "fez_segundo_aporte", "text"),
    ("Data de Nascimento", "data_nascimento", "timestamp"),
    ("Status", "status", "text"),
    ("Ativou em M?", "ativou_em_m", "text"),
    ("Evadiu em M?", "evadiu_em_m", "text"),
    ("Operou Bolsa?", "operou_bolsa", "text"),
    ("Operou Fundo?", "operou_fundo", "text"),
    ("Operou Renda Fixa?", "operou_renda_fixa", "text"),
    ("Aplicação Financeira Declarada Ajustada", "aplicacao_financeira_declarada_ajustada", "number"),
    ("Receita no Mês", "receita_no_mes", "number"),
    ("Receita Bovespa", "receita_bovespa", "number"),
    ("Receita Futuros", "receita_futuros", "number"),
    ("Receita RF Bancários", "receita_rf_bancarios", "number"),
    ("Receita RF Privados", "receita_rf_privados", "number"),
    ("Receita RF Públicos", "receita_rf_publicos", "number"),
    ("Captação Bruta em M", "captacao_bruta_em_m", "number"),
    ("Resgate em M", "resgate_em_m", "number"),
    ("Captação Líquida em M", "captacao_liquida_em_m", "number"),
    ("Captação TED", "captacao_ted", "number"),
    ("Captação ST", "captacao_st", "number"),
    ("Captação OTA", "captacao_ota", "number"),
    ("Captação RF", "captacao_rf", "number"),
    ("Captação TD", "captacao_td", "number"),
    ("Captação PREV", "captacao_prev", "number"),
    ("Net em M 1", "net_em_m_1", "number"),
    ("Net Em M", "net_em_m", "number"),
    ("Net Renda Fixa", "net_renda_fixa", "number"),
    ("Net Fundos Imobiliários", "net_fundos_imobiliarios", "number"),
    ("Net Renda Variável", "net_renda_variavel", "number"),
    ("Net Fundos", "net_fundos", "number"),
    ("Net Financeiro", "net_financeiro", "number"),
    ("Net Previdência", "net_previdencia", "number"),
    ("Net Outros", "net_outros", "number"),
    ("Receita Aluguel", "receita_aluguel", "number"),
    ("Receita Complemento Pacote Corretagem", "receita_complemento_pacote_corretagem", "number"),
    ("Tipo Pessoa", "tipo_pessoa", "text"),
    ("Data Posição", "data_posicao", "timestamp"),
    ("Data Atualização", "data_atualizacao", "timestamp"),
]

# Balance report: header label -> column. data_saldo comes from the file name.
BALANCE_HEADERS: list[tuple[str, str, str]] = [
    ("Conta", "codigo_cliente", "whole"),
    ("Cliente", "nome_cliente", "text"),
    ("Assessor", "codigo_assessor", "advisor"),
    ("D0", "d0", "number"),
    ("D+1", "d1", "number"),
    ("D+2", "d2", "number"),
    ("D+3", "d3", "number"),
    ("Total", "saldo_total", "number"),
]

# Fixed-income order report: header label -> column.
FIXED_INCOME_HEADERS: list[tuple[str, str, str]] = [
    ("Data", "data_ordem", "date"),
    ("Cód. assessor", "codigo_assessor", "advisor"),
    ("Cód. conta", "codigo_cliente", "whole"),
    ("Tipo ativo", "tipo_ativo", "text"),
    ("Ticker", "ticker", "text"),
    ("Nome papel", "nome_papel", "text"),
    ("Indexador", "indexador", "text"),
    ("Vencimento", "data_vencimento", "date"),
    ("Tipo operação", "tipo_operacao", "text"),
    ("Quantidade", "quantidade", "whole"),
    ("Volume", "volume", "money"),
    ("Receita a dividir", "receita_a_dividir", "money"),
    ("PU Cliente", "pu_cliente", "price"),
    ("PU TMR", "pu_tmr", "price"),
    ("Taxa Cliente", "taxa_cliente", "rate"),
    ("Taxa TMR", "taxa_tmr", "rate"),
]

# Equity order report: header label -> column.
EQUITY_HEADERS: list[tuple[str, str, str]] = [
    ("Conta", "codigo_cliente", "whole"),
    ("Suitability", "suitability", "text"),
    ("Cod A", "codigo_assessor", "advisor"),
    ("Matriz", "matriz", "text"),
    ("Ativo", "ticker", "text"),
    ("Qtd", "quantidade", "whole"),
    ("Corretagem", "receita_corretagem", "money"),
    ("Volume Negociado", "volume", "money"),
    ("Produto", "tipo_produto", "text"),
    ("Canal", "canal", "text"),
    ("Tipo de Corretagem", "tipo_corretagem", "text"),
    ("Mercado", "mercado", "text"),
    ("Lado", "lado", "text"),
    ("Data", "data_ordem", "date"),
]

# Spark type of each kind of report value.
KIND_TYPES: dict[str, T.DataType] = {
    "advisor": STR, "whole": LONG, "text": STR, "timestamp": TS_NTZ,
    "date": DATE, "number": MONEY, "money": MONEY, "price": PRICE, "rate": PRICE,
}


def _table_schema(headers: list[tuple[str, str, str]],
                  extra: list[tuple[str, T.DataType]] = ()) -> T.StructType:
    return _schema([("id", LONG)] + [(c, KIND_TYPES[k]) for _, c, k in headers] + list(extra))


POSITIONS = _table_schema(POSITION_HEADERS)
BALANCES = _table_schema(BALANCE_HEADERS, [("data_saldo", DATE)])
FIXED_INCOME_ORDERS = _table_schema(FIXED_INCOME_HEADERS)
EQUITY_ORDERS = _table_schema(EQUITY_HEADERS)
ASSET_TYPES = _schema([("id", LONG), ("tipo_ativo", STR), ("categoria", STR)])
PROFESSIONS = _schema([("id", LONG), ("profissao", STR)])
FILE_LEDGER = _schema([("id", LONG), ("nome_arquivo", STR), ("nome_tabela", STR),
                       ("ultima_modificacao", TS), ("ultimo_processamento", TS)])
LANDED_FILES = _schema([("file_path", STR), ("modified_at", TS), ("size_bytes", LONG)])
CELL = T.StructType([T.StructField("kind", STR), T.StructField("text", STR)])
REPORT_ROWS = T.StructType([
    T.StructField("file_path", STR, False),
    T.StructField("row_num", T.IntegerType(), False),
    T.StructField("cells", T.ArrayType(CELL, True), False),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "positions": POSITIONS,
    "balances": BALANCES,
    "fixed_income_orders": FIXED_INCOME_ORDERS,
    "equity_orders": EQUITY_ORDERS,
    "asset_types": ASSET_TYPES,
    "professions": PROFESSIONS,
    "file_ledger": FILE_LEDGER,
}

# The four fact tables and the column that dates each row.
FACT_DATE_COLUMNS: dict[str, str] = {
    "positions": "data_posicao",
    "balances": "data_saldo",
    "fixed_income_orders": "data_ordem",
    "equity_orders": "data_ordem",
}
# The amount that sums up a fact table: custody, cash or traded volume.
FACT_AMOUNT_COLUMNS: dict[str, str] = {
    "positions": "net_em_m",
    "balances": "saldo_total",
    "fixed_income_orders": "volume",
    "equity_orders": "volume",
}
DATABASE_TABLES = ["positions", "balances", "fixed_income_orders", "equity_orders",
                   "asset_types", "professions", "file_ledger"]


# Report kinds: file-name prefix, target table, '_'-token holding the data date,
# header map and stored table name.
class ReportSpec:
    def __init__(self, report: str, target_table: str, table: str, date_token: int,
                 headers: list[tuple[str, str, str]], is_order: bool):
        self.report = report
        self.target_table = target_table
        self.table = table
        self.date_token = date_token
        self.headers = headers
        self.is_order = is_order

    @property
    def schema(self) -> T.StructType:
        return TABLE_SCHEMAS[self.table]


REPORTS: dict[str, ReportSpec] = {
    "positivador": ReportSpec("positivador", "tb_positivador", "positions", 2, POSITION_HEADERS, False),
    "saldo": ReportSpec("saldo", "tb_saldo", "balances", 2, BALANCE_HEADERS, False),
    "ordens_rf": ReportSpec("ordens_rf", "tb_ordens_rf", "fixed_income_orders", 3, FIXED_INCOME_HEADERS, True),
    "ordens_rv": ReportSpec("ordens_rv", "tb_ordens_rv", "equity_orders", 3, EQUITY_HEADERS, True),
}

# KPI measures: output column -> source column of positions, in output order.
CUSTODY_MEASURES = [
    ("net_total", "net_em_m"),
    ("net_renda_fixa", "net_renda_fixa"),
    ("net_fundos_imobiliarios", "net_fundos_imobiliarios"),
    ("net_renda_variavel", "net_renda_variavel"),
    ("net_fundos", "net_fundos"),
    ("net_financeiro", "net_financeiro"),
    ("net_previdencia", "net_previdencia"),
    ("net_outros", "net_outros"),
]
INFLOW_MEASURES = [
    ("captacao_bruta_total", "captacao_bruta_em_m"),
    ("resgate_total", "resgate_em_m"),
    ("captacao_liquida_total", "captacao_liquida_em_m"),
    ("captacao_ted_total", "captacao_ted"),
    ("captacao_st_total", "captacao_st"),
    ("captacao_ota_total", "captacao_ota"),
    ("captacao_rf_total", "captacao_rf"),
    ("captacao_td_total", "captacao_td"),
    ("captacao_prev_total", "captacao_prev"),
]
REVENUE_MEASURES = [
    ("receita_bruta_total", "receita_no_mes"),
    ("receita_bovespa_total", "receita_bovespa"),
    ("receita_futuros_total", "receita_futuros"),
    ("receita_rf_bancarios_total", "receita_rf_bancarios"),
    ("receita_rf_privados_total", "receita_rf_privados"),
    ("receita_rf_publicos_total", "receita_rf_publicos"),
    ("receita_aluguel_total", "receita_aluguel"),
    ("receita_complemento_total", "receita_complemento_pacote_corretagem"),
]
MONEY_MEASURES = CUSTODY_MEASURES + INFLOW_MEASURES + REVENUE_MEASURES
COUNT_MEASURES = ["clientes_novos", "clientes_perdidos", "clientes_pj", "clientes_pf"]
VOLUME_MEASURES = ["volume_operado_rf", "volume_operado_rv"]
BALANCE_MEASURES = ["saldo_cliente_total", "saldo_cliente_medio"]
KPI_MEASURES = [m for m, _ in MONEY_MEASURES] + COUNT_MEASURES + VOLUME_MEASURES + BALANCE_MEASURES

# Flag value that marks a yes in the position report (exact, case-sensitive).
YES = "Sim"
# tipo_pessoa value of a company client.
COMPANY_PERSON_TYPE = "PESSOA JURÍDICA"
# Net inflow from which a single month counts as a spike, and the 300K goal.
ACTIVATION_THRESHOLD = 300000

# Chart breakdowns: name, ranking measure, (label, measure) in chart order.
BREAKDOWNS: dict[str, tuple[str | tuple[str, str], list[tuple[str, str]]]] = {
    "revenue": ("receita_bruta_total", [
        ("BOVESPA", "receita_bovespa_total"),
        ("FUTUROS", "receita_futuros_total"),
        ("RF BANCÁRIOS", "receita_rf_bancarios_total"),
        ("RF PRIVADOS", "receita_rf_privados_total"),
        ("RF PÚBLICOS", "receita_rf_publicos_total"),
        ("ALUGUEL", "receita_aluguel_total"),
        ("COMPLEMENTO", "receita_complemento_total"),
    ]),
    "custody": ("net_total", [
        ("RF", "net_renda_fixa"),
        ("FII", "net_fundos_imobiliarios"),
        ("RV", "net_renda_variavel"),
        ("FUNDOS", "net_fundos"),
        ("FINANCEIRO", "net_financeiro"),
        ("PREVIDÊNCIA", "net_previdencia"),
        ("OUTROS", "net_outros"),
    ]),
    "inflow": ("captacao_liquida_total", [
        ("TED", "captacao_ted_total"),
        ("ST", "captacao_st_total"),
        ("OTA", "captacao_ota_total"),
        ("RF", "captacao_rf_total"),
        ("TD", "captacao_td_total"),
        ("PREV", "captacao_prev_total"),
    ]),
    "client_mix": (("clientes_pf", "clientes_pj"), [
        ("PESSOA FÍSICA", "clientes_pf"),
        ("PESSOA JURÍDICA", "clientes_pj"),
    ]),
    "volume": (("volume_operado_rf", "volume_operado_rv"), [
        ("RENDA FIXA", "volume_operado_rf"),
        ("RENDA VARIÁVEL", "volume_operado_rv"),
    ]),
}

# Categories of the asset type list.
FIXED_INCOME_CATEGORY = "Renda Fixa"
EQUITY_CATEGORY = "Renda Variável"

# Footer texts that end an order report (matched anywhere, any case).
ORDER_FOOTER_PATTERN = "(?i)(total|nenhum filtro aplicado|filtros aplicados)"
