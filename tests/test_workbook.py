"""Workbook decoding: a small .xlsx written here decodes back to its cells."""

from __future__ import annotations

import os
import tempfile
import zipfile

from advisorlake.sources.workbook import list_landing_folder, read_report_rows

WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Relatorio" sheetId="1" r:id="rId1"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>"""
STRINGS = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>Conta</t></si><si><t>Cliente</t></si><si><t>Data</t></si><si><r><t>Ana </t></r><r><t>Souza</t></r></si>
</sst>"""
STYLES = """<?xml version="1.0" encoding="UTF-8"?>
<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="4"/></cellXfs></styleSheet>"""
# Made-up sheet: a header, one data row with a gap, an empty row and a text row.
SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c></row>
<row r="2"><c r="A2"><v>1234567</v></c><c r="B2" t="s"><v>3</v></c><c r="D2" s="1"><v>45292.5</v></c></row>
<row r="3"><c r="A3" t="s"/></row>
<row r="4"><c r="B4" t="inlineStr"><is><t>R$ 1.234,56</t></is></c><c r="C4" s="2"><v>7.5</v></c></row>
</sheetData></worksheet>"""


def write_workbook(path: str, sheet: str = SHEET) -> None:
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", STRINGS)
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/worksheets/sheet1.xml", sheet)


def test_decode_first_sheet_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    write_workbook(os.path.join(folder, "saldo_20240101_01-01-2024-06-00-00.xlsx"))
    with open(os.path.join(folder, "broken_1_2.xlsx"), "wb") as f:
        f.write(b"not a zip file")  # made-up corrupt workbook
    rows = {r["row_num"]: r["cells"] for r in read_report_rows(spark, folder).collect()}
    assert sorted(rows) == [1, 2, 4]
    header = [c["text"] if c else None for c in rows[1]]
    assert header == ["Conta", "Cliente", None, "Data"]
    data = [(c["kind"], c["text"]) if c else None for c in rows[2]]
    assert data == [("number", "1234567"), ("text", "Ana Souza"), None, ("date", "45292.5")]
    assert [(c["kind"], c["text"]) if c else None for c in rows[4]] == [
        None, ("text", "R$ 1.234,56"), ("number", "7.5")]
    listing = {r["file_path"].split("/")[-1]: r["size_bytes"]
               for r in list_landing_folder(spark, folder).collect()}
    assert set(listing) == {"saldo_20240101_01-01-2024-06-00-00.xlsx", "broken_1_2.xlsx"}


def test_damaged_sheet_gives_no_rows_and_missing_positions_are_counted(spark):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    start, end = SHEET[:SHEET.index("<row")], "</sheetData></worksheet>"
    rows = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c></row>' for i in range(1, 12_001))
    # Made-up damage: a sheet that breaks off, and a reference to a text that does not exist.
    write_workbook(os.path.join(folder, "cut.xlsx"), start + rows)
    write_workbook(os.path.join(folder, "text.xlsx"), start + rows + '<row r="12001"><c r="A12001" t="s"><v>99</v></c></row>' + end)
    write_workbook(os.path.join(folder, "whole.xlsx"), start + rows + end)
    write_workbook(os.path.join(folder, "bare.xlsx"), start + "<row><c><v>1</v></c><c/><c><v>3</v></c></row><row><c><v>4</v></c></row>" + end)
    found = {}
    for r in read_report_rows(spark, folder).collect():
        found.setdefault(r["file_path"].split("/")[-1], []).append((r["row_num"], [c and c["text"] for c in r["cells"]]))
    assert set(found) == {"whole.xlsx", "bare.xlsx"}
    assert len(found["whole.xlsx"]) == 12_000
    assert found["bare.xlsx"] == [(1, ["1", None, "3"]), (2, ["4"])]
