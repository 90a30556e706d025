"""Report workbooks (.xlsx) decoded to sheet rows on the executors.

``read_report_rows`` lists workbooks with Spark's ``binaryFile`` source and
decodes each file's first sheet inside ``mapInPandas``: one Python worker per
task, one workbook at a time, rows emitted in bounded batches. The output has
the shape every cleaner expects: ``file_path``, ``row_num`` (the sheet row; 1
is the header) and ``cells`` (element i is column i+1, a ``struct<kind, text>``
or NULL for a blank cell). Only empty rows are skipped; all typing happens
later in Spark expressions. A file that cannot be read yields no rows, so its
load fails on its own without stopping the others.

The decoder reads only what the reports use: shared and inline strings,
numbers, booleans, and the number formats that mark a number as a date.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorlake.schemas import REPORT_ROWS

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that show a date or time (ECMA-376, 18.8.30).
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}
DATE_TOKENS = re.compile(r"[dmyhs]", re.IGNORECASE)
BATCH_ROWS = 5000


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    try:
        root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t"))
            for si in root.findall("m:si", NS)]


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ElementTree.fromstring(book.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for fmt in root.findall("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", ""))
        custom[int(fmt.get("numFmtId"))] = bool(DATE_TOKENS.search(code))
    styles = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
        fmt_id = int(xf.get("numFmtId", "0"))
        if fmt_id in BUILTIN_DATE_FORMATS or custom.get(fmt_id, False):
            styles.add(i)
    return styles


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", NS)
    rel_id = sheet.get(f"{{{NS['r']}}}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    raise KeyError("first sheet not found")


def _cell(c: ElementTree.Element, strings: list[str], date_styles: set[int]):
    kind = c.get("t", "n")
    if kind == "inlineStr":
        text = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
        return {"kind": "text", "text": text}
    v = c.find("m:v", NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return {"kind": "text", "text": strings[int(v.text)]}
    if kind in ("str", "e"):
        return {"kind": "text", "text": v.text}
    if kind == "b":
        return {"kind": "text", "text": "TRUE" if v.text == "1" else "FALSE"}
    is_date = int(c.get("s", "0")) in date_styles
    return {"kind": "date" if is_date else "number", "text": v.text}


def decode_first_sheet(path: str, content: bytes) -> Iterator[tuple[str, int, list]]:
    """Yield (path, row number, cells) for each non-empty row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = _shared_strings(book)
        date_styles = _date_styles(book)
        # Rows and cells may leave out their position; they then follow the one before.
        number = 0
        with book.open(_first_sheet_path(book)) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if row.tag != f"{{{NS['m']}}}row":
                    continue
                number = int(row.get("r", number + 1))
                values, column = {}, -1
                for c in row.findall("m:c", NS):
                    column = _column_index(c.get("r")) if c.get("r") else column + 1
                    cell = _cell(c, strings, date_styles)
                    if cell is not None and cell["text"] != "":
                        values[column] = cell
                if values:
                    cells = [values.get(i) for i in range(max(values) + 1)]
                    yield path, number, cells
                row.clear()


def _is_readable(path: str, content: bytes) -> bool:
    """Whether the first sheet can be decoded to its end."""
    try:
        for _ in decode_first_sheet(path, content):
            pass
    except Exception:  # damaged files fail in any step, from unzipping to a cell's style
        return False
    return True


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of all readable workbooks.

    A damaged workbook gives no rows at all, so that its load fails alone and
    never replaces a month with a part of it. Reading a sheet twice keeps only
    ``BATCH_ROWS`` rows in memory.
    """
    for batch in batches:
        for path, content in zip(batch["path"], map(bytes, batch["content"])):
            if not _is_readable(path, content):
                continue
            rows = decode_first_sheet(path, content)
            while out := list(islice(rows, BATCH_ROWS)):
                yield pd.DataFrame(out, columns=["file_path", "row_num", "cells"])


def list_landing_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """The landing listing: path, modification time and size of each file.

    Uses the ``binaryFile`` source without reading ``content``, so only file
    metadata is touched.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "false").load(folder))
    return files.select(F.col("path").alias("file_path"),
                        F.col("modificationTime").alias("modified_at"),
                        F.col("length").alias("size_bytes"))


def read_report_rows(spark: SparkSession, paths: DataFrame | str,
                     pattern: str = "*.xlsx") -> DataFrame:
    """Decode workbooks to sheet rows.

    ``paths`` is a folder or a DataFrame with a ``file_path`` column (such as
    the files a load has chosen); only those files are read.
    """
    if isinstance(paths, str):
        binary = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(paths)
                  .select("path", "content"))
    else:
        chosen = [r[0] for r in paths.select("file_path").distinct().collect()]
        if not chosen:
            return spark.createDataFrame([], REPORT_ROWS)
        binary = spark.read.format("binaryFile").load(chosen).select("path", "content")
    # binaryFile packs small files into one task and gives a large one its own;
    # the bytes are decoded where they were read, never shuffled.
    return binary.mapInPandas(_decode_batches, REPORT_ROWS)
