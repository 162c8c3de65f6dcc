"""Spreadsheet workbooks (.xlsx): first sheet, first row as header.

A folder is listed with the ``binaryFile`` source and each workbook is decoded inside
its task (an .xlsx file is a zip of XML parts), so the driver never holds file
contents. Rows are mapped by header name onto a caller-given schema of text columns;
header names missing from a workbook give null cells.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from fieldpulse.session import ensure_on_executors

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_ROW, _CELL, _VALUE, _TEXT = (f"{{{_NS['m']}}}{tag}" for tag in ("row", "c", "v", "t"))
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


# Rows that a task decodes before it hands them on.
BATCH_ROWS = 10_000


@lru_cache(1 << 15)
def _column_index(column: str) -> int:
    letters = re.match(r"[A-Z]+", column).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_part(z: zipfile.ZipFile) -> str:
    try:
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        first = book.find("m:sheets/m:sheet", _NS)
        rid = first.get(_REL)
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    except (KeyError, AttributeError):
        pass
    return "xl/worksheets/sheet1.xml"


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join([t.text or "" for t in cell.iter(_TEXT)])
    value = cell.find(_VALUE)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return value.text


def read_xlsx(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as text cells (numbers as stored)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        sheet = ElementTree.fromstring(z.read(_first_sheet_part(z)))
    rows = []
    for row in sheet.iter(_ROW):
        cells: dict[int, str | None] = {}
        for c in row.findall(_CELL):
            cells[_column_index(c.get("r").rstrip("0123456789"))] = _cell_text(c, shared)
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbooks(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Rows of every workbook under ``path`` with the given header columns (text)."""
    out_schema = StructType(
        [StructField("_file_path", StringType()), StructField("_row_no", StringType())]
        + [StructField(c, StringType()) for c in columns]
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = []
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                rows = read_xlsx(bytes(content))
                if not rows:
                    continue
                header = [h if h is not None else "" for h in rows[0]]
                position = {}
                for i, h in enumerate(header):
                    position.setdefault(h, i)
                places = [position.get(c, sys.maxsize) for c in columns]
                for n, r in enumerate(rows[1:], start=1):
                    records.append((file_path, str(n), *[r[i] if i < len(r) else None for i in places]))
                if len(records) >= BATCH_ROWS:
                    yield pd.DataFrame(records, columns=out_schema.names, dtype=object)
                    records = []
        if records:
            yield pd.DataFrame(records, columns=out_schema.names, dtype=object)

    ensure_on_executors(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    return files.mapInPandas(decode, out_schema)
