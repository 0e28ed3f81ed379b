"""Reading the first sheet of spreadsheet exports (.xlsx) as a table.

The files are read with Spark's ``binaryFile`` source and parsed on the executors, one
task per workbook (a zip container cannot be split; the format caps a sheet at 1,048,576
rows). Each data row becomes one row with ``source_file`` (the file name), ``source_row``
(its sheet row number) and its cells by header name; the declared schema then casts the
cells, so codes stay text exactly as stored and dates stored as day serials become dates.
"""

from __future__ import annotations

import codecs
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts read as missing, as the spreadsheet reader of the original reports did.
DEFAULT_NA_VALUES = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_OPENING = re.compile(r"<(\w+:)?worksheet\b[^>]*>")
_ROW_NUMBER = re.compile(r"""\sr=["'](\d+)["']""")
# A cell with nothing but a value that is written as it is; text mostly stands among the shared strings.
_PLAIN_CELL = re.compile(r'<c r="([A-Z]+)[0-9]+"(?: s="[0-9]+")?(?: t="(s|n|b|str|e|d)")?(?:/>|><v>([^<&\r]*)</v></c>)')

RAW_SCHEMA = "source_file string, source_row long, cells map<string,string>"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_NS}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find(f"{_NS}sheets/{_NS}sheet")
    rid = sheet.get(f"{_REL_NS}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{_NS}si")]


def _parsed_cells(markup: str) -> Iterator[tuple[str, str, str | None]]:
    """(letters, kind, text) of each cell of a sheet of one row."""
    for c in ElementTree.fromstring(markup).iter(f"{_NS}c"):
        m, kind = _CELL_REF.match(c.get("r", "")), c.get("t", "n")
        held = c.find(f"{_NS}is" if kind == "inlineStr" else f"{_NS}v")
        text = None if held is None else _text(held) if kind == "inlineStr" else held.text
        yield m.group(1) if m else "", kind, text


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """(sheet row number, {column number: cell text}) for each non-empty row of the first
    sheet. Shared and inline strings, numbers as stored, booleans and cached formula
    results are read; sparse cells are simply absent.

    A row of plain cells, as exports have them, is read by one pattern, which takes a fraction
    of an XML parser's time. Any other row goes through the parser."""
    columns: dict[str, int] = {}
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        with zf.open(_first_sheet_path(zf)) as file:
            wide = file.peek(2)[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
            sheet = io.TextIOWrapper(file, "utf-16" if wide else "utf-8-sig", newline="")
            opening, rest = None, ""
            while chunk := sheet.read(1 << 16):
                rest += chunk
                opening = opening or _OPENING.search(rest)
                if not opening:
                    continue
                prefix = opening[1] or ""
                *rows, rest = rest.split(f"</{prefix}row>")
                for row in rows:
                    # Rows without cells may be closed in their own tag and so stand before this one.
                    row = row[row.rindex(f"<{prefix}row"):]
                    found = _PLAIN_CELL.findall(row)
                    if len(found) != row.count(f"<{prefix}c"):
                        found = _parsed_cells(f"{opening[0]}{row}</{prefix}row></{prefix}worksheet>")
                    cells: dict[int, str] = {}
                    for letters, kind, text in found:
                        if not text and (text is None or kind != "inlineStr"):
                            continue
                        if kind == "s":
                            text = strings[int(text)]
                        elif kind == "b":
                            text = "TRUE" if text == "1" else "FALSE"
                        if letters not in columns:
                            columns[letters] = _column_index(letters)
                        cells[columns[letters] or len(cells) + 1] = text
                    if cells:
                        yield int(_ROW_NUMBER.search(row)[1]), cells


def _parse_batches(header_row: int, skip_first_data_row: bool, na_values: frozenset[str]):
    def batch_of(name: str, rows: list[int], ends: list[int], keys: list[str], values: list[str | None]) -> pa.RecordBatch:
        cells = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys, pa.string()), pa.array(values, pa.string()))
        return pa.RecordBatch.from_arrays(
            [pa.array([name] * len(rows), pa.string()), pa.array(rows, pa.int64()), cells], names=["source_file", "source_row", "cells"]
        )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                name = path.rsplit("/", 1)[-1]
                headers: dict[int, str] = {}
                rows, ends, keys, texts = [], [0], [], []
                first_data_seen = False
                for row_no, values in sheet_rows(content):
                    if row_no < header_row:
                        continue
                    if row_no == header_row:
                        headers = {c: (v.strip() or f"column_{c}") for c, v in values.items()}
                        continue
                    if skip_first_data_row and not first_data_seen:
                        first_data_seen = True
                        continue
                    first_data_seen = True
                    for c in sorted(values):
                        keys.append(headers.get(c) or f"column_{c}")
                        texts.append(None if values[c] in na_values else values[c])
                    rows.append(row_no)
                    ends.append(len(keys))
                    if len(rows) >= 50_000:
                        yield batch_of(name, rows, ends, keys, texts)
                        rows, ends, keys, texts = [], [0], [], []
                if rows:
                    yield batch_of(name, rows, ends, keys, texts)

    return parse


def read_workbook_cells(
    spark: SparkSession,
    path: str,
    header_row: int = 1,
    skip_first_data_row: bool = False,
    na_values: Sequence[str] = DEFAULT_NA_VALUES,
) -> DataFrame:
    """One row per data row of each workbook under ``path`` (file, folder or glob):
    source_file, source_row and a map from header text to cell text."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    parse = _parse_batches(header_row, skip_first_data_row, frozenset(na_values))
    return files.mapInArrow(parse, RAW_SCHEMA)


def _typed(cell: Column, data_type: T.DataType) -> Column:
    """Cell text to ``data_type``; day serials (days since 1899-12-30) read as dates and
    timestamps, other text through the usual casts; unreadable text gives null."""
    serial = cell.try_cast("double")
    if isinstance(data_type, T.DateType):
        from_serial = F.date_add(F.lit("1899-12-30").cast("date"), F.floor(serial).cast("int"))
        return F.when(serial.isNotNull(), from_serial).otherwise(
            F.coalesce(cell.try_cast("date"), F.try_to_date(cell, "M/d/yyyy"))
        )
    if isinstance(data_type, T.TimestampType):
        seconds = F.round((serial - F.lit(25569.0)) * F.lit(86400.0)).cast("long")
        return F.when(serial.isNotNull(), F.timestamp_seconds(seconds)).otherwise(cell.try_cast("timestamp"))
    return cell.try_cast(data_type)


def read_workbooks(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header_row: int = 1,
    skip_first_data_row: bool = False,
    na_values: Sequence[str] = DEFAULT_NA_VALUES,
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """The first sheet of each workbook under ``path`` as a table with ``schema``.

    Columns are found by header text: ``header_names`` maps a schema column to the header
    of the export (default: the column name itself); a blank header is named
    ``column_<n>`` by position.
    ``source_file`` and ``source_row`` come from the file and sheet row when the schema
    declares them. The header sits on sheet row ``header_row``; ``skip_first_data_row``
    drops the row under it in each file (a notes row in the clerks' logs).
    """
    raw = read_workbook_cells(spark, path, header_row, skip_first_data_row, na_values)
    cols = []
    for field in schema.fields:
        if field.name in ("source_file", "source_row"):
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            header = (header_names or {}).get(field.name, field.name)
            cols.append(_typed(F.col("cells")[header], field.dataType).alias(field.name))
    return raw.select(*cols)
