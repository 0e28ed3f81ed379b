"""Reading spreadsheet exports: an exact round trip of small workbooks built by the test."""

import datetime as dt
import io
import os
import re
import tempfile
import time
import zipfile
from decimal import Decimal
from xml.etree import ElementTree

from pyspark.sql import types as T

from salesmart.sources.workbooks import read_workbooks, sheet_rows
from xlsx import workbook_bytes

SCHEMA = T.StructType([
    T.StructField("doc", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 4)),
    T.StructField("column_5", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
])


def _rows():
    # Made-up export rows: a title preamble, the header on row 3, a notes row under it,
    # a numeric-looking code stored as a number, a blank row, 'NA' text and sparse cells.
    return {
        1: {1: "DMS export"},
        2: {1: "generated by the test"},
        3: {1: "Doc No", 2: "Code", 3: "Day", 4: "Amount", 5: " "},
        4: {1: "notes row"},
        5: {1: "INV1", 2: 10010056, 3: (dt.date(2026, 3, 2) - dt.date(1899, 12, 30)).days, 4: "2847.93", 5: "x"},
        7: {1: "INV2", 2: "SKU-1_old", 4: 12.5},
        8: {1: "NA", 2: "Ñandu", 3: "3/2/2026", 4: "abc"},
    }


def test_round_trip_with_odd_cells(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    for name, shared in (("a.xlsx", False), ("b.xlsx", True)):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(workbook_bytes(_rows(), shared_strings=shared))
    headers = {"doc": "Doc No", "code": "Code", "day": "Day", "amount": "Amount"}
    df = read_workbooks(spark, folder, SCHEMA, header_row=3, skip_first_data_row=True, header_names=headers)
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    expected = []
    for name in ("a.xlsx", "b.xlsx"):
        expected += [
            ("INV1", "10010056", dt.date(2026, 3, 2), Decimal("2847.9300"), "x", name, 5),
            ("INV2", "SKU-1_old", None, Decimal("12.5000"), None, name, 7),
            (None, "Ñandu", dt.date(2026, 3, 2), None, None, name, 8),
        ]
    assert got == sorted(expected, key=repr)


def _with_sheet(sheet: bytes) -> bytes:
    """A workbook with shared strings 'a&b' and 'two', whose sheet is replaced by ``sheet``."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook_bytes({1: {1: "a&b", 2: "two"}}, shared_strings=True))) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            new.writestr(name, sheet if name.endswith("sheet1.xml") else old.read(name))
    return out.getvalue()


def test_rows_of_any_markup_are_read_alike():
    # Made-up sheets: rows closed in their own tag, styles, formulas, line breaks, escaped and inline text, cells without a place.
    rows = (
        '<row r="1"/><row r="2" spans="1:4" y:d="0.25"><c r="A2" s="3" t="s"><v>0</v></c><c r="AB2"><v>1.5</v></c><c r="C2" s="1"/></row>'
        '<row r="3"><c r="A3" t="str"><f>A1&amp;""</f><v> x&lt;y </v></c><c r="B3" t="b"><v>1</v></c><c r="C3" t="e"><v>#N/A</v></c></row>\n'
        '<row r="4"><c r="A4" t="inlineStr"><is><r><t>one </t></r><r><t>two</t></r></is></c><c><v>7</v></c><c r="D4" t="inlineStr"><is><t/></is></c></row>'
        '<row r="5"><c r="A5"></c></row><row r="6"><c t="s" r="A6"><v>1</v></c></row>'
    )
    expected = [(2, {1: "a&b", 28: "1.5"}), (3, {1: " x<y ", 2: "TRUE", 3: "#N/A"}), (4, {1: "one two", 2: "7", 4: ""}), (6, {1: "two"})]
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    plain = f'<?xml version="1.0"?>\n<worksheet xmlns="{main}" xmlns:y="urn:y"><cols><col min="1"/></cols><sheetData>{rows}</sheetData></worksheet>'
    named = re.sub(r"<(/?)(?=[a-z])(?!y:)", r"<\1x:", plain).replace("xmlns=", "xmlns:x=")
    for sheet in (plain.encode(), plain.encode("utf-8-sig"), plain.encode("utf-16"), named.encode()):
        assert list(sheet_rows(_with_sheet(sheet))) == expected


def test_plain_rows_take_less_time_than_parsing_their_markup():
    content = workbook_bytes({r: {c: f"text {r % 97} {c}" for c in range(1, 15)} for r in range(1, 4_001)}, shared_strings=True)
    sheet = zipfile.ZipFile(io.BytesIO(content)).read("xl/worksheets/sheet1.xml")

    def seconds(work) -> float:
        start = time.process_time()
        work()
        return time.process_time() - start

    assert min(seconds(lambda: list(sheet_rows(content))) for _ in range(5)) < min(seconds(lambda: ElementTree.fromstring(sheet)) for _ in range(5))
