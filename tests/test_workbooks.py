"""Workbook decoding against a workbook built here, and text formats of numeric cells."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

from tillroll.sources.workbooks import decode_workbook, number_text, serial_text, workbook_lines

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook() -> bytes:
    """A made-up two-sheet workbook: shared and inline strings, numeric codes, a date serial, gaps."""
    strings = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID",
               "Country", " RED MUG", "France", "12a"]
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in strings)
    header = "".join(f'<c r="{col}1" t="s"><v>{i}</v></c>' for i, col in enumerate("ABCDEFGH"))
    rows = (
        f'<row r="1">{header}</row>'
        '<row r="2"><c r="A2"><v>536365</v></c><c r="B2"><v>85123</v></c><c r="C2" t="s"><v>8</v></c>'
        '<c r="D2"><v>6</v></c><c r="E2" s="1"><v>40513.3541666667</v></c><c r="F2"><v>2.55</v></c>'
        '<c r="G2"><v>17850</v></c><c r="H2" t="s"><v>9</v></c></row>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t>C536366</t></is></c><c r="D4" t="s"><v>10</v></c>'
        '<c r="F4"><v>0.001</v></c></row>'
    )
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>'
    notes = f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>not data</t></is></c></row></sheetData></worksheet>'
    book = (f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="Lines" sheetId="1" r:id="rId1"/>'
            '<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="worksheets/sheet2.xml"/>'
            f'<Relationship Id="rId3" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", notes)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
    return buf.getvalue()


def test_decode_first_sheet():
    rows = dict(decode_workbook(_workbook()))
    assert set(rows) == {2, 4}
    assert rows[2] == {
        "invoice_no": "536365",
        "stock_code": "85123",
        "description": " RED MUG",
        "quantity": "6",
        "invoice_date": "2010-12-01 08:30:00",
        "unit_price": "2.55",
        "customer_id": "17850.0",
        "country": "France",
    }
    assert rows[4] == {"invoice_no": "C536366", "quantity": "12a", "unit_price": "0.001"}


def test_number_and_date_text():
    assert number_text("12.0") == "12"
    assert number_text("1e-05") == "0.00001"
    assert number_text("1012672", as_float_id=True) == "1012672.0"
    assert serial_text("0.5") == "1899-12-30 12:00:00"


def test_workbook_lines_in_spark(spark):
    df = spark.createDataFrame(
        [("a.xlsx", datetime(2024, 1, 1), _workbook())], "file_name string, landed_at timestamp_ntz, content binary"
    )
    got = sorted((r["file_name"], r["line_no"], r["invoice_no"]) for r in workbook_lines(df).collect())
    assert got == [("a.xlsx", 1, "536365"), ("a.xlsx", 3, "C536366")]


def test_a_corrupt_workbook_names_itself(spark):
    import pytest

    # Made-up broken content: not a zip archive.
    df = spark.createDataFrame(
        [("broken.xlsx", datetime(2024, 1, 1), b"not a workbook")], "file_name string, landed_at timestamp_ntz, content binary"
    )
    with pytest.raises(Exception, match="broken.xlsx"):
        workbook_lines(df).collect()
