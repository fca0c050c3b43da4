"""Read landed Office Open XML workbooks as invoice-line text.

Spark has no spreadsheet source, so the decoding runs inside ``mapInPandas``:
each task opens its workbooks with :mod:`zipfile` and streams the first
sheet with ``iterparse``, emitting one row per sheet row that has a cell.  A
workbook cannot be split, so parallelism is across workbooks; the table is
spread over tasks by file name first.

Values become the text a CSV export would hold: strings as they are, numbers
as their shortest decimal text (integral values without a point, customer ids
with ``.0``), invoice times from day serials as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import EXPORT_HEADERS, SOURCE_FIELDS

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Day 0 of spreadsheet date serials.
SERIAL_EPOCH = datetime(1899, 12, 30)
HEADER_TO_FIELD = dict(zip(EXPORT_HEADERS, SOURCE_FIELDS))

WORKBOOK_LINES_SCHEMA = (
    "file_name string, line_no bigint, landed_at timestamp_ntz, "
    + ", ".join(f"{c} string" for c in SOURCE_FIELDS)
)


def _column_letters(ref: str) -> str:
    return re.match(r"[A-Z]+", ref).group(0)


def _text_of(node: ET.Element) -> str:
    """Concatenated text of a string item (plain or rich text runs, without phonetic hints)."""
    parts = []
    for el in node.iter():
        if el.tag == f"{MAIN}t":
            parts.append(el.text or "")
        elif el.tag == f"{MAIN}rPh":
            break
    return "".join(parts)


def _shared_strings(z: zipfile.ZipFile, path: str | None) -> list[str]:
    if path is None or path not in z.namelist():
        return []
    out = []
    for _, el in ET.iterparse(z.open(path)):
        if el.tag == f"{MAIN}si":
            out.append(_text_of(el))
            el.clear()
    return out


def _first_sheet(z: zipfile.ZipFile) -> tuple[str, str | None]:
    """Paths of the first sheet and of the shared strings part."""
    book = ET.fromstring(z.read("xl/workbook.xml"))
    first = book.find(f"{MAIN}sheets/{MAIN}sheet")
    rid = first.get(f"{REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    sheet, strings = None, None
    for r in rels.iter(f"{PKG_REL}Relationship"):
        target = r.get("Target")
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        if r.get("Id") == rid:
            sheet = path
        if r.get("Type", "").endswith("/sharedStrings"):
            strings = path
    return sheet, strings


def number_text(raw: str, as_float_id: bool = False) -> str:
    """Shortest decimal text of a numeric cell; integral values have no point unless ``as_float_id``."""
    value = float(raw)
    if value.is_integer() and abs(value) < 1e17:
        whole = str(int(value))
        return whole + ".0" if as_float_id else whole
    return format(Decimal(repr(value)), "f")


def serial_text(raw: str) -> str:
    """A day serial as ``yyyy-MM-dd HH:mm:ss``, rounded to the nearest second."""
    seconds = round(float(raw) * 86400)
    return (SERIAL_EPOCH + timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def _cell_text(cell: ET.Element, strings: list[str], field: str | None) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{MAIN}is")
        return None if node is None else _text_of(node)
    v = cell.find(f"{MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if field == "invoice_date":
        return serial_text(v.text)
    return number_text(v.text, as_float_id=(field == "customer_id"))


def decode_workbook(content: bytes) -> Iterator[tuple[int, dict[str, str | None]]]:
    """Yield (sheet row number, {field: text}) for every row after the header that has a cell."""
    z = zipfile.ZipFile(io.BytesIO(content))
    sheet, strings_path = _first_sheet(z)
    strings = _shared_strings(z, strings_path)
    columns: dict[str, str] = {}
    for _, el in ET.iterparse(z.open(sheet)):
        if el.tag != f"{MAIN}row":
            continue
        number = int(el.get("r"))
        cells = el.findall(f"{MAIN}c")
        if number == 1:
            for c in cells:
                header = _cell_text(c, strings, None)
                if header in HEADER_TO_FIELD:
                    columns[_column_letters(c.get("r"))] = HEADER_TO_FIELD[header]
        else:
            values: dict[str, str | None] = {}
            for c in cells:
                field = columns.get(_column_letters(c.get("r")))
                text = _cell_text(c, strings, field)
                if text is not None and field is not None:
                    values[field] = text
            if values or any(c.find(f"{MAIN}v") is not None or c.find(f"{MAIN}is") is not None for c in cells):
                yield number, values
        el.clear()


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One output frame per workbook, so memory is bounded by the largest workbook, not the batch."""
    columns = ["file_name", "line_no", "landed_at", *SOURCE_FIELDS]
    for pdf in batches:
        for name, landed, content in zip(pdf["file_name"], pdf["landed_at"], pdf["content"]):
            try:
                decoded = list(decode_workbook(bytes(content)))
            except (zipfile.BadZipFile, KeyError, ET.ParseError, ValueError) as exc:
                raise ValueError(f"workbook {name} cannot be read: {exc}") from exc
            rows = [[name, number - 1, landed] + [values.get(c) for c in SOURCE_FIELDS] for number, values in decoded]
            yield pd.DataFrame(rows, columns=columns)


def workbook_lines(workbooks: DataFrame) -> DataFrame:
    """Invoice lines of the first sheet of every workbook (file_name, line_no, landed_at, text fields)."""
    spread = workbooks.select("file_name", "landed_at", "content").repartition("file_name")
    return spread.mapInPandas(_decode_batches, WORKBOOK_LINES_SCHEMA)


def with_text_fields(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", *[F.col(c) for c in SOURCE_FIELDS])
