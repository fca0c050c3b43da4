"""Dense positions of landed lines, position slices, and replay filtering of deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import ntz_literal
from tillroll.operators.ordering import global_row_number
from tillroll.schemas import SOURCE_FIELDS


def number_lines(first: DataFrame) -> DataFrame:
    """Add ``position``: 1, 2, ... over lines ordered by file name (binary) then line number.

    Computed with the bucketed global row number, so one very large file is
    split across tasks like any other key range.
    """
    return global_row_number(first, [F.col("file_name"), F.col("line_no")], "position")


def slice_positions(numbered: DataFrame, start: int, end: int) -> DataFrame:
    """Lines with ``start <= position <= end``, with their eight source fields as text."""
    return numbered.filter(F.col("position").between(start, end)).select(
        "file_name", "line_no", "position", *SOURCE_FIELDS
    )


def new_lines_of_delivery(lines: DataFrame, file_name: str, landed_at: datetime) -> DataFrame:
    """Distinct lines of delivery (file_name, landed_at) whose position no earlier delivery had.

    A first delivery returns all its lines, a re-delivery none; identical text
    at another position is a different line and is kept.  Both sides are
    filtered to the one file, which reaches the Parquet scan.
    """
    same_file = lines.filter(F.col("file_name") == file_name)
    at = ntz_literal(landed_at)
    this = same_file.filter(F.col("landed_at") == at)
    earlier = same_file.filter(F.col("landed_at") < at).select("file_name", "line_no")
    return (
        this.join(earlier, ["file_name", "line_no"], "left_anti")
        .select("file_name", "line_no", "landed_at", "invoice_no", "stock_code")
        .distinct()
    )


def line_bitmaps(lines: DataFrame) -> DataFrame:
    """(file_name, block, lines): the line numbers of each file as one bitmap per block of 32,768 lines."""
    return lines.groupBy("file_name", F.bitmap_bucket_number("line_no").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("lines")
    )


def without_lines(lines: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The lines whose file and number no bitmap holds; a block may have several bitmaps."""
    known = bitmaps.select(F.col("file_name").alias("_file"), F.col("block").alias("_block"), F.col("lines").alias("_lines"))
    bit = F.bitmap_bit_position("line_no")
    byte = F.conv(F.hex(F.substring("_lines", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.getbit(byte, (bit % 8).cast("int")) == 1
    same_block = (F.col("file_name") == F.col("_file")) & (F.bitmap_bucket_number("line_no") == F.col("_block"))
    return lines.join(known, same_block & held, "left_anti")
