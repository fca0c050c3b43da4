"""Matching of returned goods to the purchases they came from."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_days
from tillroll.storage import saved

KEY = ["customer_id", "stock_code"]
_LINE = "struct<file_name:string,line_no:bigint,invoice_date:timestamp_ntz,unit_price:decimal(10,2)>"
#: A sale or a return that is still open has only one of ``returned`` and ``sold``; a match has both.
_SCHEMA = f"customer_id bigint, stock_code string, returned {_LINE}, sold {_LINE}, quantity bigint"


def _take_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Let each return of a sorted partition take its units from the latest sales before it; what stays open comes last."""
    key, sales, schema = None, [], None
    for batch in batches:
        schema, out = batch.schema, []
        for row in batch.to_pylist():
            if key != (row["customer_id"], row["stock_code"]):
                out += sales
                key, sales = (row["customer_id"], row["stock_code"]), []
            if row["returned"] is None:
                sales.append(row)
                continue
            while row["quantity"] and sales:
                sale = sales[-1]
                units = min(row["quantity"], sale["quantity"])
                out.append(row | {"sold": sale["sold"], "quantity": units})
                row["quantity"] -= units
                sale["quantity"] -= units
                if not sale["quantity"]:
                    sales.pop()
            if row["quantity"]:
                out.append(row)
        yield pa.RecordBatch.from_pylist(out, schema=schema)
    if sales:
        yield pa.RecordBatch.from_pylist(sales, schema=schema)


def _with_returns(lines: DataFrame) -> DataFrame:
    """The lines of customers and products that have an open return."""
    return lines.join(lines.filter(F.col("returned").isNotNull()).select(*KEY).distinct(), KEY, "left_semi").select(lines.columns)


def match_returns(tx: DataFrame) -> DataFrame:
    """One row per return and sale that it takes units from, and one with NULL sale columns for units that no sale covers.

    A return takes from the customer's sales of the same product that are not later than itself, the last one first,
    and from each at most what earlier returns left.  Guests take no part.

    Lines are first matched within ranges of time, so that a customer who buys one product very often is spread over
    many tasks.  Only what these leave open, in groups where a return is still open, is then matched across the ranges;
    the result is the same, as a return always prefers the nearer sales.
    """
    line = F.struct("file_name", "line_no", "invoice_date", "unit_price")
    is_return = F.col("transaction_type") == "RETURN"
    sides = [F.when(is_return, line).alias("returned"), F.when(~is_return, line).alias("sold")]
    lines = tx.filter(F.col("customer_id").isNotNull()).select(*KEY, *sides, F.abs("quantity").alias("quantity"))

    # Sales come before the returns of the same instant.
    at = F.coalesce("returned", "sold")
    order = [*KEY, at["invoice_date"], F.col("returned").isNotNull(), at["file_name"], at["line_no"]]
    ranges = _with_returns(lines).repartitionByRange(*order).sortWithinPartitions(*order)
    near = saved(ranges.mapInArrow(_take_back, _SCHEMA), "returns-in-ranges")
    matched = F.col("returned").isNotNull() & F.col("sold").isNotNull()
    still_open = _with_returns(near.filter(~matched)).repartition(*KEY).sortWithinPartitions(*order)
    far = still_open.mapInArrow(_take_back, _SCHEMA).filter(F.col("returned").isNotNull())
    return near.filter(matched).union(far).select(
        F.col("returned.file_name").alias("return_file"),
        F.col("returned.line_no").alias("return_line"),
        F.col("sold.file_name").alias("sale_file"),
        F.col("sold.line_no").alias("sale_line"),
        *KEY,
        "quantity",
        calendar_days(F.col("sold.invoice_date"), F.col("returned.invoice_date")).alias("days_kept"),
        (F.col("returned.unit_price") - F.col("sold.unit_price")).cast("decimal(11,2)").alias("price_difference"),
    )
