"""Validate landed lines and shape them into staging rows, fact rows and rejects.

All rules are column expressions evaluated in one projection, so validation is
a narrow (shuffle-free) step that Spark fuses with the scan.  A line is
accepted when no rule fails; otherwise the first failing rule, in the order of
:data:`RULE_ORDER`, names the reject.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_of_week_number, ntz_literal
from tillroll.functions.parsing import (
    is_missing,
    line_amount,
    parse_customer_id,
    parse_plain_decimal,
    parse_price,
    parse_quantity,
    parse_timestamp,
)
from tillroll.schemas import (
    MAX_COUNTRY,
    MAX_DESCRIPTION,
    MAX_INVOICE_NO,
    MAX_STOCK_CODE,
    SOURCE_FIELDS,
    STAGING_COLUMNS,
)

# Reject reasons, in the order they are tested.
RULE_ORDER = [
    "MISSING_INVOICE",
    "MISSING_STOCK_CODE",
    "INVOICE_TOO_LONG",
    "STOCK_CODE_TOO_LONG",
    "BAD_DATE",
    "BAD_QUANTITY",
    "ZERO_QUANTITY",
    "BAD_PRICE",
    "MISSING_COUNTRY",
    "COUNTRY_TOO_LONG",
    "DESCRIPTION_TOO_LONG",
]


def coerce_types(lines: DataFrame) -> DataFrame:
    """Typed view of landed text: NULL wherever a field does not parse; text fields unchanged."""
    return lines.select(
        "file_name",
        "line_no",
        "invoice_no",
        "stock_code",
        "description",
        parse_quantity(F.col("quantity")).alias("quantity"),
        parse_timestamp(F.col("invoice_date")).alias("invoice_date"),
        parse_price(F.col("unit_price")).alias("unit_price"),
        parse_customer_id(F.col("customer_id")).alias("customer_id"),
        "country",
    )


# Message written with each reject reason; the raw line itself is kept as JSON.
RULE_MESSAGES = {
    "MISSING_INVOICE": "invoice number is empty",
    "MISSING_STOCK_CODE": "stock code is empty",
    "INVOICE_TOO_LONG": f"invoice number longer than {MAX_INVOICE_NO} characters",
    "STOCK_CODE_TOO_LONG": f"stock code longer than {MAX_STOCK_CODE} characters",
    "BAD_DATE": "invoice date is not a valid yyyy-MM-dd HH:mm:ss",
    "BAD_QUANTITY": "quantity is not an integer",
    "ZERO_QUANTITY": "quantity is 0",
    "BAD_PRICE": "unit price is not a storable decimal",
    "MISSING_COUNTRY": "country is empty",
    "COUNTRY_TOO_LONG": f"country longer than {MAX_COUNTRY} characters",
    "DESCRIPTION_TOO_LONG": f"description longer than {MAX_DESCRIPTION} characters",
}


def _rule_tests(qty: Column, date: Column, price_ok: Column) -> dict[str, Column]:
    inv, code, country, desc = (F.col(c) for c in ("invoice_no", "stock_code", "country", "description"))
    return {
        "MISSING_INVOICE": is_missing(inv),
        "MISSING_STOCK_CODE": is_missing(code),
        "INVOICE_TOO_LONG": F.length(inv) > MAX_INVOICE_NO,
        "STOCK_CODE_TOO_LONG": F.length(code) > MAX_STOCK_CODE,
        "BAD_DATE": date.isNull(),
        "BAD_QUANTITY": qty.isNull(),
        "ZERO_QUANTITY": qty == 0,
        "BAD_PRICE": ~price_ok,
        "MISSING_COUNTRY": is_missing(country),
        "COUNTRY_TOO_LONG": F.length(country) > MAX_COUNTRY,
        "DESCRIPTION_TOO_LONG": F.length(desc) > MAX_DESCRIPTION,
    }


def classify(lines: DataFrame) -> DataFrame:
    """Parse every line once and attach ``error_type`` / ``error_message`` (NULL when accepted).

    Adds ``_quantity``, ``_invoice_ts``, ``_unit_price`` (2 places), ``_total``
    (quantity x parsed price, 2 places) and ``_customer``.  The amount uses the
    unrounded price and each value is then rounded half up on its own.
    """
    qty = parse_quantity(F.col("quantity"))
    price = parse_plain_decimal(F.col("unit_price"))
    parsed = lines.withColumns(
        {
            "_quantity": qty,
            "_invoice_ts": parse_timestamp(F.col("invoice_date")),
            "_price": price,
            "_customer": parse_customer_id(F.col("customer_id")),
        }
    ).withColumns(
        {
            "_unit_price": F.round(F.col("_price"), 2).try_cast("decimal(10,2)"),
            "_total": F.round(line_amount(F.col("_quantity"), F.col("_price"), F.col("unit_price")), 2).try_cast("decimal(12,2)"),
        }
    )
    price_ok = F.col("_unit_price").isNotNull() & F.col("_total").isNotNull()
    tests = _rule_tests(F.col("_quantity"), F.col("_invoice_ts"), price_ok)
    err_type = F.lit(None).cast("string")
    for name in reversed(RULE_ORDER):
        err_type = F.when(tests[name], F.lit(name)).otherwise(err_type)
    message = F.lit(None).cast("string")
    for name in RULE_ORDER:
        message = F.when(F.col("error_type") == name, F.lit(RULE_MESSAGES[name])).otherwise(message)
    return parsed.withColumn("error_type", err_type).withColumn("error_message", message).drop("_price")


def accepted(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("error_type").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("error_type").isNotNull())


def transaction_id(*parts: str) -> Column:
    """Key of a fact row: the parts joined with ``_`` (all parts are present on accepted lines)."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("_"))
        cols.append(F.col(p).cast("string"))
    return F.concat(*cols)


def to_transactions(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows of the accepted lines, with calendar parts, type and key (plus ``keep`` columns)."""
    ts = F.col("_invoice_ts")
    return accepted(classified).select(
        transaction_id("invoice_no", "stock_code", "line_no", "file_name").alias("transaction_id"),
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        "invoice_no",
        "stock_code",
        F.col("_customer").alias("customer_id"),
        "description",
        F.col("_quantity").alias("quantity"),
        F.col("_unit_price").alias("unit_price"),
        F.col("_total").alias("total_amount"),
        ts.alias("invoice_date"),
        F.year(ts).alias("invoice_year"),
        F.month(ts).alias("invoice_month"),
        day_of_week_number(ts).alias("invoice_day_of_week"),
        "country",
        F.when(F.col("_quantity") > 0, F.lit("SALE")).otherwise(F.lit("RETURN")).alias("transaction_type"),
        F.col("_customer").isNull().alias("is_guest_purchase"),
        *keep,
    )


def batch_number(line_no: Column, batch_size: int) -> Column:
    """Batch n covers line_no (n-1)*size+1 .. n*size."""
    return (F.floor((line_no - 1) / F.lit(batch_size)) + 1).cast("bigint")


def to_staging(
    classified: DataFrame,
    batch_size: int,
    loaded_at: datetime | None = None,
    keep: tuple[str, ...] = (),
    batch_column: str | None = None,
) -> DataFrame:
    """Staging rows of the accepted lines: parsed values, provenance, batch label and flags.

    The batch label comes from ``batch_column`` when given, else from the line
    number and ``batch_size``.
    """
    load_ts = ntz_literal(loaded_at) if loaded_at else F.localtimestamp()
    batch = F.col(batch_column) if batch_column else batch_number(F.col("line_no"), batch_size)
    out = accepted(classified).select(
        "file_name",
        F.col("line_no").cast("bigint").alias("row_number_in_file"),
        "invoice_no",
        "stock_code",
        "description",
        F.col("_quantity").alias("quantity"),
        F.col("_invoice_ts").alias("invoice_date"),
        F.col("_unit_price").alias("unit_price"),
        F.col("_customer").alias("customer_id"),
        "country",
        load_ts.alias("load_timestamp"),
        F.concat(F.lit("CSV_BATCH_"), batch.cast("string")).alias("data_source"),
        F.col("_customer").isNull().alias("has_missing_customer_id"),
        (F.col("_quantity") < 0).alias("is_return"),
        F.col("_total").alias("total_amount"),
        *keep,
    )
    return out.select(*STAGING_COLUMNS, *keep)


def to_rejects(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Quarantine rows: first failed rule, a message and the raw line as JSON text."""
    raw = F.to_json(F.struct(*[F.col(c) for c in SOURCE_FIELDS]), {"ignoreNullFields": "false"})
    return rejected(classified).select(
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        "landed_at",
        "error_type",
        "error_message",
        raw.alias("raw_data_json"),
        F.lit(False).alias("resolved"),
        *keep,
    )

