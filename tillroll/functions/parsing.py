"""Parse the text fields of landed invoice lines into typed values.

Every parser is a built-in Spark expression (regular-expression guard plus
``try_cast``), so parsing stays inside whole-stage code generation.  The guard
matters: Spark's casts trim white space and accept loose forms such as
``2023-1-05``, while the exports must be taken exactly as written.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of valid source text (matched against the whole field).
INTEGER_TEXT = r"[+-]?[0-9]+"
PLAIN_DECIMAL_TEXT = r"[+-]?[0-9]+(\.[0-9]+)?"
PRICE_TEXT = r"[+-]?[0-9]+(\.[0-9]{1,6})?"
TIMESTAMP_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
CUSTOMER_TEXT = r"[0-9]+(\.0)?"


def full_match(col: Column, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (no trailing newline slack)."""
    return col.rlike("^(?:" + pattern + r")\z")


def _cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def parse_quantity(col: Column) -> Column:
    """An optionally signed digit string as bigint, else NULL."""
    return F.when(full_match(col, INTEGER_TEXT), _cast(col, "bigint"))


def parse_price(col: Column) -> Column:
    """An optionally signed plain decimal with at most 6 places as decimal(18,6), else NULL."""
    return F.when(full_match(col, PRICE_TEXT), _cast(col, "decimal(18,6)"))


def parse_plain_decimal(col: Column) -> Column:
    """Any optionally signed plain decimal as decimal(17,9), later places cut off, else NULL.

    Cutting keeps a later rounding half up to 2 places right, as only the third place decides it.
    """
    # A text this short has no later places.
    head = F.when(F.length(col) <= 10, col).otherwise(F.regexp_extract(col, r"^([+-]?[0-9]+(?:\.[0-9]{1,9})?)", 1))
    return F.when(full_match(col, PLAIN_DECIMAL_TEXT), _cast(head, "decimal(17,9)"))


def line_amount(quantity: Column, price: Column, price_text: Column) -> Column:
    """``quantity`` times the price as written, exact to 9 places and cut off after them.

    ``price`` holds the first 9 places of ``price_text``.  Digits after them, however many, are multiplied in groups
    of 9 from the last to the first, each handing on what it carries.
    """
    size = F.abs(quantity.cast("decimal(19,0)"))
    rest = F.when(F.length(price_text) > 10, F.regexp_extract(price_text, r"\.[0-9]{9}([0-9]+)", 1)).otherwise("")
    groups = F.reverse(F.regexp_extract_all(F.concat(rest, F.lit("0" * 8)), F.lit("([0-9]{9})")))

    def carry(carried: Column, digits: Column) -> Column:
        total = size * digits.cast("decimal(9,0)") + carried
        return ((total - total % 10**9) / 10**9).cast("decimal(19,0)")

    carried = F.when(rest == "", F.lit(0).cast("decimal(19,0)")).otherwise(F.aggregate(groups, F.lit(0).cast("decimal(19,0)"), carry))
    amount = size * F.abs(price) + carried * F.lit(Decimal("1E-9"))
    return F.when((quantity < 0) != price_text.startswith("-"), -amount).otherwise(amount)


def parse_timestamp(col: Column) -> Column:
    """A valid ``yyyy-MM-dd HH:mm:ss`` as timestamp_ntz, else NULL."""
    return F.when(full_match(col, TIMESTAMP_TEXT), _cast(col, "timestamp_ntz"))


def parse_customer_id(col: Column) -> Column:
    """``digits`` or ``digits.0`` as bigint, else NULL (exports write ids as floats)."""
    return F.when(
        full_match(col, CUSTOMER_TEXT),
        _cast(F.substring_index(col, ".", 1), "bigint"),
    )


def is_missing(col: Column) -> Column:
    """A source field is missing when it is NULL or empty."""
    return col.isNull() | (col == F.lit(""))
