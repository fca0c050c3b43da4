"""Edge cases of validation, rounding and segmentation, on small rows built here."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators.rollups import segment_of
from tillroll.operators.validation import classify, to_transactions
from tillroll.plans import loader
from tillroll.plans.lake import Lake
from tillroll.schemas import SOURCE_FIELDS

SCHEMA = "file_name string, line_no bigint, landed_at timestamp_ntz, " + ", ".join(f"{c} string" for c in SOURCE_FIELDS)
LANDED = datetime(2024, 1, 2, 3, 4, 5)


def _lines(spark, rows, file_name="edge.csv"):
    return spark.createDataFrame([(file_name, i + 1, LANDED, *r) for i, r in enumerate(rows)], SCHEMA)


def test_segment_thresholds(spark):
    spends = ["999.99", "1000", "4999.99", "5000", "9999.99", "10000", "-1", "0"]
    df = spark.createDataFrame([(s,) for s in spends], "s string").select(
        "s", segment_of(F.col("s").cast("decimal(15,2)")).alias("seg")
    )
    got = {r["s"]: r["seg"] for r in df.collect()}
    assert [got[s] for s in spends] == [
        "LOW_VALUE", "MEDIUM_VALUE", "MEDIUM_VALUE", "HIGH_VALUE", "HIGH_VALUE", "VIP", "NEW", "NEW",
    ]


def test_amount_uses_the_unrounded_price_and_negative_prices_are_sales(spark):
    rows = [
        ("1", "A", "X", "1000", "2024-01-01 10:00:00", "0.001", "7", "France"),
        ("2", "ADJ", "X", "1", "2024-01-01 10:00:00", "-11.5", None, "France"),
    ]
    tx = {r["line_no"]: r for r in to_transactions(classify(_lines(spark, rows))).collect()}
    assert tx[1]["unit_price"] == Decimal("0.00") and tx[1]["total_amount"] == Decimal("1.00")
    assert tx[2]["transaction_type"] == "SALE" and tx[2]["total_amount"] == Decimal("-11.50")


def test_each_rule_rejects_and_text_is_taken_as_written(spark):
    # Made-up dirty lines: one per rule, plus untrimmed text and numeric-looking codes.
    ok = ("1", "007", "D", "2", "2024-01-01 10:00:00", "1.00", "12.0", "France")
    rows = [
        ok,
        (None, "A", "D", "1", "2024-01-01 10:00:00", "1.00", None, "France"),
        ("1", "", "D", "1", "2024-01-01 10:00:00", "1.00", None, "France"),
        ("9" * 51, "A", "D", "1", "2024-01-01 10:00:00", "1.00", None, "France"),
        ("1", "A", "D", "1", "2023-13-45 10:00:00", "1.00", None, "France"),
        ("1", "A", "D", " 4", "2024-01-01 10:00:00", "1.00", None, "France"),
        ("1", "A", "D", "0", "2024-01-01 10:00:00", "1.00", None, "France"),
        ("1", "A", "D", "1", "2024-01-01 10:00:00", "£3.50", None, "France"),
        ("1", "A", "D", "1", "2024-01-01 10:00:00", "1.00", None, None),
        ("1", "A", "D", "1", "2024-01-01 10:00:00", "1.00", None, "X" * 101),
        ("1", "A", "D" * 501, "1", "2024-01-01 10:00:00", "1.00", None, "France"),
        ("1", "A", "D", "1", "31/02/2024 09:00", "1.00", None, "France"),
        ("1", "A", "D", "1", "2024-02-30 10:00:00", "1.00", None, " Belgium"),
        ("1", "A", "D", "1.5", "2024-01-01 10:00:00", "1,25", None, "France"),
    ]
    c = {r["line_no"]: r["error_type"] for r in classify(_lines(spark, rows)).collect()}
    assert [c[i] for i in range(1, 15)] == [
        None, "MISSING_INVOICE", "MISSING_STOCK_CODE", "INVOICE_TOO_LONG", "BAD_DATE", "BAD_QUANTITY",
        "ZERO_QUANTITY", "BAD_PRICE", "MISSING_COUNTRY", "COUNTRY_TOO_LONG", "DESCRIPTION_TOO_LONG",
        "BAD_DATE", "BAD_DATE", "BAD_QUANTITY",
    ]
    first = to_transactions(classify(_lines(spark, rows[:1]))).first()
    assert first["stock_code"] == "007" and first["customer_id"] == 12


def test_return_first_then_sale_and_invoice_across_batches(spark, scratch):
    rows = [
        ("C1", "P", "MUG", "-2", "2024-01-01 10:00:00", "5.00", "9", "France"),
        ("I1", "Q", "CUP", "1", "2024-01-02 10:00:00", "2.00", "9", "France"),
        ("I2", "P", "MUG", "3", "2024-01-05 10:00:00", "4.00", "9", "France"),
        ("I2", "Q", "CUP", "1", "2024-01-05 10:00:00", "2.00", "9", "France"),
    ]
    lines = _lines(spark, rows)
    lake = Lake(spark, scratch + "/lake")
    loader.load_pending(lake, lines, 2, datetime(2024, 1, 6))
    products = {r["stock_code"]: r for r in loader.lake_products(lake).collect()}
    assert products["P"]["min_unit_price"] == Decimal("4.00") and products["P"]["first_sale_date"] == datetime(2024, 1, 5, 10)
    customers = loader.lake_customers(lake, "2024-01-10").collect()
    assert len(customers) == 1 and customers[0]["total_orders"] == 2
    countries = loader.lake_countries(lake).collect()
    assert countries[0]["total_orders"] == 3 and countries[0]["total_customers"] == 1


class _Boom(RuntimeError):
    pass


def test_failure_after_staging_then_retry_gives_a_clean_load(spark, scratch, monkeypatch):
    rows = [("I1", "P", "MUG", str(q), "2024-01-01 10:00:00", "1.00", "9", "France") for q in range(1, 6)]
    lines = _lines(spark, rows)
    clean = Lake(spark, scratch + "/clean")
    loader.full_load(clean, lines, 2, datetime(2024, 1, 2))

    broken = Lake(spark, scratch + "/broken")
    real = loader._merge_dimensions

    def fail(*args, **kwargs):
        raise _Boom("disk full")

    monkeypatch.setattr(loader, "_merge_dimensions", fail)
    with pytest.raises(_Boom):
        loader.full_load(broken, lines, 2, datetime(2024, 1, 2))
    assert loader.lake_transactions(broken).count() == 0
    statuses = {r["status"] for r in broken.runs().collect()}
    assert statuses == {"FAILED"}

    monkeypatch.setattr(loader, "_merge_dimensions", real)
    loader.full_load(broken, lines, 2, datetime(2024, 1, 2))

    def rows_of(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows_of(loader.lake_transactions(broken)) == rows_of(loader.lake_transactions(clean))
    assert rows_of(loader.lake_products(broken).drop("product_category")) == rows_of(
        loader.lake_products(clean).drop("product_category")
    )
