"""Corrections, bulk uploads, compaction and exports by header: each leaves the lake as a plain full load would."""

from __future__ import annotations

import glob
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.golden import golden_lines
from tests.test_golden_load import _published
from tillroll.operators.validation import classify
from tillroll.plans import compaction, loader, uploads
from tillroll.plans.corrections import quarantined_text, resubmit
from tillroll.plans.lake import Lake

NOW = datetime(2011, 3, 10, 12, 0, 0)


def _corrected(lines, line_no, field, value):
    return lines.withColumn(field, F.when(F.col("line_no") == line_no, value).otherwise(F.col(field)))


def test_corrected_lines_end_as_if_right_from_the_start(spark, scratch):
    lines = golden_lines(spark)
    lake, right = Lake(spark, scratch + "/lake"), Lake(spark, scratch + "/right")
    loader.full_load(lake, lines, 10, NOW)
    half = _corrected(quarantined_text(loader.lake_load_errors(lake)), 3, "quantity", "7")
    found = {r["line_no"]: tuple(r)[2:] for r in resubmit(lake, half, NOW).collect()}
    price = Decimal(lines.where("line_no = 3").first()["unit_price"])
    code = "_".join(lines.where("line_no = 3").select("invoice_no", "stock_code").first())
    assert found == {
        3: ("ZERO_QUANTITY", True, None, f"{code}_3_golden.csv", 7 * price),
        8: ("BAD_PRICE", False, "BAD_PRICE", None, None),
    }
    errors = {r["line_no"]: (r["error_type"], r["resolved"]) for r in loader.lake_load_errors(lake).collect()}
    assert errors == {3: ("ZERO_QUANTITY", True), 8: ("BAD_PRICE", False)}
    loader.full_load(right, _corrected(lines, 3, "quantity", "7"), 10, NOW)
    assert _published(lake) == _published(right)

    assert [r["line_no"] for r in resubmit(lake, half, NOW).collect()] == [8]
    loader.full_load(lake, lines, 10, NOW)
    assert _published(lake) == _published(right)
    assert loader.lake_staging(lake).count() == loader.lake_staging(right).count() == 11


def test_uploads_fill_staging_alone(spark, scratch):
    lines, lake = golden_lines(spark), Lake(spark, scratch + "/lake")
    loader.full_load(lake, lines, 10, NOW)
    before = _published(lake)
    book = lines.withColumn("file_name", F.lit("book.xlsx")).where("line_no <= 5")
    files = lines.select("file_name").distinct(), book.select("file_name").distinct()
    staged = {}
    for if_exists in ("append", "replace"):
        uploads.upload_lines(lake, book, NOW, if_exists)
        rows = uploads.staged_by_source(lake, *files).collect()
        staged[if_exists] = {r["file_name"]: (r["source"], r["staged_rows"], r["last_row"]) for r in rows}
    assert staged == {
        "append": {"golden.csv": ("BATCH", 10, 12), "book.xlsx": ("UPLOAD", 4, 5)},
        "replace": {"golden.csv": ("BATCH", 0, 0), "book.xlsx": ("UPLOAD", 4, 5)},
    }
    # Batch loads know their lines even though staging no longer holds them.
    loader.full_load(lake, lines, 10, NOW)
    assert _published(lake) == before
    with pytest.raises(ValueError):
        uploads.upload_lines(lake, book, NOW, "fail")


def test_a_compacted_fact_has_the_same_rows_in_files_of_one_month(spark, scratch, monkeypatch):
    lines, lake = golden_lines(spark), Lake(spark, scratch + "/lake")
    loader.load_pending(lake, lines.where("line_no <= 8"), 4, NOW)
    before = _published(lake)

    def broken(*args, **kwargs):
        write(*args, **kwargs)
        raise OSError("made-up failure after the new files are written")

    write = loader.write_load
    monkeypatch.setattr(loader, "write_load", broken)
    with pytest.raises(OSError):
        compaction.compact_transactions(lake, NOW)
    monkeypatch.setattr(loader, "write_load", write)
    assert _published(lake) == before
    assert compaction.compact_transactions(lake, NOW)
    assert not compaction.compact_transactions(lake, NOW)
    assert _published(lake) == before
    months = compaction.month_files(lake).collect()
    assert {(r["data_files"], r["foreign_rows"]) for r in months} == {(1, 0)}
    assert sum(r["transactions"] for r in months) == len(before[3])
    month = loader.transactions_between(lake, date(2011, 3, 1), date(2011, 3, 31))
    assert month.count() == lake.read(lake.fact_path, loader.schemas(spark).fact).where("month = '2011-03'").join(
        lake.completed_loads(lake.fact_path), "load_id", "left_semi"
    ).count()
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "month" in plan.split("PartitionFilters: [")[1].split("]")[0]

    whole = Lake(spark, scratch + "/whole")
    loader.load_pending(lake, lines, 4, NOW)
    loader.full_load(whole, lines, 4, NOW)
    assert _published(lake) == _published(whole)


def test_a_small_load_rewrites_only_the_buckets_of_its_keys(spark, scratch):
    lines, lake = golden_lines(spark), Lake(spark, scratch + "/lake", buckets=500)
    loader.full_load(lake, lines.where("line_no > 1"), 20, NOW)
    loader.full_load(lake, lines, 20, NOW)
    line = lines.where("line_no = 1").first()
    loads = sorted(lake.partitions(lake.dims_path("products")), key=lambda name: int(name.split("=")[1]))
    bucket = spark.range(1).select(lake.bucket_of(F.lit(line["stock_code"]))).first()[0]
    assert lake.partitions(f"{lake.dims_path('products')}/{loads[-1]}") == [f"bucket={bucket}"]
    assert len(lake.partitions(f"{lake.dims_path('products')}/{loads[0]}")) > 1
    assert Lake(spark, lake.root).buckets == 500


def test_amounts_use_every_place_of_the_price(spark):
    line = golden_lines(spark).where("line_no = 1").drop("quantity", "unit_price")
    cases = {
        ("1", "1.004999999996"): ("1.00", "1.00"),
        ("1", "1.00499999999996"): ("1.00", "1.00"),
        ("1000000000000000", "0"): ("0.00", "0.00"),
        ("-3", "0.00166666666666666666666666667"): ("0.00", "-0.01"),
        ("3", "-0.00166666666666666666666666666"): ("0.00", "0.00"),
        ("9000000000000000000", "0.000000000000000000555555555555555556"): ("0.00", "5.00"),
        ("2", "-1.005"): ("-1.01", "-2.01"),
        ("1", "99999999.995"): (None, "100000000.00"),
    }
    asked = spark.createDataFrame(list(cases), "quantity string, unit_price string")
    found = classify(asked.crossJoin(line)).select("quantity", "unit_price", "_unit_price", "_total").collect()
    expected = {key: tuple(value and Decimal(value) for value in values) for key, values in cases.items()}
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == expected
