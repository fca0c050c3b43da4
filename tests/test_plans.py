"""Plan shape: pushdown into the scan, no single-partition window over customers, bounded broadcasts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from tests.golden import golden_lines
from tillroll import storage
from tillroll.functions.parsing import line_amount, parse_customer_id, parse_plain_decimal
from tillroll.operators.audit import file_processing_log
from tillroll.operators.merge import invoice_totals, pair_rows, with_sale_date
from tillroll.operators.ordering import global_ntile, global_rank_desc
from tillroll.operators.validation import classify
from tillroll.plans import loader, reports
from tillroll.plans.lake import Lake
from tillroll.schemas import SOURCE_FIELDS
from tillroll.sources.landed import first_deliveries, first_deliveries_in_place, repeated_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_the_fact_scan(spark, scratch):
    lake = Lake(spark, scratch + "/lake")
    loader.full_load(lake, golden_lines(spark), 4, datetime(2011, 3, 10))
    metrics = reports.sales_metrics(loader.lake_transactions(lake), date(2011, 3, 1), date(2011, 3, 6))
    plan = _plan(metrics)
    assert "PushedFilters" in plan and "invoice_date" in plan.split("PushedFilters")[1]


def _scored(spark, rows):
    df = spark.range(0, rows).select(F.col("id"), (F.col("id") % 7).alias("v"))
    return global_ntile(df, [F.col("v"), F.col("id")], 5, "t", n_ranges=4)


def test_quintile_window_runs_over_range_sums_only(spark):
    windows = [line for line in _plan(_scored(spark, 2000)).splitlines() if "Window [" in line]
    assert windows and all("_sum" in w and "_range" in w.split("windowspecdefinition")[1] for w in windows)


def test_quintile_plan_does_not_grow_with_the_rows(spark):
    assert len(_plan(_scored(spark, 500)).splitlines()) == len(_plan(_scored(spark, 500_000)).splitlines())


def test_ranks_are_summed_within_ranges(spark):
    df = spark.range(0, 2000).select(F.col("id"), (F.col("id") % 700).alias("v"))
    windows = [line for line in _plan(global_rank_desc(df, "v", "r", n_ranges=4)).splitlines() if "Window [sum(_n" in line]
    assert windows and all("windowspecdefinition(_range" in w for w in windows)


def test_first_delivery_shuffles_on_its_key(spark):
    plan = _plan(first_deliveries(golden_lines(spark)).select("file_name"))
    assert "hashpartitioning(file_name" in plan and "line_no" in plan


def test_neighbouring_lines_stay_together(spark):
    # Made-up lines of one file.
    rows = [("a.csv", i, datetime(2024, 1, 1), *(str(i) for _ in SOURCE_FIELDS)) for i in range(1, 4000)]
    names = ["file_name", "line_no", "landed_at", *SOURCE_FIELDS]
    lines = spark.createDataFrame(rows, names)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        assert first_deliveries(lines).select(F.spark_partition_id()).distinct().count() == 1
    finally:
        spark.conf.unset(setting)


def test_a_load_shuffles_no_line_to_its_month(spark, scratch, monkeypatch):
    plans, write = {}, loader.write_load

    def noted(df, path, *args, **options):
        plans[path] = _plan(df)
        write(df, path, *args, **options)

    monkeypatch.setattr(loader, "write_load", noted)
    lake = Lake(spark, scratch + "/lake")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    loader.full_load(lake, golden_lines(spark), 4, datetime(2011, 3, 10))
    assert "Exchange" not in plans[lake.fact_path]
    assert "transactions" not in plans[lake.dims_path("customers")] + plans[lake.dims_path("days")]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_lines_of_a_delivery_are_counted_in_place(spark):
    lines = golden_lines(spark, redelivered=True)
    log = file_processing_log(lines.union(lines), classify(first_deliveries(lines)))
    assert "line_no" not in "".join(part.split(")")[0] for part in _plan(log.select("total_rows_processed")).split("hashpartitioning(")[1:])
    assert [row["total_rows_processed"] for row in log.collect()] == [12, 12]


def test_first_deliveries_are_sorted_by_numbers(spark):
    sorts = [line for line in _plan(first_deliveries(golden_lines(spark))).splitlines() if "Sort [" in line]
    assert sorts and all("Sort [_place" in line for line in sorts)


def test_long_prices_keep_every_place(spark):
    # Made-up prices at the lengths where parsing takes another way.
    prices = ["1.12345678", "1.123456789", "0.1234567891", "-1.0000000009", "12345678901"]
    found = spark.createDataFrame([(p,) for p in prices], "p string").select(
        parse_plain_decimal(F.col("p")).cast("string"), line_amount(F.lit(10).cast("bigint"), parse_plain_decimal(F.col("p")), F.col("p")).cast("string")
    )
    rows = [tuple(row) for row in found.collect()]
    assert rows[:4] == [
        ("1.123456780", "11.234567800"), ("1.123456789", "11.234567890"), ("0.123456789", "1.234567891"), ("-1.000000000", "-10.000000009"),
    ]
    assert rows[4] == (None, None)
    ids = spark.createDataFrame([("17.0",), ("17",), ("17.5",), ("17.00",)], "c string").select(parse_customer_id(F.col("c"))).collect()
    assert [row[0] for row in ids] == [17, 17, None, None]


def test_only_lines_near_repeated_ones_are_shuffled(spark, scratch):
    # Made-up lines: line 5000 is stored twice, line 70 is delivered again with other fields, and two rows have no number.
    def row(number, day=1, text="first"):
        return ("a.csv", number, datetime(2024, 1, day), *(text for _ in SOURCE_FIELDS))

    rows = [row(i) for i in range(1, 9001)] + [row(5000), row(70, 2, "again"), row(None), row(None)]
    schema = "file_name string, line_no bigint, landed_at timestamp_ntz, " + ", ".join(f"{c} string" for c in SOURCE_FIELDS)
    spark.createDataFrame(rows, schema).repartition(8).write.parquet(scratch + "/lines")
    lines = spark.read.parquet(scratch + "/lines")
    marks = {row["stretch"]: row["repeats"] for row in repeated_lines(lines).collect()}
    assert marks == {0: 1 << 1, 1: 1 << 14}
    found = first_deliveries_in_place(lines)
    assert "BroadcastHashJoin" in _plan(found)
    assert found.columns == first_deliveries(lines).columns
    assert found.count() == 9001
    assert found.exceptAll(first_deliveries(lines)).isEmpty()


def test_pairs_are_shuffled_as_they_are_stored(spark, scratch):
    lake = Lake(spark, scratch + "/lake")
    loader.full_load(lake, golden_lines(spark), 4, datetime(2011, 3, 10))
    tx = with_sale_date(loader.lake_transactions(lake))
    pairs = pair_rows(tx, invoice_totals(tx))
    assert "hashpartitioning(stock_code" in _plan(pairs)
    assert pairs.count() == pairs.distinct().count()


def test_saved_files_are_short(spark, scratch, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_FILE", 10)
    assert len(storage.saved(spark.range(25).coalesce(1), "numbers").inputFiles()) == 3
