"""SQL tables and views of a set-up lake show each load; lasting lakes go on where they stopped."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.golden import LANDED_AT, golden_lines
from tillroll import jobs
from tillroll.operators import positions
from tillroll.plans import loader
from tillroll.plans.lake import Lake
from tillroll.plans.publishing import published_rows
from tillroll.plans.setup import setup_lake

NOW = datetime(2011, 3, 10, 12, 0, 0)
SEED = "database_name string, schema_name string, object_name string, object_type string"
TABLES = {"raw.staging": 10, "raw.load_errors": 2, "processed.transactions": 10, "processed.products": 5,
          "processed.customers": 3, "processed.countries": 3, "raw.file_log": 1, "metadata.run_log": 4}


def test_tables_and_views_follow_each_load(spark, scratch):
    seed = spark.createDataFrame([("LAKE", "RAW", "STAGING", "TABLE")], SEED)
    assert setup_lake(Lake(spark, scratch + "/lake"), seed, date(2011, 3, 10)).count() == 16
    # If an earlier set-up of this session created the databases, they stay with its lake.
    lake = Lake(spark, spark.catalog.getDatabase("raw").locationUri.removesuffix("/raw"))
    lines = golden_lines(spark)
    loader.full_load(lake, lines.where("line_no <= 6"), 10, NOW)
    assert spark.table("processed.transactions").count() == 5
    assert spark.table("analytics.sales_by_country").count() == 2
    loader.full_load(lake, lines, 10, NOW)
    counts = {name: spark.table(name).count() for name in TABLES}
    assert counts == TABLES | {"metadata.run_log": counts["metadata.run_log"]}
    france = "SELECT total_revenue FROM {} WHERE country = :name"
    for view in ("analytics.sales_by_country", "sales_by_country"):
        assert spark.sql(france.format(view), args={"name": "France"}).first()[0] == Decimal("11043.00")
    for view in ("monthly_revenue_trend", "top_products", "customer_analysis", "daily_sales_summary", "returns_analysis"):
        assert spark.table(f"analytics.{view}").count() > 0


def test_lakes_side_by_side_show_their_own_rows(spark, scratch):
    seed = spark.createDataFrame([("LAKE", "RAW", "STAGING", "TABLE")], SEED)
    lakes = [Lake(spark, f"{scratch}/{name}", prefix=f"{name}_") for name in ("north", "south")]
    for lake in lakes:
        setup_lake(lake, seed, date(2011, 3, 10))
    loader.full_load(lakes[0], golden_lines(spark), 10, NOW)
    north, south = ({r["object_name"]: (r["rows"], r["revenue"]) for r in published_rows(lake).collect()} for lake in lakes)
    assert len(north) == 14 and north["transactions"][0] == 10 and north["load_errors"] == (2, None) and north["catalog"] == (1, None)
    sales = spark.table("north_processed.transactions").where("quantity > 0").agg(F.sum("total_amount")).first()[0]
    assert {north[name][1] for name in ("products", "countries", "sales_by_country", "monthly_revenue_trend", "daily_sales_summary")} == {sales}
    money = set(south) - {"load_errors", "file_log", "catalog"}
    assert {south[name] for name in money} == {(0, Decimal("0.00"))}


def test_a_lasting_lake_goes_on_with_the_next_batch(spark, scratch):
    folder, root = scratch + "/landed", scratch + "/lake"
    golden_lines(spark).write.parquet(folder + "/invoice_lines.parquet")
    first = jobs.load_file_batch(spark, folder, batch_size=5, lake_root=root).first()
    second = jobs.load_next_batch(spark, folder, batch_size=5, lake_root=root).collect()
    assert first["rows_inserted"] == 4 and [(r["batch_number"], r["rows_inserted"]) for r in second] == [(2, 4)]
    rest = jobs.load_all_batches(spark, folder, batch_size=5, lake_root=root).collect()
    assert [(r["batch_number"], r["end_row"], r["rows_inserted"]) for r in rest] == [(3, 15, 2)]


def test_deliveries_that_repeat_or_grow(spark):
    later, last = LANDED_AT.replace(day=9), LANDED_AT.replace(day=10)
    lines = golden_lines(spark)
    short = lines.where("line_no <= 6")
    again = short.withColumn("landed_at", F.lit(later).cast("timestamp_ntz"))
    longer = lines.withColumn("landed_at", F.lit(last).cast("timestamp_ntz"))
    # The repeated delivery is stored twice.
    landed = short.unionByName(again).unionByName(again).unionByName(longer)
    new = {at: sorted(r["line_no"] for r in positions.new_lines_of_delivery(landed, "golden.csv", at).collect())
           for at in (LANDED_AT, later, last)}
    assert new == {LANDED_AT: [1, 2, 3, 4, 5, 6], later: [], last: [7, 8, 9, 10, 11, 12]}
