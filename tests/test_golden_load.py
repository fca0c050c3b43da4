"""The golden file: validation, dimensions and views by hand-checked values; batch loads equal the full rollup."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.golden import AS_OF, golden_lines
from tests.oracle import rows_of_spark
from tillroll.operators import rollups
from tillroll.operators.validation import classify, to_transactions
from tillroll.plans import loader, views
from tillroll.plans.lake import Lake
from tillroll.sources.landed import first_deliveries

NOW = datetime(2011, 3, 10, 12, 0, 0)


@pytest.fixture()
def lines(spark):
    return golden_lines(spark, redelivered=True)


def _tx(lines):
    return to_transactions(classify(first_deliveries(lines)))


def test_validation_rejects_zero_quantity_and_bad_price(lines):
    c = classify(first_deliveries(lines))
    bad = {r["line_no"]: r["error_type"] for r in c.filter(F.col("error_type").isNotNull()).collect()}
    assert bad == {3: "ZERO_QUANTITY", 8: "BAD_PRICE"}
    tx = _tx(lines)
    assert tx.count() == 10
    key = tx.filter(F.col("line_no") == 4).first()["transaction_id"]
    assert key == "1003_A1_4_golden.csv"


def test_product_dimension_values(lines):
    p = {r["stock_code"]: r for r in rollups.product_rollup(_tx(lines)).collect()}
    assert (p["B2"]["total_quantity_sold"], p["B2"]["total_revenue"], p["B2"]["unique_customers"]) == (1100, Decimal("11000.00"), 2)
    assert (p["A1"]["total_quantity_sold"], p["A1"]["average_unit_price"], p["A1"]["unique_customers"]) == (18, Decimal("3.38"), 1)
    assert p["D4"]["unique_customers"] == 0
    assert p["E5"]["total_quantity_sold"] == 0 and p["E5"]["average_unit_price"] is None


def test_customer_dimension_values(lines):
    c = {r["customer_id"]: r for r in rollups.customer_rollup(_tx(lines), AS_OF).collect()}
    assert set(c) == {1, 2, 4}
    assert (c[1]["country"], c[1]["total_orders"], c[1]["total_items_purchased"]) == ("Spain", 2, 114)
    assert (c[1]["total_amount_spent"], c[1]["average_order_value"], c[1]["customer_segment"]) == (
        Decimal("1037.00"), Decimal("259.25"), "MEDIUM_VALUE")
    assert c[1]["days_since_last_purchase"] == 9
    assert c[2]["customer_segment"] == "VIP" and c[4]["customer_segment"] == "NEW"


def test_daily_view_growth_and_running_total(lines):
    d = {str(r["sale_date"]): r for r in views.daily_sales_summary(_tx(lines)).collect()}
    assert d["2011-01-30"]["day_of_week"] == "Sun" and d["2011-01-30"]["daily_growth_pct"] is None
    assert d["2011-01-31"]["daily_growth_pct"] == Decimal("-98.05")
    assert d["2011-03-06"]["cumulative_revenue"] == Decimal("11075.00")
    assert d["2011-03-06"]["daily_growth_pct"] == Decimal("83383.33")
    assert d["2011-03-07"]["daily_growth_pct"] == Decimal("-100.00")


def test_monthly_growth_skips_months_without_sales(lines):
    m = {(r["country"], r["month"].month): r for r in views.monthly_revenue_trend(_tx(lines)).collect()}
    assert m[("France", 3)]["prev_month_revenue"] == Decimal("1025.00")
    assert m[("France", 3)]["revenue_growth_pct"] == Decimal("877.37")
    assert m[("Spain", 3)]["revenue_growth_pct"] == Decimal("-40.00")


def test_customer_scores_and_product_ranks(lines):
    tx = _tx(lines)
    a = {r["customer_id"]: r for r in views.customer_analysis(rollups.customer_rollup(tx, AS_OF)).collect()}
    assert (a[1]["recency_score"], a[1]["frequency_score"], a[1]["monetary_score"]) == (3, 3, 2)
    assert (a[2]["recency_score"], a[2]["frequency_score"], a[2]["monetary_score"]) == (2, 1, 3)
    assert a[2]["orders_per_month"] is None and a[1]["orders_per_month"] == Decimal("2.00")
    t = {r["stock_code"]: r for r in views.top_products(rollups.product_rollup(tx)).collect()}
    assert set(t) == {"B2", "A1", "D4"}
    assert [t[k]["revenue_rank"] for k in ("B2", "A1", "D4")] == [1, 2, 3]
    assert t["D4"]["revenue_per_customer"] is None and t["B2"]["days_on_sale"] == 35


def _published(lake):
    return (
        sorted(rows_of_spark(loader.lake_products(lake)), key=str),
        sorted(rows_of_spark(loader.lake_customers(lake, AS_OF)), key=str),
        sorted(rows_of_spark(loader.lake_countries(lake)), key=str),
        sorted(rows_of_spark(loader.lake_transactions(lake)), key=str),
    )


def test_batch_by_batch_equals_full_rollup_and_replay_is_a_no_op(spark, lines, scratch):
    tx = _tx(lines)
    expected = (
        sorted(rows_of_spark(rollups.product_rollup(tx)), key=str),
        sorted(rows_of_spark(rollups.customer_rollup(tx, AS_OF)), key=str),
        sorted(rows_of_spark(rollups.country_rollup(tx)), key=str),
        sorted(rows_of_spark(tx), key=str),
    )
    lake = Lake(spark, scratch + "/lake")
    results = loader.load_pending(lake, lines, 4, NOW).collect()
    assert sorted((r["batch_number"], r["rows_inserted"]) for r in results) == [(1, 3), (2, 3), (3, 4)]
    assert _published(lake) == expected

    sel = spark.createDataFrame([("golden.csv", 2, 4)], "file_name string, batch_number bigint, batch_size bigint")
    again = loader.load_batches(lake, lines, sel, NOW).collect()
    assert again[0]["rows_inserted"] == 0 and again[0]["status"] == "COMPLETED"
    assert _published(lake) == expected

    with pytest.raises(ValueError):
        other = spark.createDataFrame([("golden.csv", 1, 5)], "file_name string, batch_number bigint, batch_size bigint")
        loader.load_batches(lake, lines, other, NOW)


def test_batches_out_of_order_and_full_load_agree(spark, lines, scratch):
    backwards = Lake(spark, scratch + "/backwards")
    for n in (3, 1, 2, 4):
        sel = spark.createDataFrame([("golden.csv", n, 4)], "file_name string, batch_number bigint, batch_size bigint")
        loader.load_batches(backwards, lines, sel, NOW)
    whole = Lake(spark, scratch + "/whole")
    loader.full_load(whole, lines, 4, NOW)
    assert _published(backwards) == _published(whole)
    loader.full_load(whole, lines, 4, NOW)
    assert whole.run_events().filter(F.col("event_type") == "END").count() == 3


def test_a_replay_between_batches_changes_no_later_count(spark, lines, scratch):
    replayed, whole = Lake(spark, scratch + "/replayed"), Lake(spark, scratch + "/whole")
    for n in (1, 1, 2, 3):
        sel = spark.createDataFrame([("golden.csv", n, 4)], "file_name string, batch_number bigint, batch_size bigint")
        loader.load_batches(replayed, lines, sel, NOW)
    loader.full_load(whole, lines, 4, NOW)
    assert _published(replayed) == _published(whole)


def test_a_longer_delivery_adds_its_new_lines(spark, lines, scratch):
    grown, whole = Lake(spark, scratch + "/grown"), Lake(spark, scratch + "/whole")
    loader.full_load(grown, lines.where("line_no <= 6"), 10, NOW)
    loader.full_load(grown, lines, 10, NOW)
    loader.full_load(whole, lines, 10, NOW)
    assert _published(grown) == _published(whole)
    assert loader.lake_staging(grown).count() == loader.lake_staging(whole).count() == 10
    assert loader.lake_load_errors(grown).count() == 2


def test_a_later_delivery_fills_gaps_of_an_earlier_one(spark, lines, scratch):
    patched, whole = Lake(spark, scratch + "/patched"), Lake(spark, scratch + "/whole")
    loader.full_load(patched, lines.where("line_no in (1, 3, 5, 12)"), 10, NOW)
    night = loader.nightly_load(patched, lines, 10, NOW).first()
    assert (night["new_lines"], night["rows_inserted"], night["rows_rejected"], night["total_transactions"]) == (8, 7, 1, 10)
    loader.full_load(whole, lines, 10, NOW)
    assert _published(patched) == _published(whole)


def test_prices_and_amounts_are_rounded_once(lines):
    long = lines.where("line_no = 1").limit(1)
    cheap = long.withColumns({"unit_price": F.lit("0.0000004"), "quantity": F.lit("1000000")})
    close = long.withColumn("unit_price", F.lit("1.0049999996"))
    assert [r["_total"] for r in classify(cheap).collect()] == [Decimal("0.40")]
    assert [r["_unit_price"] for r in classify(close).collect()] == [Decimal("1.00")]
