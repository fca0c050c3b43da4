"""Parameterised reports behind the monitoring and sales pages.

Each report validates its arguments (out-of-range values raise ``ValueError``)
and returns a lazy DataFrame.  Top-k reports are ``orderBy(...).limit(k)``,
which Spark plans as a per-partition top-k followed by a merge of k rows per
partition, so no report moves a whole table into one task.  Every sort ends
with the row's key so ties come back in a fixed order.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.functions.formatting import currency_text, mean_as_double, r2, ratio
from tillroll.operators.rollups import SEGMENTS
from tillroll.plans.views import returns_analysis

PRODUCT_SORTS = ("total_revenue", "total_quantity_sold", "unique_customers")


def _bounded(name: str, value: int, low: int, high: int) -> None:
    if not isinstance(value, int) or isinstance(value, bool) or not low <= value <= high:
        raise ValueError(f"{name} must be an integer from {low} to {high}, got {value!r}")


def list_products(products: DataFrame, limit: int = 10, sort_by: str = "total_revenue") -> DataFrame:
    """Top products by ``sort_by`` over the whole product dimension (zero revenue included)."""
    _bounded("limit", limit, 1, 100)
    if sort_by not in PRODUCT_SORTS:
        raise ValueError(f"sort_by must be one of {PRODUCT_SORTS}, got {sort_by!r}")
    cols = ["stock_code", "description", "total_quantity_sold", "total_revenue", "average_unit_price", "unique_customers"]
    return products.select(*cols).orderBy(F.desc(sort_by), "stock_code").limit(limit)


def best_products(top: DataFrame, limit: int = 5) -> DataFrame:
    """The first rows of the ranked top-products view; ranks stay those of the whole view."""
    _bounded("limit", limit, 1, 20)
    return top.orderBy(F.desc("total_revenue"), "stock_code").limit(limit)


def list_customers(customers: DataFrame, limit: int = 10, segment: str | None = None) -> DataFrame:
    """Top customers by spend, optionally within one segment."""
    _bounded("limit", limit, 1, 100)
    if segment is not None and segment not in SEGMENTS:
        raise ValueError(f"segment must be one of {SEGMENTS} or None, got {segment!r}")
    rows = customers if segment is None else customers.filter(F.col("customer_segment") == segment)
    cols = ["customer_id", "country", "total_orders", "total_amount_spent", "customer_segment", "days_since_last_purchase"]
    return rows.select(*cols).orderBy(F.desc("total_amount_spent"), "customer_id").limit(limit)


def list_countries(countries: DataFrame, limit: int = 10) -> DataFrame:
    """Top countries by revenue."""
    _bounded("limit", limit, 1, 50)
    cols = ["country", "total_customers", "total_orders", "total_revenue"]
    return countries.select(*cols).orderBy(F.desc("total_revenue"), "country").limit(limit)


def recent_daily_sales(daily: DataFrame, limit: int = 30) -> DataFrame:
    """The latest days of the daily summary; running totals still cover all history."""
    _bounded("limit", limit, 1, 365)
    return daily.orderBy(F.desc("sale_date")).limit(limit)


def monthly_report(monthly: DataFrame) -> DataFrame:
    """The monthly trend, newest month first."""
    return monthly.orderBy(F.desc("month"), F.desc("revenue"), "country")


def top_customer_analysis(analysis: DataFrame, limit: int = 20) -> DataFrame:
    """The highest-spending customers of the customer analysis, scores computed before the limit."""
    _bounded("limit", limit, 1, 100)
    return analysis.orderBy(F.desc("total_amount_spent"), "customer_id").limit(limit)


def country_report(by_country: DataFrame) -> DataFrame:
    """Sales per country, largest revenue first."""
    return by_country.orderBy(F.desc("total_revenue"), "country")


def returns_by_rate(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Returns per country and product with the return rate against the quantity sold there."""
    sold = (
        tx.filter(F.col("transaction_type") == "SALE")
        .groupBy("country", "stock_code")
        .agg(F.sum("quantity").alias("_sold"))
    )
    rate = r2(ratio(F.col("total_returned_quantity") * 100, F.col("_sold")))
    out = returns_analysis(tx, products).join(sold, ["country", "stock_code"], "left")
    out = out.withColumn("return_rate", rate).drop("_sold")
    return out.orderBy(F.desc_nulls_last("return_rate"), F.desc("total_return_value"), "country", "stock_code")


def country_leader(countries: DataFrame, limit: int = 20) -> DataFrame:
    """Over the top ``limit`` countries: how many, the highest revenue and the country holding it."""
    top = list_countries(countries, limit)
    return top.agg(
        F.count(F.lit(1)).alias("country_count"),
        F.max("total_revenue").cast("decimal(15,2)").alias("top_revenue"),
        F.min_by("country", F.struct(-F.col("total_revenue"), F.col("country"))).alias("top_country"),
    )


def product_revenue_share(products: DataFrame, sort_by: str = "total_revenue", k: int = 10) -> DataFrame:
    """Each top-k product's share of the revenue of those k products (the pie-chart numbers)."""
    _bounded("k", k, 1, 100)
    top = list_products(products, k, sort_by)
    # At most k rows here, so the total is a window over a bounded set.
    total = F.sum("total_revenue").over(Window.partitionBy())
    return top.select(
        "stock_code",
        "description",
        "total_revenue",
        r2(ratio(F.col("total_revenue") * 100, total)).alias("revenue_share"),
    )


def table_counts(
    staging: DataFrame,
    tx: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    countries: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """One row: rows in staging and the fact, and products, customers and countries.

    The five tables are tagged and unioned with no columns but the tag, so a
    single aggregation counts them all.
    """
    tags = {
        "staging_rows": staging,
        "total_transactions": tx,
        "total_products": products,
        "total_customers": customers,
        "total_countries": countries,
    }
    tagged = None
    for tag, df in tags.items():
        part = df.select(F.lit(tag).alias("_t"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = [F.count_if(F.col("_t") == tag).cast("bigint").alias(tag) for tag in tags]
    return tagged.agg(*counts).select(*tags, F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("last_updated"))


def _in_period(start_date: date | None, end_date: date | None, whole_end_day: bool):
    if start_date is None or end_date is None:
        return None, "All time"
    ts = F.col("invoice_date")
    lower = ts >= F.lit(start_date).cast("timestamp_ntz")
    end = F.lit(end_date).cast("timestamp_ntz")
    upper = ts < F.date_add(F.lit(end_date), 1).cast("timestamp_ntz") if whole_end_day else ts <= end
    return lower & upper, f"{start_date:%Y-%m-%d} to {end_date:%Y-%m-%d}"


def _metrics(tx: DataFrame, start_date: date | None, end_date: date | None, whole_end_day: bool) -> DataFrame:
    cond, period = _in_period(start_date, end_date, whole_end_day)
    rows = tx if cond is None else tx.filter(cond)
    g = rows.agg(
        F.sum("total_amount").alias("_rev"),
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("invoice_no").alias("_orders"),
        F.count_distinct("customer_id").alias("_customers"),
    )
    return g.select(
        F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
        F.col("_orders").cast("bigint").alias("total_orders"),
        F.coalesce(mean_as_double(F.col("_rev"), F.col("_n")), F.lit(0.0)).alias("avg_order_value"),
        F.col("_customers").cast("bigint").alias("unique_customers"),
        F.lit(period).alias("period"),
        r2(ratio(F.coalesce(F.col("_rev"), F.lit(0)), F.col("_n")), "decimal(18,2)").alias("_avg_r2"),
    )


def sales_metrics(
    tx: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    whole_end_day: bool = False,
) -> DataFrame:
    """Net revenue, orders, mean line amount and customers over sales and returns.

    The range applies only when both dates are given; by default the end date
    means its midnight, and ``whole_end_day`` takes the whole day.
    """
    return _metrics(tx, start_date, end_date, whole_end_day).drop("_avg_r2")


def segment_breakdown(customers: DataFrame) -> DataFrame:
    """Customers per spend segment with mean and total spend, largest total first."""
    g = customers.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_amount_spent").alias("_total"),
    )
    return g.select(
        "customer_segment",
        F.col("_n").cast("bigint").alias("customer_count"),
        mean_as_double(F.col("_total"), F.col("_n")).alias("avg_spent"),
        F.col("_total").cast("decimal(18,2)").alias("total_spent"),
    ).orderBy(F.desc("total_spent"), "customer_segment")


def overview_tiles(counts: DataFrame, tx: DataFrame) -> DataFrame:
    """Dashboard overview: table counts and all-time sales in one row, revenue also as currency text.

    ``counts`` is the one-row table of :func:`table_counts`; the sales figures
    are the all-time :func:`sales_metrics` of ``tx``.  Both are single rows,
    combined on the driver as one row, which never grows with the data.
    """
    c = counts.first()
    m = _metrics(tx, None, None, False).first()
    spark = counts.sparkSession
    row = [
        (
            c["staging_rows"],
            c["total_transactions"],
            c["total_products"],
            c["total_customers"],
            c["total_countries"],
            m["total_revenue"],
            m["total_orders"],
            m["avg_order_value"],
            m["unique_customers"],
            m["_avg_r2"],
        )
    ]
    schema = (
        "staging_rows bigint, total_transactions bigint, total_products bigint, total_customers bigint, "
        "total_countries bigint, total_revenue decimal(18,2), total_orders bigint, avg_order_value double, "
        "unique_customers bigint, _avg_r2 decimal(18,2)"
    )
    one = spark.createDataFrame(row, schema)
    return one.select(
        "staging_rows",
        "total_transactions",
        "total_products",
        "total_customers",
        "total_countries",
        "total_revenue",
        "total_orders",
        "avg_order_value",
        "unique_customers",
        currency_text(F.col("total_revenue")).alias("total_revenue_text"),
        currency_text(F.coalesce("_avg_r2", F.lit(0))).alias("avg_order_value_text"),
    )


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Per month in which customers first bought and each month in which they bought again: how many did, and their revenue.

    Guests take no part.  Lines are added up per customer and month before anything else, so a customer with very many
    lines is one row per month.
    """
    sales = tx.filter((F.col("transaction_type") == "SALE") & F.col("customer_id").isNotNull())
    monthly = sales.groupBy("customer_id", month_start(F.col("invoice_date")).alias("month")).agg(F.sum("total_amount").alias("spent"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spent").cast("decimal(18,2)").alias("revenue")
    )
    # Everyone in a cohort buys in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        r2(ratio(F.col("active_customers") * 100, F.col("cohort_size")), "decimal(5,2)").alias("retention_pct"),
        "revenue",
    )
