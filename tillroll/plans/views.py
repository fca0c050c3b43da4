"""The six analytic views over the transaction fact and the dimensions.

Each view is a ``DataFrame -> DataFrame`` function;
:mod:`tillroll.plans.publishing` stores them for ad hoc SQL.  Windows run only on already-grouped rows
(one per country, month-and-country or day); the global rankings and
quintiles over products and customers use the range operators of
:mod:`tillroll.operators.ordering` instead of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_days, day_name, month_start
from tillroll.functions.formatting import growth_pct, mean_as_double, r2, ratio
from tillroll.operators.ordering import global_ntile, global_rank_desc
from tillroll.storage import saved

VIEW_NAMES = [
    "sales_by_country",
    "monthly_revenue_trend",
    "top_products",
    "customer_analysis",
    "daily_sales_summary",
    "returns_analysis",
]


def _sales(tx: DataFrame) -> DataFrame:
    return tx.filter(F.col("transaction_type") == "SALE")


def _sales_measures() -> list:
    return [
        F.count_distinct("invoice_no").alias("_orders"),
        F.count_distinct("customer_id").alias("_customers"),
        F.sum("total_amount").alias("_revenue"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_items"),
    ]


def sales_by_country(tx: DataFrame) -> DataFrame:
    """Sales per country with counts, dates and share of total revenue, largest first."""
    g = _sales(tx).groupBy("country").agg(
        *_sales_measures(),
        F.min("invoice_date").alias("first_order_date"),
        F.max("invoice_date").alias("last_order_date"),
    )
    # One row per country here, so the grand total is a window over a handful of rows.
    all_revenue = F.sum("_revenue").over(Window.partitionBy())
    out = g.select(
        "country",
        F.col("_orders").cast("bigint").alias("total_orders"),
        F.col("_customers").cast("bigint").alias("unique_customers"),
        F.col("_revenue").cast("decimal(18,2)").alias("total_revenue"),
        mean_as_double(F.col("_revenue"), F.col("_lines")).alias("average_order_value"),
        F.col("_items").cast("bigint").alias("total_items_sold"),
        "first_order_date",
        "last_order_date",
        r2(ratio(F.col("_revenue") * 100, all_revenue)).alias("revenue_percentage"),
        r2(ratio(F.col("_revenue"), F.col("_lines"))).alias("avg_transaction_value"),
        F.col("_lines").cast("bigint").alias("total_transactions"),
    )
    return out.orderBy(F.desc("total_revenue"), "country")


def monthly_revenue_trend(tx: DataFrame) -> DataFrame:
    """Sales per month and country with the previous sales month's revenue and growth."""
    g = _sales(tx).withColumn("month", month_start(F.col("invoice_date"))).groupBy("month", "country").agg(
        *_sales_measures()
    )
    prev = F.lag("_revenue").over(Window.partitionBy("country").orderBy("month"))
    out = g.withColumn("_prev", prev).select(
        "month",
        "country",
        F.col("_orders").cast("bigint").alias("orders"),
        F.col("_customers").cast("bigint").alias("customers"),
        F.col("_revenue").cast("decimal(18,2)").alias("revenue"),
        mean_as_double(F.col("_revenue"), F.col("_lines")).alias("avg_order_value"),
        F.col("_items").cast("bigint").alias("items_sold"),
        F.col("_prev").cast("decimal(18,2)").alias("prev_month_revenue"),
        growth_pct(F.col("_revenue"), F.col("_prev")).alias("revenue_growth_pct"),
    )
    return out.orderBy(F.desc("month"), F.desc("revenue"), "country")


def selling_products(products: DataFrame) -> DataFrame:
    """The products that the ranking covers: those with positive revenue."""
    return products.filter(F.col("total_revenue") > 0)


def buying_customers(customers: DataFrame) -> DataFrame:
    """The customers that the analysis covers: those with orders."""
    return customers.filter(F.col("total_orders") > 0)


def top_products(products: DataFrame) -> DataFrame:
    """Products with positive revenue, ranked by revenue, quantity and customers, with ratios."""
    kept = selling_products(products).select(
        "stock_code",
        "description",
        "total_quantity_sold",
        "total_revenue",
        "average_unit_price",
        "unique_customers",
        "first_sale_date",
        "last_sale_date",
    )
    # Three rankings read the same rows; save them instead of re-deriving the dimension each time.
    kept = saved(kept, "ranked-products")
    ranked = global_rank_desc(kept, "total_revenue", "revenue_rank")
    ranked = global_rank_desc(ranked, "total_quantity_sold", "quantity_rank")
    ranked = global_rank_desc(ranked, "unique_customers", "customer_rank")
    out = ranked.select(
        "stock_code",
        "description",
        "total_quantity_sold",
        "total_revenue",
        "average_unit_price",
        "unique_customers",
        "revenue_rank",
        "quantity_rank",
        "customer_rank",
        r2(ratio(F.col("total_revenue"), F.col("unique_customers"))).alias("revenue_per_customer"),
        r2(ratio(F.col("total_quantity_sold"), F.col("unique_customers"))).alias("items_per_customer"),
        "first_sale_date",
        "last_sale_date",
        calendar_days(F.col("first_sale_date"), F.col("last_sale_date")).alias("days_on_sale"),
    )
    return out.orderBy(F.desc("total_revenue"), "stock_code")


def customer_analysis(customers: DataFrame) -> DataFrame:
    """Customers with orders: lifetime, frequency, and recency/frequency/monetary quintiles.

    Recency 1 is the most recent customer; 5 is best for frequency and spend.
    Ties are ordered by customer id.
    """
    kept = buying_customers(customers)
    lifetime = calendar_days(F.col("first_purchase_date"), F.col("last_purchase_date"))
    kept = kept.withColumn("customer_lifetime_days", lifetime)
    cid = F.col("customer_id")
    scored = global_ntile(kept, [F.col("days_since_last_purchase"), cid], 5, "recency_score")
    scored = global_ntile(scored, [F.col("total_orders"), cid], 5, "frequency_score")
    scored = global_ntile(scored, [F.col("total_amount_spent"), cid], 5, "monetary_score")
    out = scored.select(
        "customer_id",
        "country",
        "customer_segment",
        "total_orders",
        "total_items_purchased",
        "total_amount_spent",
        "average_order_value",
        "first_purchase_date",
        "last_purchase_date",
        "days_since_last_purchase",
        "customer_lifetime_days",
        r2(ratio(F.col("total_amount_spent"), F.col("total_orders"))).alias("calculated_aov"),
        r2(ratio(F.col("total_orders") * 30, F.col("customer_lifetime_days"))).alias("orders_per_month"),
        "recency_score",
        "frequency_score",
        "monetary_score",
    )
    return out.orderBy(F.desc("total_amount_spent"), "customer_id")


def daily_rollup(tx: DataFrame) -> DataFrame:
    """Per sale date: orders, customers, lines, revenue and items (the mergeable part of the daily view)."""
    return (
        _sales(tx)
        .withColumn("sale_date", F.to_date("invoice_date"))
        .groupBy("sale_date")
        .agg(*_sales_measures())
    )


def daily_from_rollup(g: DataFrame) -> DataFrame:
    """Finish the daily view from one row per day: weekday, running total and growth."""
    # One row per calendar day: the running total and lag are windows over days, not lines.
    by_day = Window.orderBy("sale_date")
    out = g.select(
        "sale_date",
        day_name(F.col("sale_date")).alias("day_of_week"),
        F.col("_orders").cast("bigint").alias("total_orders"),
        F.col("_customers").cast("bigint").alias("unique_customers"),
        F.col("_lines").cast("bigint").alias("total_transactions"),
        F.col("_revenue").cast("decimal(18,2)").alias("total_revenue"),
        mean_as_double(F.col("_revenue"), F.col("_lines")).alias("avg_transaction_value"),
        F.col("_items").cast("bigint").alias("total_items_sold"),
        F.sum("_revenue").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(18,2)").alias(
            "cumulative_revenue"
        ),
        F.lag("_revenue").over(by_day).cast("decimal(18,2)").alias("prev_day_revenue"),
    )
    out = out.withColumn("daily_growth_pct", growth_pct(F.col("total_revenue"), F.col("prev_day_revenue")))
    return out.orderBy(F.desc("sale_date"))


def daily_sales_summary(tx: DataFrame) -> DataFrame:
    """Sales per day with weekday, running total since the first day and day-over-day growth."""
    return daily_from_rollup(daily_rollup(tx))


def _returns_rollup(tx: DataFrame) -> DataFrame:
    r = tx.filter(F.col("transaction_type") == "RETURN")
    return r.groupBy("country", "stock_code").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.abs("quantity")).alias("_qty"),
        F.sum(F.abs("total_amount")).alias("_value"),
        F.count_distinct("customer_id").alias("_customers"),
        F.min("invoice_date").alias("_first"),
        F.max("invoice_date").alias("_last"),
    )


def returns_analysis(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Returns per country and product, with the product's description from the dimension.

    Returns are aggregated first, so the join to products sees one row per
    (country, product) rather than one per line.
    """
    g = _returns_rollup(tx).join(products.select("stock_code", "description"), "stock_code")
    out = g.select(
        "country",
        "stock_code",
        "description",
        F.col("_n").cast("bigint").alias("return_transactions"),
        F.col("_qty").cast("bigint").alias("total_returned_quantity"),
        F.col("_value").cast("decimal(18,2)").alias("total_return_value"),
        mean_as_double(F.col("_value"), F.col("_n")).alias("avg_return_value"),
        F.col("_customers").cast("bigint").alias("customers_with_returns"),
        F.to_date("_first").alias("first_return_date"),
        F.to_date("_last").alias("last_return_date"),
    )
    return out.orderBy(F.desc("total_return_value"), "country", "stock_code")


def all_views(tx: DataFrame, products: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """The six views by name."""
    return {
        "sales_by_country": sales_by_country(tx),
        "monthly_revenue_trend": monthly_revenue_trend(tx),
        "top_products": top_products(products),
        "customer_analysis": customer_analysis(customers),
        "daily_sales_summary": daily_sales_summary(tx),
        "returns_analysis": returns_analysis(tx, products),
    }
