"""Product, customer and country rollups of transaction rows, plus spend segments.

The three rollups treat returns differently on purpose: products and
customers measure sales (quantity > 0) only, countries count customers and
invoices over all lines but revenue over sales.  Every rollup is a single
``groupBy`` with partial aggregation; distinct counts are rewritten by Spark
to shuffle on (key, value), so a hot key (one country with most lines, the
delivery-charge product) is spread over many tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.formatting import r2, ratio
from tillroll.schemas import COUNTRY_COLUMNS, CUSTOMER_COLUMNS, PRODUCT_COLUMNS

# Spend thresholds of the customer segments, highest first.
SEGMENT_THRESHOLDS = [(10000, "VIP"), (5000, "HIGH_VALUE"), (1000, "MEDIUM_VALUE")]
SEGMENTS = ["VIP", "HIGH_VALUE", "MEDIUM_VALUE", "LOW_VALUE", "NEW"]


def is_sale(tx_quantity: Column | None = None) -> Column:
    q = F.col("quantity") if tx_quantity is None else tx_quantity
    return q > 0


def segment_of(spend: Column) -> Column:
    """VIP >= 10000, HIGH_VALUE >= 5000, MEDIUM_VALUE >= 1000, LOW_VALUE > 0, else NEW."""
    out = F.when(spend > 0, F.lit("LOW_VALUE")).otherwise(F.lit("NEW"))
    for threshold, name in reversed(SEGMENT_THRESHOLDS):
        out = F.when(spend >= threshold, F.lit(name)).otherwise(out)
    return out


def days_since(last: Column, as_of: date | str) -> Column:
    """Calendar days from the date of ``last`` to ``as_of``."""
    return F.datediff(F.lit(as_of).cast("date"), F.to_date(last)).cast("int")


def product_rollup(tx: DataFrame) -> DataFrame:
    """One row per stock code: sales totals, price range and mean, sale dates, distinct customers."""
    sale = is_sale()
    g = tx.groupBy("stock_code").agg(
        F.max("description").alias("description"),
        F.sum(F.when(sale, F.col("quantity"))).alias("_qty"),
        F.sum(F.when(sale, F.col("total_amount"))).alias("_rev"),
        F.sum(F.when(sale, F.col("unit_price"))).alias("_price_sum"),
        F.count(F.when(sale, F.col("unit_price"))).alias("_price_n"),
        F.min(F.when(sale, F.col("unit_price"))).alias("min_unit_price"),
        F.max(F.when(sale, F.col("unit_price"))).alias("max_unit_price"),
        F.min(F.when(sale, F.col("invoice_date"))).alias("first_sale_date"),
        F.max(F.when(sale, F.col("invoice_date"))).alias("last_sale_date"),
        F.count_distinct(F.when(sale, F.col("customer_id"))).alias("unique_customers"),
    )
    return g.select(
        "stock_code",
        "description",
        F.coalesce(F.col("_qty"), F.lit(0)).cast("bigint").alias("total_quantity_sold"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(15,2)").alias("total_revenue"),
        r2(ratio(F.col("_price_sum"), F.col("_price_n"))).alias("average_unit_price"),
        F.col("min_unit_price").cast("decimal(10,2)"),
        F.col("max_unit_price").cast("decimal(10,2)"),
        "first_sale_date",
        "last_sale_date",
        F.col("unique_customers").cast("bigint"),
        F.lit(None).cast("string").alias("product_category"),
    ).select(*PRODUCT_COLUMNS)


def customer_rollup(tx: DataFrame, as_of: date | str) -> DataFrame:
    """One row per known customer with a sale: totals over sales only, segment and recency.

    Guest lines (no customer) are dropped before the shuffle, so the NULL key
    never lands in one task.
    """
    sales = tx.filter(is_sale() & F.col("customer_id").isNotNull())
    g = sales.groupBy("customer_id").agg(
        F.max("country").alias("country"),
        F.min("invoice_date").alias("first_purchase_date"),
        F.max("invoice_date").alias("last_purchase_date"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.sum("quantity").alias("total_items_purchased"),
        F.sum("total_amount").alias("_spend"),
        F.count(F.lit(1)).alias("_lines"),
    )
    return finish_customers(g, as_of)


def finish_customers(g: DataFrame, as_of: date | str) -> DataFrame:
    """Derive the stored customer columns from summed state (spend, line count)."""
    spend = F.col("_spend").cast("decimal(15,2)")
    return g.select(
        "customer_id",
        "country",
        "first_purchase_date",
        "last_purchase_date",
        F.col("total_orders").cast("bigint"),
        F.col("total_items_purchased").cast("bigint"),
        spend.alias("total_amount_spent"),
        r2(ratio(F.col("_spend"), F.col("_lines"))).alias("average_order_value"),
        segment_of(spend).alias("customer_segment"),
        days_since(F.col("last_purchase_date"), as_of).alias("days_since_last_purchase"),
    ).select(*CUSTOMER_COLUMNS)


def country_rollup(tx: DataFrame) -> DataFrame:
    """One row per country: customers and invoices over all lines, revenue over sales."""
    g = tx.groupBy("country").agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.sum(F.when(is_sale(), F.col("total_amount"))).alias("_rev"),
        F.min("invoice_date").alias("first_order_date"),
        F.max("invoice_date").alias("last_order_date"),
    )
    return g.select(
        "country",
        F.lit(None).cast("string").alias("country_code"),
        F.lit(None).cast("string").alias("region"),
        F.col("total_customers").cast("bigint"),
        F.col("total_orders").cast("bigint"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(15,2)").alias("total_revenue"),
        "first_order_date",
        "last_order_date",
    ).select(*COUNTRY_COLUMNS)
