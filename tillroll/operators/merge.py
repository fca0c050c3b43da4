"""Exact incremental dimensions: mergeable state, per-batch rollups and the upsert.

A dimension is stored as *state* from which its published columns follow:
sums and counts add, minima and maxima widen, a mean is kept as a hidden sum
and count.  Distinct counts cannot be added, so one pair table remembers the
(product, customer), (customer, invoice), (country, customer),
(country, invoice), (day, invoice) and (day, customer) pairs already seen; a
batch contributes only its pairs not seen before.  Merging a batch is then one full outer join of the state with
the batch rollup (:func:`upsert`), and the result equals the rollup of all
loaded lines however they were split into batches.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import ntz_literal
from tillroll.functions.formatting import r2, ratio
from tillroll.operators.rollups import days_since, segment_of
from tillroll.schemas import COUNTRY_COLUMNS, CUSTOMER_COLUMNS, PRODUCT_COLUMNS

def _sale() -> Column:
    return F.col("quantity") > 0


def _known() -> Column:
    return F.col("customer_id").isNotNull()


# Pair tables: which lines feed them (sales, known customers, or all) and the pair columns.
PAIR_TABLES: dict[str, tuple[str, list[str]]] = {
    "product_customer": ("known_sales", ["stock_code", "customer_id"]),
    "customer_invoice": ("known_sales", ["customer_id", "invoice_no"]),
    "country_customer": ("known", ["country", "customer_id"]),
    "country_invoice": ("all", ["country", "invoice_no"]),
    "day_invoice": ("sales", ["sale_date", "invoice_no"]),
    "day_customer": ("known_sales", ["sale_date", "customer_id"]),
}


def pair_lines(kind: str) -> Column:
    """Which invoice totals feed a pair table."""
    return {
        "known_sales": lambda: F.col("sale") & _known(),
        "known": _known,
        "sales": lambda: F.col("sale"),
        "all": lambda: F.lit(True),
    }[kind]()


# How each state column combines when a batch is merged into it.
PRODUCT_RULES = {
    "description": "greatest",
    "qty": "add",
    "rev": "add",
    "price_sum": "add",
    "price_n": "add",
    "min_unit_price": "least",
    "max_unit_price": "greatest",
    "first_sale_date": "least",
    "last_sale_date": "greatest",
    "customers_n": "add",
}
CUSTOMER_RULES = {
    "country": "greatest",
    "first_purchase_date": "least",
    "last_purchase_date": "greatest",
    "orders_n": "add",
    "items": "add",
    "spend": "add",
    "lines": "add",
}
COUNTRY_RULES = {
    "customers_n": "add",
    "orders_n": "add",
    "rev": "add",
    "first_order_date": "least",
    "last_order_date": "greatest",
}
DAY_RULES = {
    "orders_n": "add",
    "customers_n": "add",
    "lines": "add",
    "rev": "add",
    "items": "add",
}
DIMENSIONS = {
    "products": ("stock_code", PRODUCT_RULES),
    "customers": ("customer_id", CUSTOMER_RULES),
    "countries": ("country", COUNTRY_RULES),
    "days": ("sale_date", DAY_RULES),
}


def with_sale_date(tx: DataFrame) -> DataFrame:
    """Fact rows with the calendar day of the invoice, the key of the daily state."""
    return tx.withColumn("sale_date", F.to_date("invoice_date"))


# Types of the pair columns, restored when pairs are read back from their text form.
PAIR_KEY_TYPES = {
    "stock_code": "string",
    "customer_id": "bigint",
    "country": "string",
    "invoice_no": "string",
    "sale_date": "date",
}


def invoice_totals(tx: DataFrame) -> DataFrame:
    """Fact rows summed up per invoice, customer, country, day, and sales apart from returns.

    All dimensions but the products follow from these far fewer rows.
    """
    return tx.groupBy("invoice_no", "customer_id", "country", "sale_date", _sale().alias("sale")).agg(
        F.min("invoice_date").alias("first_at"),
        F.max("invoice_date").alias("last_at"),
        F.sum("quantity").alias("items"),
        F.sum("total_amount").alias("amount"),
        F.count(F.lit(1)).alias("lines"),
    )


def pair_rows(tx: DataFrame, totals: DataFrame) -> DataFrame:
    """Every pair that fact rows contribute, once, in one table: ``pair`` (table name), ``a``, ``b`` as text.

    Products meet customers in the fact rows; all other pairs are those of the invoice totals.
    """

    def pair(name: str) -> Column:
        first, second = PAIR_TABLES[name][1]
        return F.struct(F.lit(name).alias("pair"), F.col(first).cast("string").alias("a"), F.col(second).cast("string").alias("b"))

    structs = [F.when(pair_lines(kind), pair(name)) for name, (kind, _) in PAIR_TABLES.items() if name != "product_customer"]
    of_invoices = totals.select(F.explode(F.array(*structs)).alias("p")).distinct()
    # Shuffled as they are stored, which is shorter than their text.
    met = tx.filter(_sale() & _known()).select(*PAIR_TABLES["product_customer"][1]).distinct()
    pairs = met.select(pair("product_customer").alias("p")).union(of_invoices).select("p.pair", "p.a", "p.b")
    return pairs.filter(F.col("a").isNotNull() & F.col("b").isNotNull())


def pair_counts(pairs: DataFrame) -> DataFrame:
    """How many pairs of each table (``pair``) every first member (``a``) has."""
    return pairs.groupBy("pair", "a").agg(F.count(F.lit(1)).alias("n"))


def batch_state(tx: DataFrame, totals: DataFrame, counts: DataFrame) -> dict[str, DataFrame]:
    """State rows contributed by one batch of fact rows, given its invoice totals and the counts of its new pairs."""

    def with_count(state: DataFrame, key: str, name: str, out: str) -> DataFrame:
        found = counts.filter(F.col("pair") == name).select(F.col("a").cast(PAIR_KEY_TYPES[key]).alias(key), F.col("n").alias(out))
        return state.join(found, key, "left")

    # Summed up per description first, so that no aggregation over the fact rows has to sort them for the greatest text.
    described = tx.groupBy("stock_code", "description").agg(
        F.sum(F.when(_sale(), F.col("quantity"))).alias("qty"),
        F.sum(F.when(_sale(), F.col("total_amount"))).alias("rev"),
        F.sum(F.when(_sale(), F.col("unit_price"))).alias("price_sum"),
        F.count(F.when(_sale(), F.col("unit_price"))).alias("price_n"),
        F.min(F.when(_sale(), F.col("unit_price"))).alias("min_unit_price"),
        F.max(F.when(_sale(), F.col("unit_price"))).alias("max_unit_price"),
        F.min(F.when(_sale(), F.col("invoice_date"))).alias("first_sale_date"),
        F.max(F.when(_sale(), F.col("invoice_date"))).alias("last_sale_date"),
    )
    products = described.groupBy("stock_code").agg(
        F.max("description").alias("description"),
        F.sum("qty").alias("qty"),
        F.sum("rev").cast("decimal(22,2)").alias("rev"),
        F.sum("price_sum").cast("decimal(20,2)").alias("price_sum"),
        F.sum("price_n").alias("price_n"),
        F.min("min_unit_price").alias("min_unit_price"),
        F.max("max_unit_price").alias("max_unit_price"),
        F.min("first_sale_date").alias("first_sale_date"),
        F.max("last_sale_date").alias("last_sale_date"),
    )
    amount = F.sum("amount").cast("decimal(22,2)")
    customers = totals.filter(F.col("sale") & _known()).groupBy("customer_id").agg(
        F.max("country").alias("country"),
        F.min("first_at").alias("first_purchase_date"),
        F.max("last_at").alias("last_purchase_date"),
        F.sum("items").alias("items"),
        amount.alias("spend"),
        F.sum("lines").alias("lines"),
    )
    countries = totals.groupBy("country").agg(
        F.sum(F.when(F.col("sale"), F.col("amount"))).cast("decimal(22,2)").alias("rev"),
        F.min("first_at").alias("first_order_date"),
        F.max("last_at").alias("last_order_date"),
    )
    days = totals.filter("sale").groupBy("sale_date").agg(F.sum("lines").alias("lines"), amount.alias("rev"), F.sum("items").alias("items"))
    return {
        "products": with_count(products, "stock_code", "product_customer", "customers_n"),
        "customers": with_count(customers, "customer_id", "customer_invoice", "orders_n"),
        "countries": with_count(with_count(countries, "country", "country_customer", "customers_n"), "country", "country_invoice", "orders_n"),
        "days": with_count(with_count(days, "sale_date", "day_invoice", "orders_n"), "sale_date", "day_customer", "customers_n"),
    }


def _combine(rule: str, old: Column, new: Column) -> Column:
    if rule == "add":
        return F.when(old.isNull() & new.isNull(), F.lit(None)).otherwise(
            F.coalesce(old, F.lit(0)) + F.coalesce(new, F.lit(0))
        )
    if rule == "least":
        return F.least(old, new)
    if rule == "greatest":
        return F.greatest(old, new)
    raise ValueError(f"unknown merge rule {rule!r}")


def upsert(target: DataFrame, source: DataFrame, key: str, rules: dict[str, str], now: datetime) -> DataFrame:
    """Merge ``source`` into ``target`` by ``key``: matched rows combine by rule, new keys are inserted.

    ``created_at`` is kept for existing keys; ``updated_at`` is refreshed for
    every key the source touches.
    """
    stamp = ntz_literal(now)
    t = target.alias("t")
    s = source.alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    merged = [F.coalesce(F.col(f"t.{key}"), F.col(f"s.{key}")).alias(key)]
    for col, rule in rules.items():
        merged.append(_combine(rule, F.col(f"t.{col}"), F.col(f"s.{col}")).alias(col))
    touched = F.col(f"s.{key}").isNotNull()
    merged.append(F.coalesce(F.col("t.created_at"), stamp).alias("created_at"))
    merged.append(F.when(touched, stamp).otherwise(F.col("t.updated_at")).alias("updated_at"))
    return joined.select(*merged)


def publish_products(state: DataFrame) -> DataFrame:
    return state.select(
        "stock_code",
        "description",
        F.coalesce(F.col("qty"), F.lit(0)).cast("bigint").alias("total_quantity_sold"),
        F.coalesce(F.col("rev"), F.lit(0)).cast("decimal(15,2)").alias("total_revenue"),
        r2(ratio(F.col("price_sum"), F.col("price_n"))).alias("average_unit_price"),
        F.col("min_unit_price").cast("decimal(10,2)"),
        F.col("max_unit_price").cast("decimal(10,2)"),
        "first_sale_date",
        "last_sale_date",
        F.coalesce(F.col("customers_n"), F.lit(0)).cast("bigint").alias("unique_customers"),
        F.lit(None).cast("string").alias("product_category"),
    ).select(*PRODUCT_COLUMNS)


def publish_customers(state: DataFrame, as_of: date | str) -> DataFrame:
    spend = F.col("spend").cast("decimal(15,2)")
    return state.select(
        "customer_id",
        "country",
        "first_purchase_date",
        "last_purchase_date",
        F.coalesce(F.col("orders_n"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.col("items").cast("bigint").alias("total_items_purchased"),
        spend.alias("total_amount_spent"),
        r2(ratio(F.col("spend"), F.col("lines"))).alias("average_order_value"),
        segment_of(spend).alias("customer_segment"),
        days_since(F.col("last_purchase_date"), as_of).alias("days_since_last_purchase"),
    ).select(*CUSTOMER_COLUMNS)


def publish_countries(state: DataFrame) -> DataFrame:
    return state.select(
        "country",
        F.lit(None).cast("string").alias("country_code"),
        F.lit(None).cast("string").alias("region"),
        F.coalesce(F.col("customers_n"), F.lit(0)).cast("bigint").alias("total_customers"),
        F.coalesce(F.col("orders_n"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("rev"), F.lit(0)).cast("decimal(15,2)").alias("total_revenue"),
        "first_order_date",
        "last_order_date",
    ).select(*COUNTRY_COLUMNS)


def publish_days(state: DataFrame) -> DataFrame:
    """Daily state in the shape :func:`tillroll.plans.views.daily_from_rollup` finishes."""
    return state.select(
        "sale_date",
        F.coalesce(F.col("orders_n"), F.lit(0)).alias("_orders"),
        F.coalesce(F.col("customers_n"), F.lit(0)).alias("_customers"),
        F.col("rev").alias("_revenue"),
        F.col("lines").alias("_lines"),
        F.col("items").alias("_items"),
    )
