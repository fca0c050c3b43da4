"""Audit tables of a load: per-delivery processing log, quality checks and the catalog."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.formatting import r2, ratio


def file_processing_log(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """One row per delivery ``(file_name, landed_at)``: lines read, loaded and rejected.

    The earliest delivery of a file is ``COMPLETED`` and carries the outcome of
    its lines; a later delivery of the same name is ``DUPLICATE`` and loads
    nothing, because every one of its lines was already taken from the first.
    ``classified`` is the output of validation over the first deliveries.
    """
    # The distinct lines of a delivery are the bits set in one number per 64 of them.
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("line_no", F.lit(64)).cast("int"))
    sixties = lines.groupBy("file_name", "landed_at", F.floor(F.col("line_no") / 64)).agg(F.bit_or(bit).alias("_lines"))
    deliveries = sixties.groupBy("file_name", "landed_at").agg(
        F.coalesce(F.sum(F.bit_count("_lines")), F.lit(0)).alias("total_rows_processed")
    )
    # One row per delivery; ranking deliveries of a file is a window over a few rows per file.
    nth = F.rank().over(Window.partitionBy("file_name").orderBy("landed_at"))
    outcome = classified.groupBy("file_name", "landed_at").agg(
        F.count_if(F.col("error_type").isNull()).alias("_ok"),
        F.count_if(F.col("error_type").isNotNull()).alias("_bad"),
    )
    first = F.col("_nth") == 1
    return (
        deliveries.withColumn("_nth", nth)
        .join(outcome, ["file_name", "landed_at"], "left")
        .select(
            "file_name",
            F.col("landed_at").alias("processing_start_time"),
            F.when(first, F.lit("COMPLETED")).otherwise(F.lit("DUPLICATE")).alias("status"),
            F.col("total_rows_processed").cast("bigint"),
            F.when(first, F.coalesce(F.col("_ok"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
            F.when(first, F.coalesce(F.col("_bad"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(
                "rows_rejected"
            ),
        )
    )


def pass_rate(total: F.Column, failed: F.Column) -> F.Column:
    """100 x (total - failed) / total rounded half up; 100.00 for an empty table."""
    return F.when(total == 0, F.lit(100).cast("decimal(5,2)")).otherwise(
        r2(ratio((total - failed) * 100, total), "decimal(5,2)")
    )


def _open(bound) -> bool:
    """A missing range bound (NULL, or NaN as some writers store it) leaves that side open."""
    return bound is None or (isinstance(bound, float) and math.isnan(bound))


def _failed_count(table: DataFrame, check) -> F.Column | DataFrame:
    kind, col = check["check_type"], check["column_name"]
    if kind == "NOT_NULL":
        return F.count_if(F.col(col).isNull())
    if kind == "RANGE":
        value = F.col(col)
        low = F.lit(False) if _open(check["min_value"]) else value < F.lit(check["min_value"])
        high = F.lit(False) if _open(check["max_value"]) else value > F.lit(check["max_value"])
        return F.count_if(value.isNotNull() & (low | high))
    raise ValueError(kind)


DUPLICATE_KEY = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"]


def quality_metrics(checks: DataFrame, tables: dict[str, DataFrame], checked_at) -> DataFrame:
    """Evaluate every configured check against its table and rate it PASS, WARNING or ERROR.

    Checks are a small configuration table, read once on the driver.  Per
    table, all NULL and range checks run in one aggregation; UNIQUE and
    DUPLICATE checks each run one grouping (rows beyond the first of each value
    or of each identical line).  Only the resulting counts come back.
    """
    spark = checks.sparkSession
    defs = [r.asDict() for r in checks.collect()]
    results: list[tuple[int, int, int]] = []
    by_table: dict[str, list[dict]] = {}
    for d in defs:
        by_table.setdefault(d["table_name"], []).append(d)
    for name, items in by_table.items():
        table = tables[name]
        simple = [d for d in items if d["check_type"] in ("NOT_NULL", "RANGE")]
        aggs = [F.count(F.lit(1)).alias("_total")] + [
            _failed_count(table, d).alias(f"c{d['check_id']}") for d in simple
        ]
        row = table.agg(*aggs).first()
        total = row["_total"]
        for d in simple:
            results.append((d["check_id"], total, row[f"c{d['check_id']}"]))
        for d in items:
            if d["check_type"] == "UNIQUE":
                key = [d["column_name"]]
                rows = table.filter(F.col(d["column_name"]).isNotNull())
            elif d["check_type"] == "DUPLICATE":
                key = DUPLICATE_KEY
                rows = table
            else:
                continue
            extra = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).agg(F.sum(F.col("_n") - 1).alias("x")).first()
            results.append((d["check_id"], total, int(extra["x"] or 0)))
    counted = spark.createDataFrame(results, "check_id bigint, total_records bigint, failed_records bigint")
    rate = pass_rate(F.col("total_records"), F.col("failed_records"))
    status = (
        F.when(F.col("pass_rate") < F.col("error_threshold"), F.lit("ERROR"))
        .when(F.col("pass_rate") < F.col("warning_threshold"), F.lit("WARNING"))
        .otherwise(F.lit("PASS"))
    )
    out = checks.join(counted, "check_id").withColumn("pass_rate", rate).withColumn("status", status)
    return out.select(
        "check_id",
        "table_name",
        "column_name",
        "check_type",
        "check_name",
        "total_records",
        "failed_records",
        "pass_rate",
        F.col("warning_threshold").cast("decimal(5,2)"),
        F.col("error_threshold").cast("decimal(5,2)"),
        "status",
    )


def catalog_stats(entries: DataFrame, objects: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """The seeded catalog rows with each object's current row and column counts.

    ``objects`` maps an object name (as in the catalog, any case) to a DataFrame with as many rows as the object, and
    the number of its columns.  All are counted in one query, which reads only the columns that decide the number of rows.
    """
    sizes = [
        rows.agg(F.lit(name.upper()).alias("_object"), F.count(F.lit(1)).alias("row_count"), F.lit(width).cast("bigint").alias("column_count"))
        for name, (rows, width) in objects.items()
    ]
    counts = reduce(DataFrame.union, sizes)
    return entries.join(counts, F.upper(F.col("object_name")) == F.col("_object"), "left").select(
        "database_name",
        "schema_name",
        "object_name",
        "object_type",
        "description",
        "business_purpose",
        "data_owner",
        "row_count",
        "column_count",
    )


def reject_summary(errors: DataFrame) -> DataFrame:
    """Rejected lines per file and rule, most frequent first: where to fix the exports at the source."""
    return (
        errors.groupBy("file_name", "error_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rejected_lines"), F.min("line_no").alias("first_line_no"))
        .orderBy(F.desc("rejected_lines"), "file_name", "error_type")
    )
