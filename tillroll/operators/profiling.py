"""Profile any flat table: per-column statistics, dataset counts and sample rows.

The profile costs three passes whatever the width of the table:

* one wide aggregation computes, for every column, the non-null count and
  the numeric or time range (a single row, then unpivoted);
* one long-form pass unpivots the values to text, counts each
  (column, value), and derives distinct counts and the top values; the top-k
  filter on ``row_number`` lets Spark cut each partition to k rows per column
  before the shuffle, so a column with millions of values never lands in one
  task;
* one grouping by all columns counts duplicate and NULL rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.formatting import r2, ratio
from tillroll.functions.parsing import parse_price, parse_quantity

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
TEMPORAL = (T.TimestampType, T.TimestampNTZType)
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"

COLUMN_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("non_null_count", T.LongType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("null_percentage", T.DecimalType(5, 2)),
        T.StructField("distinct_count", T.LongType()),
        T.StructField("numeric_min", T.DoubleType()),
        T.StructField("numeric_max", T.DoubleType()),
        T.StructField("numeric_mean", T.DoubleType()),
        T.StructField("numeric_stddev", T.DoubleType()),
        T.StructField("temporal_min", T.StringType()),
        T.StructField("temporal_max", T.StringType()),
        T.StructField(
            "top_values",
            T.ArrayType(T.StructType([T.StructField("value", T.StringType()), T.StructField("count", T.LongType())])),
        ),
    ]
)


def _present(df: DataFrame, name: str) -> Column:
    """The column's value, with NaN treated as NULL for floating-point columns."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), c)
    return c


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    value = _present(df, name)
    if isinstance(dtype, TEMPORAL):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return value.cast("string")


def profile_columns(df: DataFrame, top_k: int = 5) -> DataFrame:
    """One row per column: type, NULL and distinct counts, numeric and time ranges, top string values."""
    spark = df.sparkSession
    names = df.columns
    if not names:
        return spark.createDataFrame([], COLUMN_PROFILE_SCHEMA)

    # Pass 1: one row with every column's counts and ranges.
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(names):
        dtype = df.schema[name].dataType
        value = _present(df, name)
        aggs.append(F.count(value).alias(f"nn{i}"))
        if isinstance(dtype, NUMERIC):
            num = value.cast("double")
            aggs += [
                F.min(num).alias(f"mn{i}"),
                F.max(num).alias(f"mx{i}"),
                F.avg(num).alias(f"av{i}"),
                F.stddev_samp(num).alias(f"sd{i}"),
            ]
        if isinstance(dtype, TEMPORAL):
            aggs += [
                F.date_format(F.min(value), ISO_SECONDS).alias(f"tn{i}"),
                F.date_format(F.max(value), ISO_SECONDS).alias(f"tx{i}"),
            ]
    wide = df.agg(*aggs)

    def field(prefix: str, i: int, cast: str) -> Column:
        name = f"{prefix}{i}"
        return F.col(name).cast(cast) if name in wide.columns else F.lit(None).cast(cast)

    stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(df.schema[name].dataType.simpleString()).alias("data_type"),
            field("nn", i, "bigint").alias("non_null_count"),
            field("mn", i, "double").alias("numeric_min"),
            field("mx", i, "double").alias("numeric_max"),
            field("av", i, "double").alias("numeric_mean"),
            field("sd", i, "double").alias("numeric_stddev"),
            field("tn", i, "string").alias("temporal_min"),
            field("tx", i, "string").alias("temporal_max"),
        )
        for i, name in enumerate(names)
    ]
    per_column = wide.select("_rows", F.explode(F.array(*stats)).alias("s")).select("_rows", "s.*")

    # Pass 2: value counts per column, from which distinct counts and top values follow.
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), _as_text(df, n).alias("value")) for n in names])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    counts = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    strings = [n for n in names if isinstance(df.schema[n].dataType, T.StringType)]
    ranked = counts.filter(F.col("column_name").isin(strings)).withColumn(
        "_r", F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("n"), "value"))
    )
    top = (
        ranked.filter(F.col("_r") <= top_k)
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list(F.struct("_r", "value", "n"))).alias("_top"))
        .select(
            "column_name",
            F.transform("_top", lambda e: F.struct(e["value"].alias("value"), e["n"].alias("count"))).alias("top_values"),
        )
    )
    rows = F.col("_rows")
    out = per_column.join(distinct, "column_name", "left").join(top, "column_name", "left")
    is_string = F.col("column_name").isin(strings)
    return out.select(
        "column_name",
        "data_type",
        "non_null_count",
        (rows - F.col("non_null_count")).cast("bigint").alias("null_count"),
        r2(ratio((rows - F.col("non_null_count")) * 100, rows), "decimal(5,2)").alias("null_percentage"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        "numeric_min",
        "numeric_max",
        "numeric_mean",
        "numeric_stddev",
        "temporal_min",
        "temporal_max",
        F.when(is_string, F.coalesce(F.col("top_values"), F.array().cast(COLUMN_PROFILE_SCHEMA["top_values"].dataType))).alias(
            "top_values"
        ),
    )


def dataset_counts(df: DataFrame, source_name: str, profiled_at: datetime) -> DataFrame:
    """One row: rows, columns, duplicate rows, all-NULL and any-NULL rows, sign anomalies.

    Duplicates need one grouping by every column; the NULL and sign counts are
    taken from the same grouped rows (each group weighted by its size).
    """
    names = df.columns
    cols = [F.col(f"`{n}`") for n in names]
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    all_null = F.lit(True)
    any_null = F.lit(False)
    for name in names:
        v = _present(grouped, name)
        all_null = all_null & v.isNull()
        any_null = any_null | v.isNull()

    def sign_count(name: str, parse, test) -> Column:
        if name not in names:
            return F.lit(None).cast("bigint")
        field_ = F.col(name)
        value = parse(field_.cast("string")) if isinstance(df.schema[name].dataType, T.StringType) else field_
        return F.coalesce(F.sum(F.when(test(value), n)), F.lit(0)).cast("bigint")

    return grouped.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(all_null, n)), F.lit(0)).cast("bigint").alias("rows_with_all_null"),
        F.coalesce(F.sum(F.when(any_null, n)), F.lit(0)).cast("bigint").alias("rows_with_any_null"),
        sign_count("quantity", parse_quantity, lambda v: v < 0).alias("negative_quantity"),
        sign_count("quantity", parse_quantity, lambda v: v == 0).alias("zero_quantity"),
        sign_count("unit_price", parse_price, lambda v: v < 0).alias("negative_price"),
        sign_count("unit_price", parse_price, lambda v: v == 0).alias("zero_price"),
    ).select(
        F.lit(source_name).alias("source_name"),
        F.lit(profiled_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("profiled_at"),
        "row_count",
        F.lit(len(names)).cast("int").alias("column_count"),
        "duplicate_rows",
        "rows_with_all_null",
        "rows_with_any_null",
        "negative_quantity",
        "zero_quantity",
        "negative_price",
        "zero_price",
    )


def sample_rows(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, every value as text (NULL stays NULL)."""
    if not isinstance(n, int) or not 1 <= n <= 100:
        raise ValueError(f"n must be an integer from 1 to 100, got {n!r}")
    out = []
    for name in df.columns:
        dtype = df.schema[name].dataType
        c = F.col(f"`{name}`")
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss") if isinstance(dtype, TEMPORAL) else c.cast("string")
        out.append(text.alias(name))
    return df.orderBy(*order_by).limit(n).select(*out)


def profile_document(columns: DataFrame, counts: DataFrame, sample: DataFrame) -> DataFrame:
    """The whole profile as one JSON document: dataset counts, column profiles and sample rows."""
    one = F.lit(1).alias("_one")
    cols = columns.agg(F.sort_array(F.collect_list(F.struct(*columns.columns))).alias("columns")).select(one, "*")
    smp = sample.agg(F.collect_list(F.struct(*sample.columns)).alias("sample_rows")).select(one, "*")
    ds = counts.select(one, F.struct(*counts.columns).alias("dataset"))
    # Each side is one row of bounded size (one entry per column or sample row).
    return ds.join(cols, "_one").join(smp, "_one").select(
        F.to_json(F.struct("dataset", "columns", "sample_rows")).alias("profile")
    )
