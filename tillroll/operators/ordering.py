"""Global orderings without a single-partition window.

``RANK() OVER (ORDER BY x)`` or ``NTILE(5) OVER (ORDER BY x)`` with no
``PARTITION BY`` makes Spark move every row to one task.  The operators here
compute the same numbers in parallel:

1. Range-partition the rows by key, sort each range and save them with their
   range and place in it, so a recomputed task sees exactly the same places.
2. Sum each range (one row per shuffle partition) and turn the sums into offsets
   with a window over those few rows.
3. Add a range's offset to the places of its rows.

Keys must be non-null and are ordered ascending; negate a numeric key to order
it descending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.storage import saved

# monotonically_increasing_id holds the partition above this many bits and the row's place in it below.
PLACE_BITS = 33


def _in_ranges(df: DataFrame, keys: list[Column], n_ranges: int | None) -> DataFrame:
    """The rows saved in key order with ``_range`` and their 1-based ``_place`` in it."""
    count = [] if n_ranges is None else [n_ranges]
    ordered = df.repartitionByRange(*count, *keys).sortWithinPartitions(*keys)
    rows = saved(ordered.withColumn("_row", F.monotonically_increasing_id()), "ordered-rows")
    place = F.col("_row").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1
    return rows.withColumns({"_range": F.shiftright("_row", PLACE_BITS), "_place": place}).drop("_row")


def _with_offset(rows: DataFrame, value: Column) -> DataFrame:
    """Add ``_offset``: the sum of ``value`` over all earlier ranges."""
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("_range").agg(F.sum(value).alias("_sum"))
    offsets = sums.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    # One row per shuffle partition, so broadcasting is bounded by that setting.
    return rows.join(F.broadcast(offsets), "_range")


def global_row_number(df: DataFrame, keys: list[Column], out: str = "position", n_ranges: int | None = None) -> DataFrame:
    """1-based position of each row in ascending key order (keys must be unique)."""
    rows = _with_offset(_in_ranges(df, keys, n_ranges), F.lit(1).cast("bigint"))
    return rows.withColumn(out, (F.col("_place") + F.col("_offset")).cast("bigint")).drop("_range", "_place", "_offset")


def global_rank_desc(df: DataFrame, value: str, out: str, n_ranges: int | None = None) -> DataFrame:
    """``RANK() OVER (ORDER BY value DESC)``: ties share a rank and leave gaps (1, 1, 3).

    Ranks are computed over distinct values with their counts, so a value held
    by a third of all rows is one row here; the ranks are joined back by value.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    rows = _with_offset(_in_ranges(counts, [-F.col(value)], n_ranges), F.col("_n"))
    through = F.sum("_n").over(Window.partitionBy("_range").orderBy("_place"))
    ranked = rows.select(value, (F.col("_offset") + through - F.col("_n") + 1).cast("int").alias(out))
    return df.join(ranked, value)


def ntile_of_position(position: Column, total: int, tiles: int) -> Column:
    """NTILE bucket of a 1-based position among ``total`` rows: the first total mod tiles buckets get one extra row."""
    q, r = divmod(total, tiles)
    big = r * (q + 1)
    if q == 0:
        return position.cast("int")
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        F.floor((position - big - 1) / q) + r + 1
    ).cast("int")


def global_ntile(df: DataFrame, keys: list[Column], tiles: int, out: str, n_ranges: int | None = None) -> DataFrame:
    """``NTILE(tiles)`` over ascending unique ``keys``."""
    numbered = global_row_number(df, keys, "_pos", n_ranges)
    return numbered.withColumn(out, ntile_of_position(F.col("_pos"), numbered.count(), tiles)).drop("_pos")
