"""Landed invoice lines: the raw exports as they arrived, and their first delivery.

A landed table holds one row per line per delivery: ``file_name``, ``line_no``
(1-based data line), ``landed_at`` and the eight source fields as text.  Files
may be delivered again later and a few rows are stored twice, so every load
starts from :func:`first_deliveries`, which keeps each ``(file_name, line_no)``
once, from its earliest delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import SOURCE_FIELDS
from tillroll.storage import saved

#: Neighbouring lines of a file that one task handles.
LINES_TOGETHER = 4096


def table_path(folder: str, name: str) -> str:
    """Location of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a landed folder."""
    return spark.read.parquet(table_path(folder, name))


def read_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed invoice lines of ``folder``."""
    return read_table(spark, folder, "invoice_lines")


def first_deliveries(lines: DataFrame, keep_landed_at: bool = True) -> DataFrame:
    """Each ``(file_name, line_no)`` once, with the fields of its earliest delivery.

    One keyed aggregation: rows are shuffled by file and stretch of LINES_TOGETHER
    lines, and the earliest delivery is the minimum of a struct led by
    ``landed_at``.  Neighbouring lines share invoice, customer and time, so they
    compress well together, and later steps find them side by side.  Copies stored
    twice carry the same ``landed_at`` and the same fields, so any one of them is the line.
    """
    earliest = F.min(F.struct("landed_at", *SOURCE_FIELDS)).alias("_first")
    # Copies are rare, so combining before the shuffle saves nothing; shuffling on the key
    # first lets the aggregation run in every shuffle partition however few splits the scan has.
    stretch = F.floor(F.col("line_no") / LINES_TOGETHER)
    keyed = lines.withColumn("_stretch", stretch).repartition("file_name", "_stretch")
    # Sorted by numbers first: the names of files often begin alike and take long to compare.
    keyed = keyed.withColumn("_place", F.xxhash64("file_name", "_stretch"))
    out = keyed.groupBy("_place", "line_no", "_stretch", "file_name").agg(earliest)
    cols = ["file_name", "line_no"] + (["_first.landed_at"] if keep_landed_at else [])
    return out.select(*cols, *[f"_first.{c}" for c in SOURCE_FIELDS])


def _bit(number: Column) -> Column:
    """A number with one bit set: the one that stands for ``number`` among 64 neighbours."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(number, F.lit(64)).cast("int"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """(file_name, stretch, repeats): where lines were stored more than once, in at most one row per 4,096 lines of a file.

    Each bit of ``repeats`` stands for 64 lines.  Among them a line is repeated if there are more rows than distinct lines.
    """
    sixties = lines.groupBy("file_name", F.shiftright("line_no", 6).alias("sixty")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_count(F.bit_or(_bit(F.col("line_no")))).alias("distinct_lines")
    )
    repeats = F.bit_or(_bit(F.col("sixty"))).alias("repeats")
    return sixties.filter("rows > distinct_lines").groupBy("file_name", F.shiftright("sixty", 6).alias("stretch")).agg(repeats)


def first_deliveries_in_place(lines: DataFrame) -> DataFrame:
    """The rows of :func:`first_deliveries`; lines with no repeated one near them stay in the task that reads their file.

    So a large load shuffles few lines.  Lines in fewer files than there are cores are all shuffled, to give each core some.
    """
    if len(lines.inputFiles()) < lines.sparkSession.sparkContext.defaultParallelism:
        return first_deliveries(lines)
    marks = saved(repeated_lines(lines), "repeated-lines").withColumnRenamed("file_name", "_file")
    here = (F.col("file_name") == F.col("_file")) & (F.shiftright("line_no", 12) == F.col("stretch"))
    marked = lines.join(F.broadcast(marks), here, "left")
    bit = F.getbit("repeats", F.pmod(F.shiftright("line_no", 6), F.lit(64)).cast("int")) == 1
    # Lines without a file or number have no mark.
    repeated = F.coalesce(bit, F.col("file_name").isNull() | F.col("line_no").isNull())
    once = marked.filter(~repeated).select("file_name", "line_no", "landed_at", *SOURCE_FIELDS)
    return once.union(first_deliveries(marked.filter(repeated)))
