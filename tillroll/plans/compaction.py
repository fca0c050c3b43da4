"""The transaction fact laid out anew by date after many small loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.plans import loader
from tillroll.plans.lake import Lake


def compact_transactions(lake: Lake, at: datetime) -> bool:
    """Rewrite the fact of many loads as one, in files that each hold a range of invoice_date and country of one month.

    Readers see the old files until the run is logged as completed, and the new ones from then on; a run that breaks
    off changes nothing.  Old files stay on disk, for readers that still use them.  A fact that one load wrote is left
    as it is.  Returns whether anything was rewritten.
    """
    loads = [row["load_id"] for row in lake.completed_loads(lake.fact_path).toLocalIterator()]
    if sum(bool(lake.partitions(f"{lake.fact_path}/load_id={load}")) for load in loads) < 2:
        return False
    with loader.logged_run(lake, "COMPACTION", at, replaces=lake.fact_path) as run:
        fact = lake.loaded(lake.fact_path, loader.schemas(lake.spark).fact).drop("load_id")
        loader.write_load(fact, lake.fact_path, run["load_id"], "month", ("invoice_date", "country"), ranges=True)
    return True


def month_files(lake: Lake) -> DataFrame:
    """Per calendar month with transactions: their number and net amount, the files that hold them, and rows of other months in these."""
    loads = lake.completed_loads(lake.fact_path)
    fact = lake.read(lake.fact_path, loader.schemas(lake.spark).fact)
    month = month_start(F.col("invoice_date")).alias("month")
    rows = fact.select("load_id", month, "total_amount", F.col("_metadata.file_path").alias("file")).join(loads, "load_id", "left_semi")
    parts = rows.groupBy("file", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
    files = parts.groupBy("file").agg(F.sum("n").alias("in_file"))
    return parts.join(files, "file").groupBy("month").agg(
        F.sum("n").alias("transactions"),
        F.sum("amount").cast("decimal(18,2)").alias("total_amount"),
        F.count(F.lit(1)).alias("data_files"),
        F.sum(F.col("in_file") - F.col("n")).alias("foreign_rows"),
    )
