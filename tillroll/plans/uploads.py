"""Bulk uploads into the staging table that batch loads fill."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.validation import accepted, classify, to_staging
from tillroll.plans import loader
from tillroll.plans.lake import Lake
from tillroll.sources.landed import first_deliveries

UPLOAD_SOURCE = "EXCEL_UPLOAD"


def upload_lines(lake: Lake, lines: DataFrame, loaded_at: datetime, if_exists: str = "append") -> None:
    """Add the valid ones of some landed lines to staging in one write, or let them ``replace`` what staging holds.

    Uploaded lines carry no batch label, so the fact and the dimensions, which are built from batches, stay as they
    are, and later batch loads still know which lines they have judged.  Every call of ``append`` adds its lines.
    """
    if if_exists not in ("append", "replace"):
        raise ValueError("if_exists must be 'append' or 'replace'")
    with loader.logged_run(lake, "UPLOAD", loaded_at, replaces=lake.staging_path if if_exists == "replace" else None) as run:
        label = {"batch_number": F.lit(None).cast("bigint"), "execution_id": F.lit(run["load_id"]).cast("bigint")}
        good = accepted(classify(first_deliveries(lines))).withColumns(label)
        rows = to_staging(good, 1, loaded_at, ("landed_at", *label)).withColumn("data_source", F.lit(UPLOAD_SOURCE))
        loader.write_load(rows, lake.staging_path, run["load_id"], cluster_by=("invoice_date", "country"))


def staged_by_source(lake: Lake, batch_files: DataFrame, upload_files: DataFrame) -> DataFrame:
    """Per file (file_name) of each kind: its source, BATCH or UPLOAD, and how many lines are staged and how far; 0 if none."""
    staging = loader.lake_staging(lake)
    kinds = [
        ("BATCH", batch_files, loader.batch_sourced(staging)),
        ("UPLOAD", upload_files, staging.filter(F.col("data_source") == UPLOAD_SOURCE)),
    ]
    found = [
        files.select("file_name", F.lit(source).alias("source")).distinct().join(loader.high_water_marks(rows), "file_name", "left")
        for source, files, rows in kinds
    ]
    return found[0].union(found[1]).na.fill(0, ["staged_rows", "last_row"]).withColumn(
        "staged_amount", F.coalesce("staged_amount", F.lit(0).cast("decimal(18,2)"))
    )
