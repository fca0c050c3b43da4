"""Corrected lines from the quarantine, judged again under their old place in the file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.validation import accepted, classify, transaction_id
from tillroll.plans import loader
from tillroll.plans.lake import Lake
from tillroll.schemas import REJECT_COLUMNS, SOURCE_FIELDS
from tillroll.storage import saved


def quarantined_text(errors: DataFrame) -> DataFrame:
    """The source fields of rejected lines as they arrived, ready to be corrected: file_name, line_no, error_type and the fields."""
    fields = F.from_json("raw_data_json", ", ".join(f"{field} string" for field in SOURCE_FIELDS))
    return errors.withColumn("_raw", fields).select("file_name", "line_no", "error_type", "_raw.*")


def resubmit(lake: Lake, corrections: DataFrame, loaded_at: datetime) -> DataFrame:
    """Judge corrected lines (file_name, line_no and the source fields as text) again and load those that now pass.

    Lines that are not waiting in the quarantine are ignored, so a second resubmission changes nothing; of a line
    corrected twice, the correction that sorts first counts.  A line that passes goes to staging, fact and dimensions
    as if it had been right from the start, and its error is marked resolved; any other stays in the quarantine with
    the corrected text and the rule it still fails.  Errors are added, not rewritten: the latest judgement counts.

    Returns one row per line judged: its first error, whether it is resolved, the remaining error, and the
    transaction_id and total_amount of a resolved one.
    """
    waiting = loader.judged_errors(lake).filter(~F.col("resolved"))
    old = {name: f"_old_{name}" for name in ("error_type", "error_message", "raw_data_json")}
    waiting = waiting.select("file_name", "line_no", "landed_at", "batch_number", *(F.col(name).alias(alias) for name, alias in old.items()))
    texts = corrections.groupBy("file_name", "line_no").agg(F.min(F.struct(*SOURCE_FIELDS)).alias("_text"))
    # Saved apart: in one plan Spark takes an older listing of the lake's files, which the corrections may come from, for this one.
    texts = saved(texts.select("file_name", "line_no", "_text.*"), "corrections")
    # Saved, because the errors that this reads are written to below.
    judged = saved(classify(texts.join(waiting, ["file_name", "line_no"])), "corrected-lines")
    passed = F.col("error_type").isNull()
    counts = judged.agg(F.count(F.lit(1)), F.count_if(passed)).first()
    if counts[0]:
        with loader.logged_run(lake, "RESUBMISSION", loaded_at) as run:
            run["rows_processed"], run["rows_inserted"] = counts
            lines = judged.withColumn("execution_id", F.lit(run["load_id"]).cast("bigint"))
            resolved = accepted(lines).withColumns({name: F.col(alias) for name, alias in old.items()} | {"resolved": F.lit(True)})
            resolved = resolved.select(*REJECT_COLUMNS, "batch_number", "execution_id")
            loader.store_lines(lake, lines.drop(*old.values()), run["load_id"], loaded_at, resolved)
    return judged.select(
        "file_name",
        "line_no",
        F.col("_old_error_type").alias("error_type"),
        passed.alias("resolved"),
        F.col("error_type").alias("remaining_error"),
        F.when(passed, transaction_id("invoice_no", "stock_code", "line_no", "file_name")).alias("transaction_id"),
        F.when(passed, F.col("_total")).alias("total_amount"),
    )
