"""Fold the append-only run event log into current run state.

The log holds START and END events of batch runs.  Events may arrive twice
(same ``event_id``) or slightly out of order, a run may lack its END (stopped)
and a failed batch is retried under a new execution id.  Everything here is a
keyed aggregation by ``execution_id`` or by ``(file_name, batch_number)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _context() -> Column:
    """The run context parsed strictly: NULL unless the whole text is valid JSON."""
    return F.try_parse_json(F.col("execution_context"))


def context_field(name: str, type_name: str) -> Column:
    return F.try_variant_get(_context(), f"$.{name}", type_name)


def unique_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (a repeated event is an identical copy)."""
    return events.dropDuplicates(["event_id"])


def run_status(events: DataFrame) -> DataFrame:
    """One current row per ``execution_id``: start fields from START, outcome from the latest END."""
    ev = unique_events(events)
    starts = (
        ev.filter(F.col("event_type") == "START")
        .groupBy("execution_id")
        .agg(
            F.min_by(
                F.struct(
                    "execution_type",
                    context_field("file_name", "string").alias("file_name"),
                    context_field("batch_number", "bigint").alias("batch_number"),
                    "executed_by",
                    F.col("event_time").alias("start_time"),
                    F.col("rows_processed").alias("planned_rows"),
                ),
                F.struct("event_time", "event_id"),
            ).alias("s")
        )
    )
    ends = (
        ev.filter(F.col("event_type") == "END")
        .groupBy("execution_id")
        .agg(
            F.max_by(
                F.struct(
                    "status",
                    F.col("event_time").alias("end_time"),
                    "rows_processed",
                    "rows_inserted",
                    "error_message",
                ),
                F.struct("event_time", "event_id"),
            ).alias("e")
        )
    )
    has_end = F.col("e").isNotNull()
    return starts.join(ends, "execution_id", "full_outer").select(
        "execution_id",
        F.col("s.execution_type").alias("execution_type"),
        F.col("s.file_name").alias("file_name"),
        F.col("s.batch_number").alias("batch_number"),
        F.col("s.executed_by").alias("executed_by"),
        F.when(has_end, F.col("e.status")).otherwise(F.lit("RUNNING")).alias("status"),
        F.col("s.start_time").alias("start_time"),
        F.col("e.end_time").alias("end_time"),
        F.when(has_end, F.col("e.rows_processed")).otherwise(F.col("s.planned_rows")).alias("rows_processed"),
        F.col("e.rows_inserted").alias("rows_inserted"),
        F.col("e.error_message").alias("error_message"),
    )


def completed_batches(events: DataFrame) -> DataFrame:
    """``(file_name, batch_number)`` named by a COMPLETED END event, each once."""
    done = unique_events(events).filter((F.col("event_type") == "END") & (F.col("status") == "COMPLETED"))
    return (
        done.select(
            context_field("file_name", "string").alias("file_name"),
            context_field("batch_number", "bigint").alias("batch_number"),
        )
        .filter(F.col("file_name").isNotNull() & F.col("batch_number").isNotNull())
        .distinct()
    )


def logged_batch_sizes(events: DataFrame) -> DataFrame:
    """Batch size per file as logged: end_row - start_row + 1 of runs whose context names the file."""
    size = context_field("end_row", "bigint") - context_field("start_row", "bigint") + 1
    return (
        events.select(context_field("file_name", "string").alias("file_name"), size.alias("batch_size"))
        .filter(F.col("file_name").isNotNull() & F.col("batch_size").isNotNull())
        .groupBy("file_name")
        .agg(F.max("batch_size").alias("batch_size"))
    )


def _latest_first(runs: DataFrame) -> DataFrame:
    return runs.orderBy(F.desc_nulls_last("start_time"), F.desc("execution_id"))


def batch_history(runs: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` runs that started last (runs without a START come last)."""
    if not isinstance(limit, int) or not 1 <= limit <= 100:
        raise ValueError(f"limit must be an integer from 1 to 100, got {limit!r}")
    cols = ["execution_id", "execution_type", "status", "start_time", "end_time", "rows_processed", "rows_inserted", "error_message"]
    return _latest_first(runs).limit(limit).select(*cols)


def latest_batch(runs: DataFrame) -> DataFrame:
    """The run that started last, with its duration in whole seconds (NULL while running)."""
    def whole_seconds(c: str):
        # Formatting and parsing wall-clock text truncates without any time-zone arithmetic.
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss").cast("timestamp_ntz")

    secs = F.timestamp_diff("SECOND", whole_seconds("start_time"), whole_seconds("end_time"))
    duration = F.when(F.col("status") == "RUNNING", F.lit(None)).otherwise(secs).cast("bigint")
    cols = ["execution_id", "execution_type", "status", "start_time", "end_time", "rows_processed", "rows_inserted"]
    return _latest_first(runs).limit(1).select(*cols, duration.alias("duration_seconds"))
