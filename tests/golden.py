"""A twelve-line landed file, invented for the tests, with the awkward cases of real exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import SOURCE_FIELDS

# Made-up invoice lines: a quoted description, a zero quantity, two identical
# lines, a return, an unparseable price, a guest, a missing description.
LINES = [
    ("1001", "A1", " RED MUG", "10", "2011-01-30 23:50:00", "2.5", "1.0", "France"),
    ("1001", "B2", '7" FRAME, OAK', "100", "2011-01-30 23:50:00", "10.0", "1.0", "France"),
    ("1002", "A1", "RED MUG", "0", "2011-01-31 00:05:00", "2.5", "2.0", "France"),
    ("1003", "A1", "RED MUG", "4", "2011-01-31 00:10:00", "5.0", None, "Spain"),
    ("1004", "A1", "RED MUG", "2", "2011-03-01 09:00:00", "3.0", "1.0", "Spain"),
    ("1004", "A1", "RED MUG", "2", "2011-03-01 09:00:00", "3.0", "1.0", "Spain"),
    ("C1005", "B2", '7" FRAME, OAK', "-5", "2011-03-02 10:00:00", "10.0", "1.0", "France"),
    ("1006", "C3", "BABY'S BIB", "1", "2011-03-02 11:00:00", "abc", "2.0", "France"),
    ("1007", "D4", "POSTAGE", "1", "2011-03-06 12:00:00", "18.0", None, "France"),
    ("C1008", "E5", None, "-3", "2011-03-06 13:00:00", "1.25", "3.0", "Norway"),
    ("1009", "B2", '7" FRAME, OAK', "1000", "2011-03-06 14:00:00", "10.0", "2.0", "France"),
    ("1010", "C3", "BABY'S BIB", "6", "2011-03-07 08:00:00", "0.0", "4.0", "Spain"),
]
LANDED_AT = datetime(2011, 3, 8, 6, 0, 0)
AS_OF = "2011-03-10"


def golden_lines(spark: SparkSession, redelivered: bool = False) -> DataFrame:
    """The landed table: one delivery of ``golden.csv``, optionally delivered again a day later."""
    rows = [("golden.csv", i + 1, LANDED_AT, *line) for i, line in enumerate(LINES)]
    if redelivered:
        later = LANDED_AT.replace(day=9)
        rows += [("golden.csv", i + 1, later, *line) for i, line in enumerate(LINES)]
    schema = "file_name string, line_no bigint, landed_at timestamp_ntz, " + ", ".join(f"{c} string" for c in SOURCE_FIELDS)
    return spark.createDataFrame(rows, schema)
