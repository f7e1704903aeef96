"""Delivery bookkeeping for line tables.

A line is identified by ``(source_file, byte_offset)``; rows sharing that pair
are re-deliveries of one line and are identical. Both operators shuffle on the
pair, so a single large file (an append-only log) is spread over many tasks by
its offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.running import with_running

LINE_ID = ("source_file", "byte_offset")


def distinct_lines(lines: DataFrame, *derived: str) -> DataFrame:
    """One row per ``(source_file, byte_offset)``: re-delivered copies are dropped.

    ``derived`` names columns made from these two. Lines already partitioned by them are not shuffled again.
    """
    return lines.dropDuplicates([*LINE_ID, *derived])


def line_replays(lines: DataFrame) -> DataFrame:
    """``(source_file, byte_offset, copies)`` for every line held by two or more rows."""
    counts = lines.groupBy(*LINE_ID).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


def file_coverage(lines: DataFrame, by: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """``(*by, lines, end_byte, missing_bytes, holes)``: how well the lines of each file cover it.

    A line covers its text in UTF-8 and one byte for its end; a null line covers only
    the end. A hole is an unbroken stretch of bytes before ``end_byte`` that no line
    covers. Copies count once and overlaps are covered once. The end reached so far
    is carried over tasks, so a huge file is spread over many.
    """
    covered = lines.select(*by, "byte_offset", (F.col("byte_offset") + F.coalesce(F.octet_length("line"), F.lit(0)) + 1).alias("end")).dropDuplicates([*by, "byte_offset"])
    reached = with_running(covered, by, ["byte_offset"], before={"reached": (F.max, "end")})
    gap = F.greatest(F.col("byte_offset") - F.coalesce("reached", F.lit(0)), F.lit(0))
    return reached.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("end").alias("end_byte"),
        F.sum(gap).alias("missing_bytes"),
        F.count_if(gap > 0).alias("holes"),
    )
