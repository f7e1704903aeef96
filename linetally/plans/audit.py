"""Audits of the loaded line tables: whether every file arrived whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import file_coverage
from linetally.plans.common import ARTICLE_USER_LINES, COST_LINES, TEXT_LINES, table

LINE_TABLES = (TEXT_LINES, ARTICLE_USER_LINES, COST_LINES)


def source_file_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """``(table_name, source_file, lines, end_byte, missing_bytes, holes)`` for every file of the three line tables."""
    tables = [table(spark, folder, name).select(F.lit(name).alias("table_name"), "source_file", "byte_offset", "line") for name in LINE_TABLES]
    return file_coverage(reduce(DataFrame.unionByName, tables), by=("table_name", "source_file"))


_LINES = " UNION ALL ".join(
    f"SELECT DISTINCT ON (source_file, byte_offset) '{name}' AS table_name, source_file, byte_offset, "
    f"byte_offset + coalesce(strlen(line), 0) + 1 AS finish FROM {name}"
    for name in LINE_TABLES
)

SOURCE_FILE_COVERAGE_SQL = (
    "SELECT table_name, source_file, count(*) AS lines, max(finish) AS end_byte, "
    "CAST(sum(gap) AS BIGINT) AS missing_bytes, count(*) FILTER (WHERE gap > 0) AS holes FROM "
    "(SELECT *, greatest(byte_offset - coalesce(max(finish) OVER (PARTITION BY table_name, source_file ORDER BY byte_offset "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS gap FROM ({_LINES})) GROUP BY ALL"
)
