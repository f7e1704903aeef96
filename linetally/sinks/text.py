"""Unquoted text sinks.

Lines are written as UTF-8 with LF endings, one row per line, with no header,
quoting or escaping (Spark's CSV writer would quote empty strings and escape
quotes, so it is not used). A null field is written as an empty field.

Every sink replaces its output folder, so a rerun leaves no stale rows. Spark's
overwrite clears the target before the job writes, so an output folder that
holds one of the job's own input files would destroy the input and then fail:
the sinks refuse such a target before anything is touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.columns import ColumnOrName, as_column
from linetally.sources.files import create_empty_file, list_files, qualify


class OutputOverlapsInput(ValueError):
    """The output folder contains a file the job reads."""


def input_roots(df: DataFrame) -> list[str]:
    """The paths that ``df`` was told to read, one per folder or file given, however many files they hold."""
    leaves, roots = df._jdf.queryExecution().analyzed().collectLeaves(), []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths = leaf.relation().location().rootPaths()
            roots += [paths.apply(j).toString() for j in range(paths.size())]
    return roots


def check_output_path(df: DataFrame, path: str) -> str:
    """The qualified output path; raises when it contains any input file of ``df``."""
    spark = df.sparkSession
    target = qualify(spark, path).rstrip("/")
    for source in input_roots(df):
        src = qualify(spark, source).rstrip("/")
        if f"{src}/".startswith(f"{target}/") or f"{target}/".startswith(f"{src}/"):
            raise OutputOverlapsInput(f"Output folder {path} overlaps the input {source}; refusing to overwrite it")
    return target


def as_text(col: ColumnOrName) -> Column:
    """A column as text; null becomes the empty string. Doubles print as Java does (5.0, 1.0E7, NaN)."""
    return F.coalesce(as_column(col).cast("string"), F.lit(""))


def tab_line(*cols: ColumnOrName) -> Column:
    """The columns as text joined by TAB."""
    return F.concat_ws("\t", *[as_text(c) for c in cols])


def sink_overwrite(lines: DataFrame, path: str, line: str = "line") -> None:
    """Write one text line per row into ``path``, replacing what the folder held."""
    check_output_path(lines, path)
    lines.select(as_text(line).alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)


def sink_kv_text(df: DataFrame, key: ColumnOrName, value: ColumnOrName, path: str) -> None:
    """Write ``key<TAB>value`` lines, replacing the folder; the row order of ``df`` is kept."""
    sink_overwrite(df.select(tab_line(key, value).alias("line")), path)


def sink_key_clustered(
    df: DataFrame,
    key: str,
    order: Sequence[ColumnOrName],
    num_files: int,
    path: str,
    value: ColumnOrName | None = None,
) -> None:
    """Write ``key<TAB>value`` lines into ``num_files`` files so that each key lies wholly in one file.

    Rows are hash-partitioned on the key into exactly ``num_files`` tasks (an
    explicit count that AQE keeps), and each task sorts its rows by the key and
    then ``order``, so every file is sorted. Spark writes nothing for a task
    without rows, so files without a key are added empty.
    """
    check_output_path(df, path)
    val = value if value is not None else order[0]
    clustered = df.repartition(num_files, key).sortWithinPartitions(key, *order)
    clustered.select(tab_line(key, val).alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)
    written = {int(name.split("-")[1]) for name in list_files(df.sparkSession, path) if name.startswith("part-")}
    for number in sorted(set(range(num_files)) - written):
        create_empty_file(df.sparkSession, f"{path}/part-{number:05d}-empty.txt")


def read_text_lines(spark, path: str) -> DataFrame:
    """The lines of a written text folder with the file each came from: ``(file, line)``."""
    raw = spark.read.text(path, lineSep="\n")
    return raw.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
