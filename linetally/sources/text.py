"""Readers for text files and for line tables.

A *line table* holds raw lines of text files as a line reader returns them:
``source_file``, ``byte_offset``, ``line`` and ``file_time``. Text files read
with :func:`scan_text_lines` become the same shape (``byte_offset`` and
``file_time`` are null, since Spark's text reader does not expose them).

Spark's text reader ends lines at LF, CR or CRLF, drops a byte-order mark,
reads compressed files by extension and skips files whose names begin with
``_`` or ``.``, which is what Hadoop's line reader does too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_TABLE_SCHEMA = "source_file string, byte_offset bigint, line string, file_time timestamp"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line of a text file or folder of files, blank lines included, as a line table."""
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.text(paths)
    return raw.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("bigint").alias("byte_offset"),
        F.col("value").alias("line"),
        F.lit(None).cast("timestamp").alias("file_time"),
    )


def landed_files(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    schema=LINE_TABLE_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` whose names match ``file_glob``, read as a stream.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
