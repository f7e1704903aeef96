"""Exact duplicates: groups of rows whose texts are the same, byte for byte.

Rows are grouped by a 128-bit hash of the text together with the text itself,
so two different texts never share a group even if their hashes collide. Copies
are merged inside each task before anything is shuffled, so a text that a third
of all rows share reaches the next stage as one row per task.

In every function a null text counts as empty, an empty table gives no rows, and
columns other than the id and the text are of no influence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def mark_duplicates(rows: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per row of ``rows``: ``(<id_column>, keep_id, group_size, kept, text_sha256)``.

    ``keep_id`` is the smallest or largest id (``keep``) among the rows with the
    same text and ``group_size`` their number; ``kept`` marks the row that has
    this id. Ids are meant to be unique: rows that repeat one with the same text
    are all marked alike. Null ids are chosen only where a group has no other.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    texts = rows.select(F.col(id_column).alias("id"), _text(text_column).alias("text"))
    hashed = texts.withColumn("text_hash", _hash(F.col("text")))
    groups = (
        hashed.groupBy("text_hash", "text")
        .agg(pick("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("text_hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    # Groups are joined back by both hashes, so the texts themselves are shuffled only once.
    members = hashed.select("id", "text_hash", F.sha2("text", 256).alias("text_sha256"))
    return members.join(groups, ["text_hash", "text_sha256"]).select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(rows: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """One row of ``rows`` per distinct text, the one with the smallest or largest id, with its columns unchanged."""
    pick, given_first = {"smallest": (F.min_by, F.lit(False)), "largest": (F.max_by, F.lit(True))}[keep]
    others = [c for c in rows.columns if c != text_column]
    fields = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]
    absent = F.col(text_column).isNull()
    # After the id, ties are settled by content, so a rerun keeps the same row.
    order = F.struct(F.col(id_column).isNull() != given_first, F.col(id_column), F.xxhash64(absent, *fields))
    text = _text(text_column)
    chosen = rows.groupBy(_hash(text).alias("text_hash"), text.alias("text")).agg(pick(F.struct(absent.alias("absent"), *fields), order).alias("row"))
    restored = {c: F.col(f"row.c{i}") for i, c in enumerate(others)} | {text_column: F.when(~F.col("row.absent"), F.col("text"))}
    return chosen.select(*[restored[c].alias(c) for c in rows.columns])


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def _hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest ``doc_id``.

    One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    return mark_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), keep="largest")
