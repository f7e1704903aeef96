"""Typed records parsed from delimited lines.

Two record shapes are read from line tables:

* **cost records** -- ``account<TAB>cost[<TAB>...]``: the account is the first
  field, Java-trimmed; the cost is the second field, Java-trimmed and read with
  Java's number grammar; later fields are ignored.
* **audience lines** -- ``article_id<TAB>user<TAB>user...``: a ragged list of
  members after an id. Nothing is trimmed; repeats and empty fields are kept.

All parsing is column expressions, fused into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions import (
    TAB,
    field_count,
    fields,
    first_field,
    java_double,
    java_trim,
    redelimit,
)

MISSING_COST = "missing cost"
BAD_COST = "bad cost"


def _split_costs(lines: DataFrame, line: str, keep: tuple[str, ...]) -> DataFrame:
    """``(*keep, line, _n, account, _cost_text)``: each line split once, its first two fields Java-trimmed.

    The split sits in its own projection so it runs once per line; Catalyst
    does not merge projections when that would repeat a non-trivial expression.
    """
    split = lines.select(*keep, line, fields(line, TAB).alias("_f"))
    return split.select(
        *keep,
        line,
        F.size("_f").alias("_n"),
        java_trim(F.get(F.col("_f"), 0)).alias("account"),
        java_trim(F.get(F.col("_f"), 1)).alias("_cost_text"),
    )


def parse_cost_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("source_file", "byte_offset")) -> DataFrame:
    """Every line with ``account``, ``cost`` and ``reason`` (null when the line is a valid record)."""
    kept = tuple(c for c in keep if c in lines.columns)
    split = _split_costs(lines, line, kept)
    typed = split.select(*kept, line, "_n", "account", java_double("_cost_text").alias("cost"))
    reason = (
        F.when(F.col(line).isNull() | (F.col("_n") < 2), F.lit(MISSING_COST))
        .when(F.col("cost").isNull(), F.lit(BAD_COST))
    )
    return typed.select(*kept, line, "account", "cost", reason.alias("reason"))


def valid_costs(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """The valid cost records of a line table as ``(*keep, account, cost)``; bad lines are skipped."""
    parsed = parse_cost_lines(lines, line, keep)
    return parsed.where(F.col("reason").isNull()).select(*keep, "account", "cost")


def bad_cost_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """The lines that are not valid cost records, with ``reason`` 'missing cost' or 'bad cost'."""
    parsed = parse_cost_lines(lines, line)
    return parsed.where(F.col("reason").isNotNull()).select("source_file", "byte_offset", line, "reason")


def strict_costs(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("source_file", "byte_offset")) -> DataFrame:
    """Cost records that fail the query on the first bad line.

    The check sits in a filter, not a projection, so it runs even when the
    caller prunes every column away (a bare ``count()`` still fails).
    """
    parsed = parse_cost_lines(lines, line, keep)
    guard = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit("Invalid cost record ("), F.col("reason"), F.lit("): "), F.coalesce(F.col(line), F.lit("<null>")))),
    ).isNull()
    return parsed.where(guard).select(*[c for c in keep if c in lines.columns], "account", "cost")


def scan_key_amounts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Tab-separated ``key<TAB>amount`` lines as a typed ``(account, cost)`` table; a bad row fails the query."""
    return strict_costs(lines, line, keep=())


def audience_columns(line: str = "line") -> dict[str, Column]:
    """Expressions over an audience line that need no split: ``article_id``, ``user_count``, ``payload``."""
    n_fields = field_count(line, TAB)
    return {
        "article_id": first_field(line, TAB),
        "user_count": F.greatest(n_fields - F.lit(1), F.lit(0)).cast("long"),
        "payload": redelimit(line, TAB, ","),
    }


def with_members(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = (), with_line: bool = False) -> DataFrame:
    """``(*keep, article_id, members[, line])``: members are the fields after the first, split once per line."""
    kept = [c for c in keep if c in lines.columns]
    extra = [line] if with_line else []
    split = lines.select(*kept, first_field(line, TAB).alias("article_id"), fields(line, TAB).alias("_f"), *extra)
    return split.select(*kept, "article_id", F.slice("_f", 2, F.size("_f")).alias("members"), *extra)


def scan_id_lists(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("source_file", "byte_offset")) -> DataFrame:
    """Ragged ``id<TAB>member...`` lines as ``(*keep, article_id, members, line)``."""
    return with_members(lines, line, keep, with_line=True)


def list_size(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("source_file", "byte_offset")) -> DataFrame:
    """Per audience line: ``article_id``, ``user_count`` (fields minus one) and the comma ``payload``."""
    cols = audience_columns(line)
    base = [F.col(c) for c in keep if c in lines.columns]
    return lines.select(
        *base,
        cols["article_id"].alias("article_id"),
        cols["user_count"].alias("user_count"),
        cols["payload"].alias("payload"),
    )


def article_user_pairs(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("source_file", "byte_offset")) -> DataFrame:
    """One row per user field of each audience line: ``(*keep, article_id, member_pos, user_id)``.

    Empty fields and repeats are kept; ``member_pos`` is 1-based.
    """
    kept = [c for c in keep if c in lines.columns]
    staged = with_members(lines, line, tuple(kept))
    exploded = staged.select(*kept, "article_id", F.posexplode("members").alias("_pos", "user_id"))
    return exploded.select(*kept, "article_id", (F.col("_pos") + 1).cast("long").alias("member_pos"), "user_id")


def article_users(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, article_id, user_id)`` for every non-empty user field; lines without fields are left out."""
    kept = [c for c in keep if c in lines.columns]
    staged = with_members(lines, line, tuple(kept)).where(F.col("article_id").isNotNull())
    exploded = staged.select(*kept, "article_id", F.explode("members").alias("user_id"))
    return exploded.where(F.col("user_id") != F.lit(""))
