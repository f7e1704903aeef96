"""Tokenizing lines into words and counting them.

Tokens are cut at the space character U+0020 only. Case, punctuation, tabs and
no-break spaces stay inside tokens and nothing is normalized, so composed and
decomposed accents are different words. The empty string is a word: ``"a  b"``
has the tokens ``a``, ``""`` and ``b``.

Counting is a ``groupBy`` with Spark's partial aggregation, so each map task
combines its own tokens before the shuffle and a word that is 5% of all tokens
sends one row per task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions import SPACE, fields


def tokenize_words(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``(*keep, word)``. A null line gives no rows."""
    return lines.select(*keep, F.explode(fields(line, SPACE)).alias("word"))


def tokenize_with_position(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("source_file", "byte_offset")) -> DataFrame:
    """One row per token: ``(*keep, token_pos, word)``, ``token_pos`` being 1-based within the line."""
    exploded = lines.select(*keep, F.posexplode(fields(line, SPACE)).alias("_pos", "word"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("long").alias("token_pos"), "word")


def word_positions(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("source_file", "byte_offset")) -> DataFrame:
    """One row per different token of each line: ``(word, *keep, positions)``, its 1-based positions ascending.

    A line's tokens are sorted and cut into runs of the same word within its row, so nothing is shuffled
    or sorted across lines, and a very long line costs little more than its share.
    """
    tokens = F.transform(fields(line, SPACE), lambda word, i: F.struct(word.alias("word"), (i + 1).cast("long").alias("pos")))
    placed = lines.select(*keep, F.sort_array(tokens).alias("_t")).where(F.size("_t") > 0)
    begins = F.filter(F.sequence(F.lit(0), F.size("_t") - 1), lambda i: ~F.get("_t", i - 1)["word"].eqNullSafe(F.get("_t", i)["word"]))
    cut = placed.select(*keep, "_t", begins.alias("_begins"))

    def run(begin: Column, i: Column) -> Column:
        end = F.coalesce(F.get("_begins", i + 1), F.size("_t"))
        return F.struct(F.get("_t", begin)["word"].alias("word"), F.slice("_t", begin + 1, end - begin)["pos"].alias("positions"))

    return cut.select(*keep, F.explode(F.transform("_begins", run)).alias("_run")).select("_run.word", *keep, "_run.positions")


def word_count(lines: DataFrame, line: str = "line", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each token, optionally per ``by`` group: ``(*by, word, n)``."""
    tokens = tokenize_words(lines, line, keep=by)
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def word_file_frequency(lines: DataFrame, line: str = "line", file_col: str = "source_file") -> DataFrame:
    """For each word, the number of distinct files with at least one line holding it: ``(word, files)``.

    Pairs are first made distinct per (file, word) -- a partially aggregated
    shuffle on both columns, so one common word is spread over many tasks --
    and only then counted per word, again with partial aggregation.
    """
    pairs = tokenize_words(lines, line, keep=(file_col,)).select(file_col, "word").distinct()
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
