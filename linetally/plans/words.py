"""Word counting over a corpus of text lines.

The central job counts every space-separated token of a corpus and writes
``word<TAB>count`` lines in byte order of the word, replacing any earlier
output. The other plans are its variants: per file, per day, with replays
removed, ranked, top-N with ties, merged incrementally, and estimated.

Each ``(spark, folder)`` function reads the ``text_lines`` table of ``folder``
and returns the result as a DataFrame; jobs that write files write them under a
fresh folder of the session's checkpoint location and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import SPACE, field_count, fields, utc_day
from linetally.operators import (
    approx_distinct,
    distinct_lines,
    frequent_items,
    join_totals,
    line_replays,
    tokenize_with_position,
    tokenize_words,
    top_n_with_ties,
    with_position,
    word_count,
    word_file_frequency,
    word_positions,
)
from linetally.operators.lines import LINE_ID
from linetally.plans.common import TEXT_LINES, TOKENS_SQL, table
from linetally.session import materialize, work_dir
from linetally.sinks import check_output_path, sink_overwrite, tab_line
from linetally.sources import scan_text_lines

# ---------------------------------------------------------------------------
# DataFrame-level jobs


def count_words_sorted(lines: DataFrame) -> DataFrame:
    """``(word, n, pos)``: token counts with ``pos`` the position in UTF-8 byte order of the word."""
    return with_position(word_count(lines), [F.col("word").asc()])


def write_word_counts(lines: DataFrame, output: str) -> DataFrame:
    """Count the tokens of ``lines`` and write ``word<TAB>n`` lines in byte order of the word.

    Returns the counts with their positions. The output folder is replaced; one
    that holds an input file is refused before anything is written.
    """
    check_output_path(lines, output)
    counted = count_words_sorted(lines)
    sink_overwrite(counted.select(tab_line("word", "n").alias("line")), output)
    return counted


def word_count_files(spark: SparkSession, input_path: str, output_path: str) -> None:
    """The file-to-file word count: text files in, ``word<TAB>n`` text files out, in byte order of the word.

    The counts are range-sorted and written straight from the sort; part files
    read in name order are globally ordered.
    """
    lines = scan_text_lines(spark, input_path)
    check_output_path(lines, output_path)
    counts = word_count(lines).orderBy(F.col("word").asc())
    sink_overwrite(counts.select(tab_line("word", "n").alias("line")), output_path)


def ranked_word_frequencies(lines: DataFrame) -> DataFrame:
    """``(word, n, pos)``: every word, most frequent first, ties broken by the word's bytes."""
    return with_position(word_count(lines), [F.col("n").desc(), F.col("word").asc()])


def write_ranked_word_frequencies(lines: DataFrame, output: str) -> DataFrame:
    """Write ``word<TAB>n`` lines from most to least frequent; returns the ranking with positions."""
    check_output_path(lines, output)
    ranked = ranked_word_frequencies(lines)
    sink_overwrite(ranked.select(tab_line("word", "n").alias("line")), output)
    return ranked


def daily_word_counts(lines: DataFrame) -> DataFrame:
    """``(day, word, n)``: token counts per UTC calendar day of ``file_time``."""
    dated = lines.select(utc_day("file_time").alias("day"), "line")
    return word_count(dated, by=("day",))


def word_weights(lines: DataFrame) -> DataFrame:
    """``(source_file, word, n, files, weight)``: how characteristic each word is of each file (tf-idf).

    ``weight`` is the word's count in the file times the logarithm of all files over
    the files that have the word, so a word of every file weighs 0. Files without
    words count among all files.
    """
    counts = materialize(word_count(lines, by=("source_file",)))
    all_files = lines.agg(F.count_distinct("source_file")).first()[0]
    files = counts.groupBy("word").agg(F.count("*").alias("files"))
    return counts.join(files, "word").select("source_file", "word", "n", "files", (F.col("n") * F.log(F.lit(all_files) / F.col("files"))).alias("weight"))


def collocations(lines: DataFrame) -> DataFrame:
    """``(first, second, n, first_n, second_n, lift)`` for each pair of words that stand next to each other in a line.

    ``lift`` is how many times more often than by chance the pair occurs. The
    occurrences of its words come from the pair counts, not from the lines again.
    """
    words = lines.select(fields("line", SPACE).alias("words"))
    pairs = words.where(F.size("words") > 1).select(
        F.explode(F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("first"), F.slice("words", 2, F.size("words") - 1).alias("second"))).alias("pair")
    )
    # Words hold no space, so a pair is counted as its text: one column is shuffled instead of two.
    texts = pairs.select(F.concat_ws(SPACE, "pair.first", "pair.second").alias("text")).groupBy("text").agg(F.count("*").alias("n"))
    counts = materialize(texts.select(F.substring_index("text", SPACE, 1).alias("first"), F.substring_index("text", SPACE, -1).alias("second"), "n"))
    total = counts.agg(F.sum("n")).first()[0]
    firsts = counts.groupBy("first").agg(F.sum("n").alias("first_n"))
    seconds = counts.groupBy("second").agg(F.sum("n").alias("second_n"))
    lift = F.col("n") * F.lit(total).cast("double") / (F.col("first_n").cast("double") * F.col("second_n"))
    known = join_totals(counts, {"first": ("first_n", firsts), "second": ("second_n", seconds)}, total)
    return known.select("first", "second", "n", "first_n", "second_n", lift.alias("lift"))


WORDS_PER_INDEX_FILE = 1_000_000


def save_search_index(lines: DataFrame, output: str) -> None:
    """Save ``(word, source_file, byte_offset, positions)``: where each word stands in each line that has it.

    Files are sorted by word, so a search reads only the parts that can hold its words.
    Lines delivered more than once are indexed once.

    The number of tasks follows the number of words, so each sorts its part in memory however
    large the corpus is. Stretches of a file stay together until words are sorted: their
    rows repeat the file's name, which compresses well.
    """
    check_output_path(lines, output)
    words = lines.agg(F.sum(field_count("line", SPACE))).first()[0] or 0
    parts = words // WORDS_PER_INDEX_FILE + 1
    stretches = lines.select(*LINE_ID, "line", F.shiftright("byte_offset", 20).alias("stretch")).repartition(parts, "source_file", "stretch")
    entries = word_positions(distinct_lines(stretches, "stretch"))
    entries.repartitionByRange(parts, "word", "source_file", "byte_offset").sortWithinPartitions("word", "source_file", "byte_offset").write.mode("overwrite").parquet(output)


def lines_with_all_words(spark: SparkSession, index: str, words: list[str]) -> DataFrame:
    """``(source_file, byte_offset)`` of the lines that hold every given word, from a saved index alone."""
    wanted = sorted(set(words))
    found = spark.read.parquet(index).where(F.col("word").isin(wanted))
    return found.groupBy("source_file", "byte_offset").agg(F.count("*").alias("held")).where(F.col("held") == len(wanted)).select("source_file", "byte_offset")


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole corpus, written as sorted text and returned with positions."""
    lines = table(spark, folder, TEXT_LINES)
    return write_word_counts(lines, work_dir(spark, "word-count"))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token with its line's file and offset and its 1-based position in the line."""
    return tokenize_with_position(table(spark, folder, TEXT_LINES))


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``(word)``: one row per token of the corpus, in no order."""
    return tokenize_words(table(spark, folder, TEXT_LINES))


def corpus_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n)``: occurrences of every token of the corpus."""
    return word_count(table(spark, folder, TEXT_LINES))


def sort_words(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct words with their position in ascending byte order: ``(word, pos)``."""
    words = word_count(table(spark, folder, TEXT_LINES)).select("word")
    return with_position(words, [F.col("word").asc()])


def word_count_exactly_once(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts where a re-delivered line (same file and byte offset) counts once; written as text."""
    lines = distinct_lines(table(spark, folder, TEXT_LINES))
    written = write_word_counts(lines, work_dir(spark, "word-count-once"))
    return written.select("word", "n")


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """``(source_file, word, n)``: token counts of each file separately."""
    return word_count(table(spark, folder, TEXT_LINES), by=("source_file",))


def word_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, files)``: the number of distinct files holding each word."""
    return word_file_frequency(table(spark, folder, TEXT_LINES))


def daily_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """``(day, word, n)``: token counts per UTC day of file time; late files count on their own day."""
    return daily_word_counts(table(spark, folder, TEXT_LINES))


def top_words_with_ties(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """``(word, n, rank)``: the ``n`` most frequent words, every word tied with the last kept."""
    counts = materialize(corpus_word_count(spark, folder))
    return top_n_with_ties(counts, "n", n).select("word", "n", "rank")


def daily_top_words_with_ties(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """``(day, word, n, rank)``: per day, the ``n`` most frequent words with ties at the cut-off."""
    counts = materialize(daily_word_counts(table(spark, folder, TEXT_LINES)))
    return top_n_with_ties(counts, "n", n, by=("day",)).select("day", "word", "n", "rank")


def word_frequency_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n, pos)``: all words by falling frequency, written as ``word<TAB>n`` lines in that order."""
    return write_ranked_word_frequencies(table(spark, folder, TEXT_LINES), work_dir(spark, "word-ranking"))


def text_line_replays(spark: SparkSession, folder: str) -> DataFrame:
    """``(source_file, byte_offset, copies)`` for lines delivered more than once."""
    return line_replays(table(spark, folder, TEXT_LINES))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row: an estimate of the vocabulary size (distinct tokens, the empty token included)."""
    return approx_distinct(tokenize_words(table(spark, folder, TEXT_LINES)), "word", "distinct_words")


def word_weights_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """``(source_file, word, n, files, weight)``: frequent in the file and rare among files weighs most."""
    return word_weights(table(spark, folder, TEXT_LINES))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """``(first, second, n, first_n, second_n, lift)`` for all neighbouring words of the corpus."""
    return collocations(table(spark, folder, TEXT_LINES))


def text_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, source_file, byte_offset, positions)``, saved as an index and read back."""
    output = work_dir(spark, "search-index")
    save_search_index(table(spark, folder, TEXT_LINES), output)
    return spark.read.parquet(output)


# Share of all tokens from which a word is reported as a heavy hitter.
HEAVY_HITTER_SHARE = 0.005


def heavy_hitter_words(lines: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """``(word, n_est)``: words that are at least ``share`` of all tokens, with estimated counts."""
    return frequent_items(tokenize_words(lines), "word", share)


def approx_heavy_hitter_words(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n_est)``: words that are at least half a percent of all tokens."""
    return heavy_hitter_words(table(spark, folder, TEXT_LINES))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results

TOKENS_ONLY_SQL = f"SELECT word FROM ({TOKENS_SQL})"

WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY word"

WORD_COUNT_JOB_SQL = f"SELECT word, n, row_number() OVER (ORDER BY word) AS pos FROM ({WORD_COUNT_SQL})"

TOKENIZE_LINES_SQL = (
    "SELECT source_file, byte_offset, CAST(generate_subscripts(f, 1) AS BIGINT) AS token_pos, unnest(f) AS word FROM "
    "(SELECT source_file, byte_offset, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM text_lines)"
)

WORD_COUNT_EXACTLY_ONCE_SQL = WORD_COUNT_SQL.replace(
    "FROM text_lines", "FROM (SELECT DISTINCT ON (source_file, byte_offset) * FROM text_lines)"
)

WORD_COUNT_PER_FILE_SQL = f"SELECT source_file, word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY ALL"

WORD_FILE_FREQUENCY_SQL = f"SELECT word, count(DISTINCT source_file) AS files FROM ({TOKENS_SQL}) GROUP BY word"

DAILY_WORD_COUNT_SQL = (
    f"SELECT CAST(timezone('UTC', file_time) AS DATE) AS day, word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY ALL"
)

TOP_WORDS_WITH_TIES_SQL = (
    f"SELECT word, n, rank() OVER (ORDER BY n DESC) AS rank FROM ({WORD_COUNT_SQL}) QUALIFY rank <= 100"
)

DAILY_TOP_WORDS_WITH_TIES_SQL = (
    f"SELECT day, word, n, rank() OVER (PARTITION BY day ORDER BY n DESC) AS rank FROM ({DAILY_WORD_COUNT_SQL}) "
    "QUALIFY rank <= 10"
)

WORD_FREQUENCY_RANKING_SQL = f"SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS pos FROM ({WORD_COUNT_SQL})"

TEXT_LINE_REPLAYS_SQL = (
    "SELECT source_file, byte_offset, count(*) AS copies FROM text_lines GROUP BY ALL HAVING count(*) >= 2"
)

SORT_WORDS_SQL = f"SELECT word, row_number() OVER (ORDER BY word) AS pos FROM ({WORD_COUNT_SQL})"

DISTINCT_LINES_SQL = (
    "SELECT DISTINCT ON (source_file, byte_offset) source_file, byte_offset, line, file_time FROM text_lines"
)

WORD_WEIGHTS_PER_FILE_SQL = (
    f"SELECT source_file, word, n, files, n * ln((SELECT count(DISTINCT source_file) FROM text_lines) / files) AS weight "
    f"FROM ({WORD_COUNT_PER_FILE_SQL}) JOIN ({WORD_FILE_FREQUENCY_SQL}) USING (word)"
)

WORD_COLLOCATIONS_SQL = (
    "WITH t AS (SELECT source_file, byte_offset, i, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM (SELECT *, row_number() OVER () AS i FROM text_lines)), "
    "p AS (SELECT unnest(f[:-2]) AS first, unnest(f[2:]) AS second FROM t WHERE len(f) > 1), "
    "c AS (SELECT first, second, count(*) AS n FROM p GROUP BY ALL) "
    "SELECT first, second, n, first_n, second_n, n * (SELECT count(*) FROM p)::DOUBLE / (first_n::DOUBLE * second_n) AS lift FROM c "
    "JOIN (SELECT first, count(*) AS first_n FROM p GROUP BY 1) USING (first) "
    "JOIN (SELECT second, count(*) AS second_n FROM p GROUP BY 1) USING (second)"
)

TEXT_SEARCH_INDEX_SQL = (
    f"SELECT word, source_file, byte_offset, list(token_pos ORDER BY token_pos) AS positions FROM ({TOKENIZE_LINES_SQL}) GROUP BY ALL"
).replace("FROM text_lines", "FROM (SELECT DISTINCT ON (source_file, byte_offset) * FROM text_lines)")
