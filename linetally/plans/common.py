"""Shared pieces of the plans: table names and DuckDB SQL fragments.

The SQL constants in the plan modules state, in DuckDB's dialect, what each
query returns; the tests run them over the same Parquet tables and compare.
The fragments below are the parsing rules every query shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.sources import read_table

TEXT_LINES = "text_lines"
ARTICLE_USER_LINES = "article_user_lines"
COST_LINES = "cost_lines"
KV_STORE = "kv_store"
KV_UPDATES = "kv_updates"
KV_LOOKUPS = "kv_lookups"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def split_fields_sql(line: str, sep_sql: str) -> str:
    """DuckDB expression for the field list of ``line`` (leading and inner empties kept, trailing dropped)."""
    return (
        f"CASE WHEN {line} = '' THEN [''] "
        f"WHEN rtrim({line}, {sep_sql}) = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({line}, {sep_sql}), {sep_sql}) END"
    )


# Tokens of each text line, cut at spaces only.
TOKENS_SQL = (
    "SELECT source_file, byte_offset, file_time, "
    f"unnest({split_fields_sql('line', chr(39) + ' ' + chr(39))}) AS word FROM text_lines"
)

# Fields of each audience line, cut at tabs.
AUDIENCE_FIELDS_SQL = (
    "SELECT source_file, byte_offset, line, file_time, "
    f"{split_fields_sql('line', 'chr(9)')} AS f FROM article_user_lines"
)

# Java String.trim: strip U+0000..U+0020 at both ends.
_JAVA_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

# Java Double.parseDouble grammar (same pattern as the library's).
_JAVA_DOUBLE_RE = (
    "^[+-]?(NaN|Infinity|(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    "|0[xX]([0-9a-fA-F]+\\.?|[0-9a-fA-F]*\\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)$"
)

# Cost lines parsed into account, cost and a reason for bad lines.
COST_RECORDS_SQL = f"""
SELECT source_file, byte_offset, line, file_time, account, cost_text,
  CASE WHEN len(f) < 2 THEN 'missing cost'
       WHEN NOT regexp_full_match(cost_text, '{_JAVA_DOUBLE_RE}') THEN 'bad cost' END AS reason,
  CASE WHEN len(f) >= 2 AND regexp_full_match(cost_text, '{_JAVA_DOUBLE_RE}') THEN
    (CASE WHEN starts_with(cost_text, '-') THEN -1.0 ELSE 1.0 END) *
    (CASE
      WHEN body IN ('NaN') THEN 'NaN'::DOUBLE
      WHEN body = 'Infinity' THEN 'Infinity'::DOUBLE
      WHEN regexp_matches(body, '^0[xX]') THEN
        (('0x' || coalesce(nullif(regexp_extract(body, '^0[xX]([0-9a-fA-F]*)', 1), ''), '0')
              || regexp_extract(body, '\\.([0-9a-fA-F]*)', 1))::HUGEINT)::DOUBLE
        * pow(2.0, CAST(regexp_extract(body, '[pP]([+-]?[0-9]+)', 1) AS INTEGER)
                   - 4 * length(regexp_extract(body, '\\.([0-9a-fA-F]*)', 1)))
      ELSE CAST(regexp_replace(body, '[fFdD]$', '') AS DOUBLE)
    END) END AS cost
FROM (
  SELECT *, regexp_replace(cost_text, '^[+-]', '') AS body FROM (
    SELECT source_file, byte_offset, line, file_time, f,
      {_JAVA_TRIM.format(x='f[1]')} AS account,
      CASE WHEN len(f) >= 2 THEN {_JAVA_TRIM.format(x='f[2]')} END AS cost_text
    FROM (SELECT *, {split_fields_sql('line', 'chr(9)')} AS f FROM cost_lines)
  )
)
"""
