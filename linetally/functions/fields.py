"""Column expressions for splitting delimited lines.

Lines are split the way Hadoop's line tokenizers split them: every separator
cuts, leading and inner empty fields are kept and trailing empty fields are
dropped. An empty line is one empty field and a line made only of separators
has no fields at all. A null line has no fields either (the expressions return
null, which ``explode`` turns into no rows).

Spark's ``split`` keeps trailing empty fields, so the separator is first
stripped from the right end of the line. Single-character separators are passed
to ``split`` in a form that takes Java's non-regex fast path, so no pattern is
compiled per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.columns import ColumnOrName, as_column

TAB = "\t"
SPACE = " "

# Characters that are special in a Java regular expression.
_REGEX_META = ".$|()[]{}^?*+\\"


def split_pattern(sep: str) -> str:
    """Java regex matching ``sep`` literally, in a form Java splits without a regex engine."""
    if len(sep) == 1:
        return "\\" + sep if sep in _REGEX_META else sep
    return "\\Q" + sep + "\\E"


def fields(col: ColumnOrName, sep: str) -> Column:
    """Array of the fields of ``col`` cut at every ``sep``, trailing empty fields dropped."""
    c = as_column(col)
    stripped = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, split_pattern(sep), -1))
    )


def field_count(col: ColumnOrName, sep: str) -> Column:
    """Number of fields of ``col`` as :func:`fields` cuts it, computed without building the array.

    It is the number of separators left after stripping trailing ones, plus one;
    an empty line has one field and a line of only separators none. Null stays null.
    """
    c = as_column(col)
    stripped = F.rtrim(c, F.lit(sep))
    seps = F.length(stripped) - F.length(F.replace(stripped, F.lit(sep), F.lit("")))
    if len(sep) != 1:
        seps = seps / F.lit(len(sep))
    return (
        F.when(c == F.lit(""), F.lit(1))
        .when(stripped == F.lit(""), F.lit(0))
        .otherwise(seps.cast("long") + F.lit(1))
        .cast("long")
    )


def first_field(col: ColumnOrName, sep: str) -> Column:
    """The first field, unchanged; null when the line has no fields (or is null)."""
    c = as_column(col)
    stripped = F.rtrim(c, F.lit(sep))
    return F.when(c == F.lit(""), F.lit("")).when(stripped == F.lit(""), F.lit(None)).otherwise(
        F.substring_index(c, sep, 1)
    )


def redelimit(col: ColumnOrName, old: str = TAB, new: str = ",") -> Column:
    """The line with every ``old`` separator replaced by ``new``; nothing is escaped or trimmed."""
    c = as_column(col)
    if len(old) == 1 and len(new) == 1:
        return F.translate(c, old, new)
    return F.replace(c, F.lit(old), F.lit(new))
