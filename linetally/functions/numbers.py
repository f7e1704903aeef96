"""Reading numbers the way a Java program reads them.

Cost fields are trimmed like ``String.trim`` (every character from U+0000 to
U+0020 is stripped from both ends) and read like ``Double.parseDouble``: a
decimal number with optional sign, point, exponent and a ``d``/``D``/``f``/``F``
suffix, a hexadecimal float such as ``0x1p3``, or ``NaN`` / ``Infinity`` with an
optional sign. Spark's cast to double accepts that grammar and more (``nan``,
``inf``, lower-case specials), so the text is first checked against the Java
grammar and only then cast. Everything stays a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.columns import ColumnOrName, as_column

# The characters Java's String.trim strips: U+0000 through U+0020.
JAVA_WHITESPACE = "".join(chr(code) for code in range(0x21))

# The string grammar of Java's Double.parseDouble, after trimming.
JAVA_DOUBLE_PATTERN = (
    r"^[+-]?(NaN|Infinity|("
    r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
    r")[fFdD]?)$"
)


def java_trim(col: ColumnOrName) -> Column:
    """Strip characters U+0000 to U+0020 from both ends, as Java's ``String.trim`` does."""
    return F.trim(as_column(col), F.lit(JAVA_WHITESPACE))


def is_java_double(text: ColumnOrName) -> Column:
    """True when the (already trimmed) text is a number ``Double.parseDouble`` accepts; null stays null."""
    return as_column(text).rlike(JAVA_DOUBLE_PATTERN)


def java_double(text: ColumnOrName) -> Column:
    """The double value of trimmed text in Java's grammar, or null when the text is not one."""
    t = as_column(text)
    return F.when(is_java_double(t), t.try_cast("double"))
