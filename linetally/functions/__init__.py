"""Column expressions used by the operators."""

from linetally.functions.columns import ColumnOrName, as_column
from linetally.functions.dates import utc_day, utc_hour
from linetally.functions.fields import (
    SPACE,
    TAB,
    field_count,
    fields,
    first_field,
    redelimit,
    split_pattern,
)
from linetally.functions.numbers import (
    JAVA_DOUBLE_PATTERN,
    JAVA_WHITESPACE,
    is_java_double,
    java_double,
    java_trim,
)

__all__ = [
    "ColumnOrName",
    "JAVA_DOUBLE_PATTERN",
    "JAVA_WHITESPACE",
    "SPACE",
    "TAB",
    "as_column",
    "field_count",
    "fields",
    "first_field",
    "is_java_double",
    "java_double",
    "java_trim",
    "redelimit",
    "split_pattern",
    "utc_day",
    "utc_hour",
]
