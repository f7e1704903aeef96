"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def as_column(col: ColumnOrName) -> Column:
    """A Column for either a Column or a column name."""
    return F.col(col) if isinstance(col, str) else col
