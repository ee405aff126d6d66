"""Optional filters and sort directions that listings and reports share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matching(rows: DataFrame, **wanted) -> DataFrame:
    """Rows whose columns equal the given values; None leaves a column free."""
    for column, value in wanted.items():
        if value is not None:
            rows = rows.filter(F.col(column) == F.lit(value))
    return rows


def directed(key: Column, descending: bool) -> Column:
    """A sort key with NULLs as the least values."""
    return key.desc_nulls_last() if descending else key.asc_nulls_first()
