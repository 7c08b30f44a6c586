"""Missing-value tokens of delivered CSV files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a CSV reader treats as a missing value (the usual pandas
# defaults). Matching is exact: case-sensitive and without trimming.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
]


def null_if_missing(col: Column | str) -> Column:
    """The cell, or NULL when it is NULL or exactly one of MISSING_TOKENS."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(MISSING_TOKENS), c)
