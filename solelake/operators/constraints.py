"""Table constraints that Parquet does not enforce by itself.

``conform_to_schema`` fits rows to a declared layout by column name: absent
columns become NULL, values are cast to the declared types (an overflow
fails), and text longer than its declared length fails the job instead of
being cut. ``key_violations`` finds NULL or repeated primary keys before a
write. ``add_audit_timestamp`` stamps one run time on every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solelake.schemas import CLEAN_SCHEMA, CLEAN_TEXT_LENGTHS


def enforce_lengths(df: DataFrame, lengths: dict[str, int], table: str = "table") -> DataFrame:
    """Fail the job on any text longer than its declared length (in characters)."""
    checks = {}
    for c, n in lengths.items():
        if c in df.columns:
            col = F.col(c)
            checks[c] = F.when(
                F.length(col) > n,
                F.raise_error(F.concat(F.lit(f"{table}.{c} longer than {n} characters: "), F.substring(col, 1, 80))),
            ).otherwise(col)
    return df.withColumns(checks) if checks else df


def _cast_checked(c: Column, name: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DecimalType, T.IntegerType, T.LongType, T.ShortType)):
        cast = c.try_cast(dtype)
        return F.when(
            c.isNotNull() & cast.isNull(),
            F.raise_error(F.lit(f"{name} does not fit {dtype.simpleString()}")),
        ).otherwise(cast).cast(dtype)
    return c.cast(dtype)


def conform_to_schema(df: DataFrame, schema: T.StructType, lengths: dict[str, int] | None = None,
                      table: str = "table") -> DataFrame:
    """Select ``schema``'s columns by name, NULL where absent, cast and length-checked."""
    if lengths is None and schema == CLEAN_SCHEMA:
        lengths = CLEAN_TEXT_LENGTHS
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            src_type = df.schema[f.name].dataType
            c = F.col(f.name) if src_type == f.dataType else _cast_checked(F.col(f.name), f.name, f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    out = df.select(*cols)
    return enforce_lengths(out, lengths or {}, table)


def add_audit_timestamp(df: DataFrame, column: str, run_ts: dt.datetime | Column) -> DataFrame:
    """Set ``column`` to one run time on every row.

    The time is a literal fixed when the plan is built, so retried tasks and
    any partitioning give the same value.
    """
    ts = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")
    return df.withColumn(column, ts)


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are NULL in any part or occur in more than one row, with their count.

    Comparison is exact. The aggregate is combined map-side, so a hot key
    does not overload one task.
    """
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(any_null | (F.col("occurrences") > 1))
    )


def check_primary_key(df: DataFrame, key: str = "orderId") -> DataFrame:
    """One row per ``key`` value that is NULL or repeated: the value and its ``occurrences``."""
    return key_violations(df, [key]).select(key, "occurrences")



AUDIT_COLUMNS = ("ingestion_timestamp", "ingestionTimestamp")


def drop_columns(df: DataFrame, names: tuple[str, ...] = AUDIT_COLUMNS) -> DataFrame:
    """Drop the named columns that are present (by default the load time, in either spelling)."""
    return df.drop(*[n for n in names if n in df.columns])
