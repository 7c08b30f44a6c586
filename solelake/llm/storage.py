"""Intermediate tables in the folder that all executors and the driver share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solelake.session import ensure_checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A new, unused path for ``name`` under the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in shared storage: later reads don't run its plan again, also after a lost executor."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, name: str = "row", apart: tuple[str, ...] = ()) -> list[Column]:
    """All columns of ``df`` as one struct, so that an operator's own columns can't clash with them; those ``apart`` follow it."""
    return [F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in apart]).alias(name), *[F.col(c) for c in apart]]


def unpacked(columns: list[str], name: str = "row", apart: tuple[str, ...] = ()) -> list[Column]:
    """The columns of a table that ``packed`` made a struct of."""
    return [F.col(c) if c in apart else F.col(f"{name}.`{c}`").alias(c) for c in columns]
