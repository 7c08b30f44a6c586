"""Layer tables on a shared file system (Parquet).

A table is a directory of segments. Each write goes to a hidden directory,
which one rename publishes as a new segment once Spark's job commit has
written ``_SUCCESS`` into it, so a segment is either complete or not there:

- ``replace`` publishes a *base* segment; readers see only the newest base and
  what was appended after it. A failed or partial write leaves the previous
  content whole, and a rerun with the same input gives the same rows.
- ``append`` publishes an *append* segment, so earlier rows are never rewritten.
  A caller-chosen segment name (a stream and its batch) lets a retried write
  find its own output instead of adding it twice.

Segments are named by the time of their publication, so a new base supersedes
everything published before it. One segment can also hold several tables, which
are then replaced together or not at all.

Superseded segments stay on storage for readers still using them; see
``solelake.sources.retention``. The file system is reached through the Hadoop
API of the session, so the same code runs on HDFS, object stores and local disks.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BASE = "base"
APPEND = "append"
_SEP = "__"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_MICROSECOND = dt.timedelta(microseconds=1)


def _new_segment_name(kind: str, name: str | None, published_at: dt.datetime) -> str:
    published = f"{(published_at - _EPOCH) // _MICROSECOND:020d}-{uuid.uuid4().hex[:8]}"
    return _SEP.join([published, *([name] if name else []), kind])


def published_at(segment: str) -> dt.datetime:
    """When a segment, given by its path or name, was published."""
    return _EPOCH + int(segment.rstrip("/").rpartition("/")[2].partition("-")[0]) * _MICROSECOND


def committed_names(spark: SparkSession, table_path: str) -> list[str]:
    """Names of all committed segments, superseded ones too, oldest first."""
    fs, root = _jvm_fs(spark, table_path)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        if not status.isDirectory():
            continue
        name = status.getPath().getName()
        if _SEP not in name or name.startswith((".", "_")):
            continue
        success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if fs.exists(success):
            names.append(name)
    return sorted(names)


def committed_segments(spark: SparkSession, table_path: str) -> list[str]:
    """Committed segment directories that make up the table's current content, oldest first."""
    names = committed_names(spark, table_path)
    last_base = max((i for i, n in enumerate(names) if n.endswith(_SEP + BASE)), default=0)
    return [f"{table_path.rstrip('/')}/{n}" for n in names[last_base:]]


def read_table(spark: SparkSession, table_path: str, schema: T.StructType | None = None,
               member: str | None = None) -> DataFrame:
    """Current content of a layer table: its newest base plus later appends.

    ``schema`` gives the empty result for a table that was never written.
    ``member`` names one table of those that are published together.
    """
    segments = committed_segments(spark, table_path)
    if not segments:
        if schema is None:
            raise FileNotFoundError(f"no committed data in {table_path}")
        return spark.createDataFrame([], schema)
    reader = spark.read.option("mergeSchema", "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*[f"{s}/{member}" if member else s for s in segments])


def _write(df: DataFrame, target: str, partition_by: list[str] | None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


class Staged:
    """A segment written under a hidden name, published into the table by a rename."""

    def __init__(self, spark: SparkSession, table_path: str, kind: str, name: str | None = None):
        self.spark, self.kind, self.name = spark, kind, name
        self.table_path = table_path.rstrip("/")
        self.staged_path = f"{self.table_path}/_staging{_SEP}{uuid.uuid4().hex}"
        self.schema: T.StructType | None = None

    def publish(self, at: dt.datetime | None = None) -> str:
        """Make the segment visible to readers (one directory rename); return its path.

        ``at`` is the time of publication, by default now.
        """
        final_path = f"{self.table_path}/{_new_segment_name(self.kind, self.name, at or dt.datetime.now(dt.timezone.utc))}"
        fs, staged = _jvm_fs(self.spark, self.staged_path)
        _, final = _jvm_fs(self.spark, final_path)
        if not fs.rename(staged, final):
            raise IOError(f"could not publish {self.staged_path} as {final_path}")
        return final_path

    def discard(self) -> None:
        """Remove the staged segment; it was written by this same run and never published."""
        fs, staged = _jvm_fs(self.spark, self.staged_path)
        fs.delete(staged, True)

    def read(self, member: str | None = None) -> DataFrame:
        if member:
            return self.spark.read.parquet(f"{self.staged_path}/{member}")
        return self.spark.read.schema(self.schema).parquet(self.staged_path)


def stage(df: DataFrame, table_path: str, kind: str = BASE, segment: str | None = None,
          partition_by: list[str] | None = None) -> Staged:
    """Write ``df`` as a hidden segment of the table; publish it later with ``Staged.publish``."""
    staged = Staged(df.sparkSession, table_path, kind, segment)
    staged.schema = df.schema
    _write(df, staged.staged_path, partition_by)
    return staged


def stage_together(tables: dict[str, DataFrame], folder: str) -> Staged:
    """Write several tables as one hidden segment of ``folder``, so that one rename replaces them all."""
    spark = next(iter(tables.values())).sparkSession
    staged = Staged(spark, folder, BASE)
    for name, df in tables.items():
        _write(df, f"{staged.staged_path}/{name}", None)
    fs, complete = _jvm_fs(spark, f"{staged.staged_path}/_SUCCESS")
    fs.create(complete).close()
    return staged


def replace_table(df: DataFrame, table_path: str, partition_by: list[str] | None = None,
                  segment: str | None = None, at: dt.datetime | None = None) -> str:
    """Write ``df`` apart, then switch the table to it; return the segment path.

    A failure before the switch leaves the previous content whole.
    """
    return stage(df, table_path, BASE, segment, partition_by).publish(at)


def is_segment(path: str, segment: str, kind: str = APPEND) -> bool:
    """Whether a segment's path is that of the caller-named ``segment``."""
    return path.endswith(f"{_SEP}{segment}{_SEP}{kind}")


def segment_exists(spark: SparkSession, table_path: str, segment: str, kind: str = APPEND) -> bool:
    return any(is_segment(s, segment, kind) for s in committed_names(spark, table_path))


def append_table(df: DataFrame, table_path: str, segment: str | None = None,
                 skip_empty: bool = True) -> int:
    """Append ``df`` to the table as a new segment; return the number of rows appended.

    With ``skip_empty`` an empty ``df`` leaves the table unchanged. When a
    named ``segment`` is already published (a retried streaming batch), the
    call writes nothing and returns -1: that batch's rows are already there.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    spark = df.sparkSession
    if segment is not None and segment_exists(spark, table_path, segment, APPEND):
        return -1
    obs = Observation()
    staged = stage(df.observe(obs, F.count(F.lit(1)).alias("rows")), table_path, APPEND, segment)
    rows = int(obs.get.get("rows", 0))
    if rows == 0 and skip_empty:
        staged.discard()
    else:
        staged.publish()
    return rows


def write_partitioned_by(df: DataFrame, table_path: str, columns: list[str]) -> str:
    """Replace the table with ``df`` partitioned by ``columns`` (NULL values get their own partition)."""
    return replace_table(df, table_path, partition_by=columns)
