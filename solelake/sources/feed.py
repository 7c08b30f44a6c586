"""Readers of delivered feed rows.

Feed cells are text. Columns bind by header name, never by position, and
the missing-value tokens become NULL; every other cell keeps its exact text.
Each row also carries its physical identity (file and row index of the scan),
which the keep-first deduplication uses to tell identical copies apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solelake.functions.nulls import null_if_missing
from solelake.operators.constraints import enforce_lengths
from solelake.operators.quality import ROW_ID
from solelake.schemas import POSITION_COLUMNS, SOURCE_COLUMNS, SOURCE_TEXT_LENGTHS


def _with_scan_identity(df: DataFrame) -> DataFrame:
    return df.select("*", F.col("_metadata.file_path").alias("_rid_file"),
                     F.col("_metadata.row_index").alias("_rid_index"))


def feed_cells(raw: DataFrame, columns: list[str] | None = None, fill_absent: bool = False) -> DataFrame:
    """Position columns, then the source columns by name, missing tokens as NULL.

    With ``fill_absent`` a source column missing from the input comes out NULL;
    otherwise it is left out, so later steps can skip what needs it.
    """
    wanted = columns or SOURCE_COLUMNS
    cols = [F.col(c) for c in POSITION_COLUMNS if c in raw.columns]
    for c in wanted:
        if c in raw.columns:
            cols.append(null_if_missing(c).alias(c))
        elif fill_absent:
            cols.append(F.lit(None).cast("string").alias(c))
    cols += [F.col(c) for c in ROW_ID if c in raw.columns]
    return raw.select(*cols)


# Least input per task when spreading a scan: a tiny input stays in few tasks.
SPREAD_BYTES_PER_TASK = 1 << 20


def input_bytes(spark: SparkSession, path: str) -> int:
    """Stored size of a file or folder, from the file system's content summary."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return int(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength())


def spread_small_scan(df: DataFrame, stored_bytes: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than it could usefully use.

    A feed stored as a few large row groups scans as a few tasks, leaving the
    per-row parsing before the first shuffle to them alone. The target is the
    session's task slots, but at most one task per ``SPREAD_BYTES_PER_TASK`` of
    stored input, so a tiny input on a large cluster stays in few tasks.
    Large inputs have far more splits than that and are left as they are.
    Rows carry their scan identity already, so where a row lands does not
    change any result.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if stored_bytes is not None:
        target = min(target, max(1, stored_bytes // SPREAD_BYTES_PER_TASK))
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_feed(spark: SparkSession, path: str, fill_absent: bool = False) -> DataFrame:
    """Feed rows stored as Parquet, cells as received with missing tokens NULL."""
    raw = spread_small_scan(_with_scan_identity(spark.read.parquet(path)), input_bytes(spark, path))
    return feed_cells(raw, fill_absent=fill_absent)


def csv_width(spark: SparkSession, path: str | list[str], multi_line: bool = True) -> int:
    """Cells in the widest header of the CSV files, counting commas inside quoted names too."""
    # Lines of other than two cells don't fit this schema, so the reader hands out their text.
    lines = (spark.read.schema("_c0 string, _c1 string, _line string").option("columnNameOfCorruptRecord", "_line")
             .option("header", False).option("escape", '"').option("multiLine", multi_line).csv(path))
    width = F.coalesce(F.regexp_count("_line", F.lit(",")) + 1, F.when(F.col("_c0").isNull(), 1).otherwise(2))
    headers = (lines.where("_metadata.file_block_start = 0")
               .select(F.col("_metadata.file_path").alias("file"), width.alias("width"),
                       F.monotonically_increasing_id().alias("seq"))
               .groupBy("file").agg(F.min_by("width", "seq").alias("width")))
    return headers.agg(F.max("width")).first()[0] or 1


def csv_line_schema(width: int):
    """Untyped positional cells, plus one sentinel cell that must stay empty."""
    from pyspark.sql import types as T

    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width + 1)])


def csv_lines(raw: DataFrame, width: int) -> DataFrame:
    """Positional CSV cells as one array with the file, its modification time and split start."""
    cells = F.array(*[F.col(f"_c{i}") for i in range(width)])
    checked = F.when(F.col(f"_c{width}").isNotNull(), F.raise_error(
        F.concat(F.lit(f"CSV line wider than {width} cells in "), F.col("_metadata.file_path")))
    ).otherwise(cells)
    return raw.select(checked.alias("_cells"), F.col("_metadata.file_path").alias("src_file"),
                      F.col("_metadata.file_modification_time").alias("landed_at"),
                      F.col("_metadata.file_block_start").alias("_block"))


def bind_csv_lines(lines: DataFrame, multi_line: bool = True) -> DataFrame:
    """Feed rows from positional CSV lines, each file bound by its own first line (the header).

    Lines are numbered and checkpointed first, so header and data rows agree on
    the numbering however often a task is recomputed.
    """
    from pyspark.sql import Window

    from solelake.session import ensure_checkpoint_dir

    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    lines = lines.withColumn("_seq", F.monotonically_increasing_id()).checkpoint(eager=True)
    if multi_line:
        starts = lines.groupBy("src_file").agg(F.min("_seq").alias("_start"))
        numbered = lines.join(starts, "src_file").withColumn("_line", F.col("_seq") - F.col("_start"))
    else:
        w = Window.partitionBy("src_file").orderBy("_block", "_seq")
        numbered = lines.withColumn("_line", F.row_number().over(w) - 1)
    headers = numbered.where(F.col("_line") == 0).select("src_file", F.col("_cells").alias("_header"))
    data = numbered.where(F.col("_line") > 0).join(headers, "src_file")
    bound = []
    for c in SOURCE_COLUMNS:
        pos = F.array_position(F.col("_header"), c)
        bound.append(F.when(pos > 0, F.element_at(F.col("_cells"), pos.cast("int"))).alias(c))
    out = data.select(
        "src_file", F.col("_line").cast("bigint").alias("src_row"), "landed_at", *bound,
        F.col("src_file").alias("_rid_file"), F.col("_line").cast("bigint").alias("_rid_index"),
    )
    return feed_cells(out)


def read_feed_csv(spark: SparkSession, path: str | list[str], multi_line: bool = True) -> DataFrame:
    """Delivered CSV files, each bound by its own header, with doubled-quote escapes.

    Files in one folder may order their columns differently or lack some (an
    older export): every file's first line is its header, and each wanted
    column takes the cell at that name's position in it (NULL when absent).
    Cells are read untyped; missing-value tokens become NULL afterwards. A line
    with more cells than the widest header fails the read.

    ``src_file`` is the file path, ``landed_at`` its modification time and
    ``src_row`` the data line number within the file. With ``multi_line``
    (needed for quoted line breaks) each file is read whole by one task, so
    line numbers follow from the read order; otherwise a window over each
    file's lines numbers them.
    """
    width = csv_width(spark, path, multi_line)
    raw = (spark.read.schema(csv_line_schema(width)).option("header", False).option("escape", '"')
           .option("multiLine", multi_line).csv(path))
    return bind_csv_lines(csv_lines(raw, width), multi_line)


def conform_feed(feed: DataFrame, check_lengths: bool = True) -> DataFrame:
    """Fit feed rows to the 18-column source layout: absent columns NULL, declared order.

    Text longer than its declared length fails the job rather than being cut.
    """
    out = feed_cells(feed, fill_absent=True)
    out = out.select(*POSITION_COLUMNS, *SOURCE_COLUMNS, *[c for c in ROW_ID if c in out.columns])
    return enforce_lengths(out, SOURCE_TEXT_LENGTHS, "feed") if check_lengths else out


def drop_row_identity(df: DataFrame) -> DataFrame:
    return df.drop(*ROW_ID)
