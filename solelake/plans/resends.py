"""Files that were delivered again under another name, kept out of the raw layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solelake.plans.bronze import build_bronze
from solelake.schemas import SOURCE_COLUMNS

HALF = 15  # hex digits of a line's MD5 in each of the two sums that stand for a file


def _line_text() -> Column:
    """A line's number and cells, written so that no two different lines read alike (NULL and '' differ)."""
    cells = [F.coalesce(F.concat(F.octet_length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in SOURCE_COLUMNS]
    return F.concat(F.col("src_row").cast("string"), F.lit("="), *cells)


def delivered_files(received: DataFrame) -> DataFrame:
    """(src_file, landed_at, lines, resend_of) per delivered file.

    ``received`` has the feed's rows with their cells as delivered. A line that
    was loaded twice counts once. ``resend_of`` is the earliest file with the
    same lines under the same numbers, by landing time, then name; NULL if that
    is the file itself. Each line becomes a 120-bit hash, and a file is known by
    the number and the sums of these. Sums are combined before the shuffle, so
    no file's lines come together in one task.
    """
    lines = (received.select("src_file", "src_row", "landed_at", F.unhex(F.md5(_line_text())).alias("line"))
             .groupBy("src_file", "src_row", "line").agg(F.min("landed_at").alias("landed_at")))
    sums = [F.sum(F.conv(F.substring(F.hex("line"), start, HALF), 16, 10).cast("decimal(28,0)")).alias(name)
            for name, start in (("first_sum", 1), ("second_sum", 1 + HALF))]
    files = lines.groupBy("src_file").agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"), *sums)
    same = Window.partitionBy("lines", "first_sum", "second_sum").orderBy("landed_at", "src_file")
    first = F.first("src_file").over(same)
    return files.withColumn("first", first).select(
        "src_file", "landed_at", "lines", F.when(F.col("first") != F.col("src_file"), F.col("first")).alias("resend_of"))


def load_without_resends(feed: DataFrame, files: DataFrame, raw_path: str, run_ts: dt.datetime) -> dict[str, int]:
    """Replace the raw layer with the feed's rows from files that aren't resends; return rows read and written.

    ``files`` is the stored result of ``delivered_files``: Spark knows its size then, and needn't shuffle the whole
    feed to leave out a few files.
    """
    resent = files.where("resend_of IS NOT NULL").select("src_file")
    return build_bronze(feed.join(resent, "src_file", "left_anti"), raw_path, run_ts)
