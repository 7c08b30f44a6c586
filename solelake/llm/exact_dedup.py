"""Exact duplicates by sorting content: equal texts end up next to each other.

Sampled splitters divide the normalised texts into ranges, each task sorts its
range on disk if need be, and one pass compares every text with the one before
it. The range order is (first characters, SHA-256, doc_id), so splitters stay
short and a text with very many copies spreads over several tasks; such a run
of copies is put together from its parts, one row per part.

Null texts count as empty. Of equal texts the row with the smallest doc_id
stays; null doc_ids come last. Of rows that also share the doc_id, one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solelake.llm.storage import written

PREFIX_CHARS = 32

FIRST_COPY_SQL = r"""
WITH n AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM n WINDOW w AS (PARTITION BY text_sha256)
"""


def normalised(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _content_sorted(docs: DataFrame, doc_id: Column, columns: list[Column]) -> DataFrame:
    """(_text, _sha, _id) and ``columns``, range-partitioned and sorted by content, then id."""
    rows = (docs.select(normalised().alias("_text"), doc_id.cast("long").alias("_id"), *columns)
            .withColumn("_sha", F.sha2("_text", 256)))
    order = [F.substring("_text", 1, PREFIX_CHARS), F.col("_sha"), F.col("_id").asc_nulls_last()]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def _new_runs(texts: pa.Array, before: pa.Scalar | None) -> np.ndarray:
    """Whether each text differs from the one before it, comparing whole texts."""
    new = np.ones(len(texts), bool)
    if len(texts):
        new[0] = before is None or texts[0] != before
        new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
    return new


PARTS = "doc_id long, text_sha256 string, part int, edge boolean, first boolean, part_keep_id long, part_size long"


def find_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept and text_sha256.

    Other columns aren't read. An empty table gives an empty result.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, shas, new, before = [], [], [], None
        for batch in batches:
            if batch.num_rows:
                text = batch.column("_text")
                new.append(_new_runs(text, before))
                before = text[-1]
                ids.append(batch.column("_id"))
                shas.append(batch.column("_sha"))
        if not ids:
            return
        new, ids, shas = np.concatenate(new), pa.chunked_array(ids), pa.chunked_array(shas)
        starts = np.flatnonzero(new)
        run = np.cumsum(new) - 1
        sizes = np.diff(np.append(starts, len(new)))
        n = len(new)
        yield from pa.table({
            "doc_id": ids, "text_sha256": shas, "part": pa.array(np.full(n, TaskContext.get().partitionId(), np.int32)),
            "edge": pa.array((run == 0) | (run == run[-1])), "first": pa.array(new),
            "part_keep_id": ids.take(pa.array(starts[run])), "part_size": pa.array(sizes[run]),
        }).to_batches(max_chunksize=10_000)

    rows = written(_content_sorted(docs, F.col("doc_id"), []).select("_text", "_sha", "_id").mapInArrow(runs, PARTS),
                   "copies")
    # Runs at the borders of a range, one row for each part: two for each task at most.
    whole = (rows.where("edge AND first").groupBy("text_sha256")
             .agg(F.min_by("part_keep_id", "part").alias("_keep_id"), F.sum("part_size").alias("_size"),
                  F.min("part").alias("_part")))
    return rows.join(F.broadcast(whole), "text_sha256", "left").select(
        "doc_id", F.when(F.col("_part").isNull(), F.col("part_keep_id")).otherwise(F.col("_keep_id")).alias("keep_id"),
        F.coalesce("_size", "part_size").alias("group_size"),
        (F.col("first") & (F.col("part") == F.coalesce("_part", "part"))).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text, all columns kept as they are."""
    fields = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held = TaskContext.get().partitionId(), None, None

        def marked(rows: pa.RecordBatch, edge: list[bool]) -> pa.RecordBatch:
            kept = [rows.column(i) for i in range(1, rows.num_columns)]
            return pa.RecordBatch.from_arrays(
                [*kept, pa.array([part] * rows.num_rows, pa.int32()), pa.array(edge, pa.bool_())],
                [*rows.schema.names[1:], "_part", "_edge"])

        first = True
        for batch in batches:
            new = np.flatnonzero(_new_runs(batch.column("_text"), before))
            if batch.num_rows:
                before = batch.column("_text")[-1]
            if not len(new):
                continue
            rows = batch.take(pa.array(new))
            if held is not None:  # the last run so far turned out not to be the range's last
                yield marked(held, [first])
                first = False
            if len(rows) > 1:
                yield marked(rows.slice(0, len(rows) - 1), [first] + [False] * (len(rows) - 2))
                first = False
            held = rows.slice(len(rows) - 1)
        if held is not None:
            yield marked(held, [True])

    kinds = ", ".join(f"c{i} {t}" for i, (_, t) in enumerate(docs.dtypes))
    found = written(_content_sorted(docs, F.col("doc_id"), fields)
                    .select("_text", "_sha", *[f"c{i}" for i in range(len(fields))])
                    .mapInArrow(firsts, f"_sha string, {kinds}, _part int, _edge boolean"), "different")
    own = found.where("_edge").groupBy("_sha").agg(F.min("_part").alias("_own"))  # two rows for each task at most
    return (found.join(F.broadcast(own), "_sha", "left").where("_own IS NULL OR _own = _part")
            .select([F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)]))
