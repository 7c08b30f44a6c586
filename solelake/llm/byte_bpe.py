"""Byte-level BPE of whole texts, long ones in overlapping chunks; decoding joins the tokens' bytes.

A text is first split into pieces by a pattern, then each piece is encoded by
itself. A long text is cut into chunks that overlap, and many tasks split them.
A chunk's first pieces may be wrong, as it can begin inside of a piece. But a
piece depends only on what follows its beginning. So from the first border on
that a chunk shares with the one before it, its pieces are those of the whole
text. Each chunk encodes its pieces from that border to the next chunk's one.
A text in which two chunks share no border, because one piece outlasts the
overlap, is put together again and split as a whole.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solelake.llm.storage import written
from solelake.llm.words import slices

# How texts are split before encoding: the pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOKAHEAD = 3  # characters after a piece that can still change it
CHUNK_CHARS = 32_000
OVERLAP_CHARS = 1_000
MAX_PIECES = 200_000  # whose ids a Python process remembers


def ranks_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Token ids of pieces; frequent pieces are encoded once."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(PATTERN)
        self.known: dict[str, list[int]] = {}

    def split(self, text: str, begin: int, end: int) -> list[str]:
        """The pieces between two borders. What follows ``end`` counts too, as it can change the piece before it."""
        pieces = self.pattern.findall(text, begin)
        return pieces[:int(np.searchsorted(np.cumsum([len(p) for p in pieces]), end - begin, "right"))]

    def encode(self, pieces: list[str]) -> list[int]:
        if len(self.known) > MAX_PIECES:
            self.known.clear()
        known, ids = self.known, []
        for piece in pieces:
            found = known.get(piece)
            if found is None:
                found = self.bpe.encode_ordinary(piece)
                if len(piece) < 50:
                    known[piece] = found
            ids += found
        return ids


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """The encoder of this Python process, so that later tasks know the pieces of earlier ones."""
    return PieceEncoder(path)


def _id_lists(lists: list[list[int] | None]) -> pa.Array:
    return pa.array([None if ids is None else np.array(ids, np.int32) for ids in lists], pa.list_(pa.int32()))


def encode(docs: DataFrame, ranks: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text); a null text counts as empty.

    Rows may share a doc_id or have none. Other columns aren't read. An empty
    table gives an empty result. ``ranks`` is the path of a rank file that all
    executors can read.
    """
    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks)
        for batch in slices(batches):
            ids, texts = [], []
            for text in batch.column("text").to_pylist():
                long = len(text) > chunk
                ids.append(None if long else own.encode(own.pattern.findall(text)))
                texts.append(text if long else None)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), _id_lists(ids), pa.array(texts, pa.string())],
                                             ["row", "doc_id", "ids", "text"])

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks)
        for batch in slices(batches):
            heads, tails = [], []
            for text, last in zip(batch.column("text").to_pylist(), batch.column("last").to_pylist(), strict=True):
                ends = np.cumsum([0, *map(len, own.pattern.findall(text))])
                heads.append(ends[ends <= overlap])
                sure = ends[:0] if last else ends[(ends >= chunk) & (ends <= len(text) - LOOKAHEAD)]
                tails.append(sure - chunk)
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("n"), pa.array(heads, kind), pa.array(tails, kind)],
                                             ["row", "n", "head", "tail"])

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks)
        for batch in slices(batches):
            spans = zip(*[batch.column(c).to_pylist() for c in ("text", "begin", "end")], strict=True)
            ids = [own.encode(own.split(text, begin, end)) for text, begin, end in spans]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("n"), _id_lists(ids)], ["row", "n", "ids"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       F.coalesce("text", F.lit("")).alias("text"))
    first = written(rows.mapInArrow(short, "row long, doc_id long, ids array<int>, text string"), "short-texts")
    done, long = first.where("ids IS NOT NULL").select("doc_id", "ids"), first.where("ids IS NULL")
    if long.isEmpty():
        return done
    many = F.ceil(F.length("text") / chunk).cast("int")
    chunks = written(long.select("row", many.alias("many"), "text", F.explode(F.sequence(F.lit(0), many - 1)).alias("n")).select(
        "row", "n", (F.col("n") == F.col("many") - 1).alias("last"),
        F.substring("text", F.col("n") * chunk + 1, F.lit(chunk + overlap)).alias("text")).repartition("row", "n"), "chunks")
    found = written(chunks.mapInArrow(borders, "row long, n int, head array<long>, tail array<long>"), "borders")
    before = found.select("row", (F.col("n") + 1).alias("n"), F.col("tail").alias("before"))
    shared = found.join(before, ["row", "n"], "left").select(
        "row", "n", F.when(F.col("n") == 0, 0).otherwise(F.array_min(F.array_intersect("head", "before"))).alias("begin"))
    shared = written(shared, "shared-borders")
    after = shared.select("row", (F.col("n") - 1).alias("n"), (F.col("begin") + chunk).alias("end"))
    open_rows = shared.where("begin IS NULL").select("row").distinct()
    spans = chunks.join(shared, ["row", "n"]).join(after, ["row", "n"], "left").join(open_rows, "row", "left_anti")
    parts = (spans.select("row", "n", "text", "begin", F.coalesce("end", F.length("text")).alias("end"))
             .mapInArrow(between, "row long, n int, ids array<int>"))
    whole = long.join(open_rows, "row", "left_semi").select(
        "row", F.lit(0).alias("n"), "text", F.lit(0).cast("long").alias("begin"), F.length("text").cast("long").alias("end"))
    parts = parts.unionByName(whole.mapInArrow(between, "row long, n int, ids array<int>"))
    joined = parts.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("n", "ids"))).alias("parts")).select(
        "row", F.flatten("parts.ids").alias("ids"))
    return done.unionByName(long.select("row", "doc_id").join(joined, "row").select("doc_id", "ids"))


def decode(tokens: DataFrame, ranks: str) -> DataFrame:
    """``tokens`` (doc_id, ids) with ``bytes``, the tokens' bytes one after another: the text in UTF-8."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks).bpe
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                data = [bpe.decode_bytes(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())], ["doc_id", "ids", "bytes"])

    return tokens.select("doc_id", "ids").mapInArrow(joined, "doc_id long, ids array<int>, bytes binary")
