"""Best-two-fit packing of tokenized documents into sequences of a fixed length.

Each sequence is first filled greedily, always with the longest piece that
fits. Then its shortest piece may make way for two unpacked pieces that fill
the widened gap more tightly. Tasks pack separate groups of pieces; a group is
large enough that its last, part-filled sequence doesn't matter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solelake.llm.encoding import encoder
from solelake.llm.storage import written
from solelake.llm.words import slices

SEQUENCE_TOKENS = 4096
GROUP_PIECES = 100_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids, with an end id, as pieces of ``capacity`` ids; only the last one may be shorter.

    A null text counts as empty and gives one piece that holds the end id.
    Repeated rows give repeated pieces.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_path)
        for batch in slices(batches):
            ids, bounds = own.encode(batch.column("text"))
            lengths = np.diff(bounds)
            many = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(many)), many)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)
            start = piece * capacity
            length = np.minimum(lengths[doc] - start, capacity)
            begin = bounds[doc] + start
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


class Unpacked:
    """Lengths that are still to be packed, with how often each occurs."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.count = np.bincount(lengths, minlength=capacity + 1)
        present = np.where(self.count > 0, np.arange(capacity + 1), 0)
        self.below = np.maximum.accumulate(present)  # the longest one up to each length; 0: none

    def take(self, length: int) -> None:
        self.count[length] -= 1
        if not self.count[length]:
            self._fill(length, int(self.below[length - 1]))

    def put_back(self, length: int) -> None:
        self.count[length] += 1
        if self.count[length] == 1:
            self._fill(length, length)

    def _fill(self, length: int, value: int) -> None:
        longer = np.flatnonzero(self.count[length + 1:])
        self.below[length:length + 1 + longer[0] if len(longer) else None] = value

    def best_two(self, space: int) -> tuple[int, int]:
        """The two lengths that together fill ``space`` best; zeros if no two fit."""
        first = np.flatnonzero(self.count[:space])
        if not len(first):
            return 0, 0
        second = self.below[space - first]
        single = (second == first) & (self.count[first] < 2)
        second = np.where(single, self.below[np.maximum(first - 1, 0)], second)
        best = int(np.argmax(np.where(second > 0, first + second, 0)))
        return (int(first[best]), int(second[best])) if second[best] else (0, 0)


def fill_sequences(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """The lengths (1 to ``capacity``) in each sequence."""
    rest, left, out = Unpacked(lengths, capacity), len(lengths), []
    while left:
        gap, own = capacity, []
        while gap and (fit := int(rest.below[gap])):
            own.append(fit)
            rest.take(fit)
            gap -= fit
        if gap and len(own) > 1:
            two = rest.best_two(gap + own[-1])
            if sum(two) > own[-1]:
                for length in two:
                    rest.take(length)
                rest.put_back(own[-1])
                own[-1:] = two
        left -= len(own)
        out.append(own)
    return out


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each item, the number of its sequence and its offset there."""
    filled = fill_sequences(lengths, capacity)
    sizes = np.fromiter((len(s) for s in filled), np.int64, len(filled))
    slot_length = np.fromiter((x for s in filled for x in s), np.int64, len(lengths))
    slot_sequence = np.repeat(np.arange(len(filled)), sizes)
    total = np.cumsum(slot_length) - slot_length
    slot_offset = total - total[np.cumsum(sizes) - sizes][slot_sequence] if len(lengths) else total
    items, slots = np.argsort(lengths, kind="stable"), np.argsort(slot_length, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sequence[items], offset[items] = slot_sequence[slots], slot_offset[slots]
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (any columns, with ``length``) with sequence_id and offset; an empty table stays empty.

    Pieces are dealt out evenly, whatever their documents, so no key can
    overload a task.
    """
    pieces = written(pieces, "pieces")
    groups = max(1, round(pieces.count() / group_pieces))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            rows = pa.Table.from_batches(rows)
            sequence, offset = place(rows.column("length").to_numpy(), capacity)
            sequence += TaskContext.get().partitionId() << 33
            yield from (rows.append_column("sequence_id", pa.array(sequence))
                        .append_column("offset", pa.array(offset)).to_batches(max_chunksize=10_000))

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return pieces.repartition(groups).mapInArrow(packed, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode all ``docs`` (doc_id, text) and pack them: one row per piece."""
    return pack_pieces(token_pieces(docs, tokenizer_path, capacity), capacity)
