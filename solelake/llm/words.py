"""Words of many texts at once, as Arrow or numpy columns.

Words are runs of characters other than ASCII white space (space, tab, line
breaks, form feed). Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SPACE, LETTER, MARK = 0, 1, 2
CHUNK_BYTES = 1 << 20
SLICE_BYTES = 1 << 22


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices of about ``size`` bytes of text, so that a task's memory doesn't follow its batches.

    No row is divided: a longer text makes a slice of its own.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()  # Python workers outlive their tasks


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and where each text's words begin and end.

    A text that begins or ends with white space yields an empty word there.
    """
    lists = pc.ascii_split_whitespace(texts)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return lists.values.slice(bounds[0], bounds[-1] - bounds[0]), bounds - bounds[0]


def dictionary_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words as Python strings, and each word's position among them."""
    encoded = words.dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False), encoded.indices.to_numpy()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, so that any of their bits can serve as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _classes(split_marks: bool, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    kind = np.full(256, LETTER, np.uint8)
    kind[[9, 10, 11, 12, 13, 32]] = SPACE
    if split_marks:
        kind[[b for b in range(33, 127) if not chr(b).isalnum()]] = MARK
    value = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        value[65:91] += np.uint64(32)
    return kind, value


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        for k, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def hashed_words(texts: pa.Array, *, fold_case: bool = True,
                 split_marks: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """64-bit hashes of all words, in chunks of about a megabyte of text.

    Yields (first text's position, hashes, bounds): text ``first + i`` has the
    words ``bounds[i]`` to ``bounds[i + 1]``. A text is never divided. With
    ``fold_case`` A-Z count as a-z; with ``split_marks`` runs of ASCII
    punctuation are words of their own.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return
    wide = texts.cast(pa.large_string())
    offsets = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset:wide.offset + len(wide) + 1]
    data = np.frombuffer(wide.buffers()[2] or b"", np.uint8)
    kinds, values = _classes(split_marks, fold_case)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        at = offsets[first:last + 1] - offsets[first]
        chunk = data[offsets[first]:offsets[last]]
        n = len(chunk)
        kind = kinds[chunk]
        new = np.empty(n + 1, bool)
        new[:1] = new[-1:] = True
        np.not_equal(kind[1:], kind[:-1], out=new[1:-1])
        new[at] = True
        edges = np.flatnonzero(new)
        begin, end = edges[:-1], edges[1:]
        solid = kind[begin] != SPACE
        begin, end = begin[solid], end[solid]
        power, inverse = _powers_to(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[chunk] * power[:n], out=sums[1:])
        yield first, mix((sums[end] - sums[begin]) * inverse[begin]), np.searchsorted(begin, at)
        first = last
