"""Token ids in fixed-width bit packing: a Parquet table of blocks with random access.

Every id takes the fewest bits that hold the vocabulary. A block row holds
whole documents: their ids packed into little-endian 64-bit words, their
doc_ids and where each one ends. Blocks lie in shards, in ascending doc_id
order; ``shards`` says how many ids precede each shard. The id at position p of
a block starts at bit ``p * bits``, so any range unpacks without what precedes it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solelake.llm.encoding import encoder
from solelake.llm.words import slices

BLOCK_IDS = 1 << 17
GROUP = 64  # ids that fill a whole number of 64-bit words at any width

BLOCKS = ("shard int, block int, first long, bits int, n_ids long, data binary, "
          "doc_ids array<long>, ends array<long>")
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def id_bits(vocabulary: int) -> int:
    """Fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each; the last group is filled up with zeros."""
    rows = np.zeros((-(-len(ids) // GROUP), GROUP), np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(rows), bits), "<u8")
    for k in range(GROUP):
        word, shift = divmod(k * bits, 64)
        out[:, word] |= rows[:, k] << np.uint64(shift)
        if shift + bits > 64:
            out[:, word + 1] |= rows[:, k] >> np.uint64(64 - shift)
    return out.tobytes()


def unpack(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop`` of a block, reading only the groups they lie in."""
    low, high = start // GROUP, -(-stop // GROUP)
    words = np.frombuffer(data, "<u8", (high - low) * bits, low * bits * 8).reshape(-1, bits)
    out = np.empty((len(words), GROUP), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for k in range(GROUP):
        word, shift = divmod(k * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        out[:, k] = value & mask
    return out.reshape(-1)[start - low * GROUP:stop - low * GROUP]


def write_ids(docs: DataFrame, tokenizer_path: str, folder: str) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write blocks and shards under ``folder``.

    A null text counts as empty and gives only the end id. Null doc_ids come
    first; rows that share a doc_id are all kept, in the order of their texts'
    hashes. An empty table gives empty tables. Other columns aren't read.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_path)
        bits, shard, first, block = id_bits(own.size), TaskContext.get().partitionId(), 0, 0
        for batch in slices(batches):
            ids, bounds = own.encode(batch.column("text"))
            at = 0
            while at < batch.num_rows:
                to = int(np.searchsorted(bounds, bounds[at] + BLOCK_IDS, "right")) - 1
                to = min(max(to, at + 1), batch.num_rows)
                part = ids[bounds[at]:bounds[to]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([first], pa.int64()),
                    pa.array([bits], pa.int32()), pa.array([len(part)], pa.int64()),
                    pa.array([pack(part, bits)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array([0, to - at], pa.int32()), batch.column("doc_id")[at:to]),
                    pa.array([bounds[at + 1:to + 1] - bounds[at]], pa.list_(pa.int64())),
                ], ["shard", "block", "first", "bits", "n_ids", "data", "doc_ids", "ends"])
                first, block, at = first + len(part), block + 1, to

    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    rows.mapInArrow(blocks, BLOCKS).write.parquet(f"{folder}/blocks")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each writing task
    (_blocks(docs.sparkSession, folder).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
     .select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
     .write.parquet(f"{folder}/shards"))


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")


def placed_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks under ``folder`` with ``start``, the number of ids in all blocks before each."""
    shards = spark.read.schema("shard int, start long").parquet(f"{folder}/shards")
    return (_blocks(spark, folder).join(F.broadcast(shards), "shard")
            .withColumn("start", F.col("start") + F.col("first")))


def document_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, read back from the files: doc_id, start, n_tokens and the CRC-32 of its ids (as uint32)."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                bits, n, start = (batch.column(c)[row].as_py() for c in ("bits", "n_ids", "start"))
                ids = unpack(batch.column("data")[row].as_buffer(), bits, 0, n)
                ends = batch.column("ends")[row].values.to_numpy()
                begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(start + begins), pa.array(ends - begins),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = placed_blocks(spark, folder).select("bits", "n_ids", "start", "data", "doc_ids", "ends")
    return blocks.mapInArrow(index, DOCUMENTS)


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> np.ndarray:
    """The ids at places ``start`` to ``stop`` of the whole corpus, reading only the blocks that hold them."""
    rows = (placed_blocks(spark, folder).where((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start))
            .select("start", "n_ids", "bits", "data").orderBy("start").collect())
    parts = [unpack(r.data, r.bits, max(start - r.start, 0), min(stop - r.start, r.n_ids)) for r in rows]
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)
