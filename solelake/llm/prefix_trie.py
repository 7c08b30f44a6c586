"""A trie of conversations: every different beginning is one node, however many conversations share it.

A turn is known by a reference, 128 bits of the SHA-256 of its role and text.
Turns a, b, c have the product a + b * B + c * B^2, modulo 2^64 in two lanes,
and sequences combine without being looked at again: the product of x followed
by y is x + B^len(x) * y. So the products of a conversation that takes its
head from another one follow from that head's and its own, and no text is
copied. Conversations with the same product at a depth share a node there. Each
node checks that its last turns' references agree; with the parents' checks
that makes the whole beginnings equal. Should a check fail, another B is taken.

A node belongs to the smallest conversation that passes through it. That
conversation also has all nodes below it on its own path, so sums over a
node's subtree are sums over its conversations, each of which adds what lies
above its own nodes. No step is repeated for each depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solelake.llm.storage import written

STEP = 10_000  # turns of one conversation, or ids of one node's ends, that are handled together
NODE = ["depth", "product"]
TURNS = "conv_id long, ref binary, words long, part int, place long, product binary, words_before long"


def lanes(column: pa.Array) -> np.ndarray:
    """Sixteen-byte values as rows of two numbers."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, "<u8").reshape(len(column), 2)


def from_lanes(values: np.ndarray) -> pa.Array:
    data = pa.py_buffer(np.ascontiguousarray(values, "<u8").tobytes())
    return pa.Array.from_buffers(pa.binary(16), len(values), [None, data]).cast(pa.binary())


def bases(attempt: int) -> np.ndarray:
    """An odd B for each lane."""
    return np.random.default_rng(attempt).integers(1 << 62, 1 << 63, 2, np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: np.ndarray, exponents: np.ndarray) -> np.ndarray:
    """Each lane's B to each exponent; a negative exponent undoes a positive one."""
    low = int(min(exponents.min(initial=0), 0))
    left = exponents.astype(np.int64) - low
    out = np.ones((len(left), 2), np.uint64) * np.array([pow(int(b), low, 1 << 64) for b in base], np.uint64)
    square = base.copy()
    while left.any():
        odd = (left & 1).astype(bool)
        out[odd] *= square
        square, left = square * square, left >> 1
    return out


def _turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, ref, words) of every turn with a conv_id."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    sha = F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256)
    return conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.unhex(F.left(sha, F.lit(32))).alias("ref"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))


def _with_products(turns: DataFrame, base: np.ndarray) -> DataFrame:
    """Each turn with its place in its conversation, and the product and words of all turns up to and before it.

    Ranges of (conv_id, turn) are gone through apart. A conversation that a
    range continues is then moved behind what earlier ranges hold of it, which
    takes one row for each range.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, length, product, words = TaskContext.get().partitionId(), None, 0, np.zeros(2, np.uint64), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, own = batch.column("conv_id").to_numpy(), batch.column("words").to_numpy()
            new = np.append(True, ids[1:] != ids[:-1])
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            continued = (first == 0) & (ids[0] == last)
            place = np.arange(len(ids)) - first + np.where(continued, length, 0)
            term = lanes(batch.column("ref")) * powers(base, place)
            total = np.cumsum(term, 0, np.uint64)
            total += np.where(continued[:, None], product, np.uint64(0)) - (total[first] - term[first])
            before = np.cumsum(own) - own
            before += np.where(continued, words, 0) - before[first]
            last, length, product, words = ids[-1], place[-1] + 1, total[-1].copy(), before[-1] + own[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("ref"), batch.column("words"), pa.array(np.full(len(ids), part, np.int32)),
                 pa.array(place), from_lanes(total), pa.array(before)],
                ["conv_id", "ref", "words", "part", "place", "product", "words_before"])

    order = ["conv_id", F.col("turn").asc_nulls_first(), "ref"]
    rows = written(turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "ref", "words")
                   .mapInArrow(run, TURNS), "products")
    ends = rows.groupBy("part").agg(F.min("conv_id").alias("head"), F.max(F.struct(
        "conv_id", "place", "product", F.expr("words_before + words AS words"))).alias("tail")).orderBy("part").collect()
    moves: dict[int, tuple[int, int, np.ndarray, int]] = {}  # range -> its first conversation and what comes before it
    last, length, product, words = None, 0, np.zeros((1, 2), np.uint64), 0
    for end in ends:
        tail = end.tail
        own = np.frombuffer(tail.product, "<u8").reshape(1, 2)
        if end.head == last:
            moves[end.part] = (last, length, product, words)
        if end.head == last == tail.conv_id:
            product = product + powers(base, np.array([length])) * own
            length, words = length + tail.place + 1, words + tail.words
        else:
            last, length, product, words = tail.conv_id, tail.place + 1, own, tail.words

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, part = batch.column("conv_id").to_numpy(), batch.column("part").to_numpy()
            place, before = batch.column("place").to_numpy().copy(), batch.column("words_before").to_numpy().copy()
            total = lanes(batch.column("product")).copy()
            for p in np.unique(part).tolist():
                if p in moves:
                    conv, length, product, words = moves[p]
                    rows = (part == p) & (ids == conv)
                    total[rows] = product + powers(base, np.array([length])) * total[rows]
                    place[rows] += length
                    before[rows] += words
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(place), from_lanes(total), pa.array(before)],
                                             batch.schema.names)

    return rows.mapInArrow(move, TURNS)


def _spread(conversations: DataFrame, length: str) -> DataFrame:
    """One row for every ``STEP`` turns, so that a very long conversation's turns don't meet it in one task."""
    return conversations.withColumn("step", F.explode(F.sequence(F.lit(0), F.floor(F.col(length) / STEP).cast("long"))))


def _rebuilt(turns: DataFrame, base: np.ndarray, source: Column, head: Column, longest_head: int) -> tuple[DataFrame, DataFrame]:
    """(conversations with their length and words, their beginnings) after each took its head from its source."""
    start = F.when(F.col("place") < longest_head, F.struct("place", "product", "ref", "words_before", "words"))
    own = written(turns.groupBy("conv_id").agg(
        F.count("*").alias("turns"), F.sum("words").alias("all_words"), F.sort_array(F.collect_list(start)).alias("starts")),
        "conversations")
    nothing = F.unhex(F.lit("00" * 16))

    def upto(starts: str, many: str, value: Column) -> Column:
        return F.when(F.col(many) > 0, value(F.get(F.col(starts), F.col(many) - 1)))

    def product(turn: Column) -> Column:
        return turn["product"]

    def words(turn: Column) -> Column:
        return turn["words_before"] + turn["words"]

    sources = own.select(F.col("conv_id").alias("source"), F.col("starts").alias("head_starts"))
    bounded = F.when(head > longest_head, F.raise_error(F.lit("a head is longer than longest_head"))).otherwise(head)
    plan = (own.withColumn("source", source).withColumn("head", bounded.cast("int")).join(sources, "source", "left")
            .withColumn("taken", F.least("head", F.coalesce(F.size("head_starts"), F.lit(0))))
            .withColumn("left_out", F.least("head", F.col("turns").cast("int")))
            .withColumn("head_product", F.coalesce(upto("head_starts", "taken", product), nothing))
            .withColumn("out_product", F.coalesce(upto("starts", "left_out", product), nothing))
            .withColumn("more_words", F.coalesce(upto("head_starts", "taken", words), F.lit(0))
                        - F.coalesce(upto("starts", "left_out", words), F.lit(0)))
            .withColumn("length", F.col("taken") + F.col("turns") - F.col("left_out"))
            .withColumn("all_words", F.col("all_words") + F.col("more_words")))
    plan = written(plan.drop("starts"), "rebuilt")

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = lanes(batch.column("product")) - lanes(batch.column("out_product"))
            moved = lanes(batch.column("head_product")) + rest * powers(base, batch.column("shift").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], from_lanes(moved)],
                                             ["conv_id", "length", "depth", "ref", "words_before", "product"])

    tails = (turns.withColumn("step", F.floor(F.col("place") / STEP)).join(
        _spread(plan.select("conv_id", "turns", "length", "head", "taken", "head_product", "out_product", "more_words"), "turns"),
        ["conv_id", "step"]).where("place >= head").select(
        "conv_id", "length", F.expr("place - head + taken + 1 AS depth"), "ref",
        F.expr("words_before + more_words AS words_before"), "product", "head_product", "out_product", F.expr("CAST(taken - head AS LONG) AS shift"))
        .mapInArrow(combine, "conv_id long, length long, depth long, ref binary, words_before long, product binary"))
    heads = plan.where("taken > 0").select("conv_id", "length", F.explode(F.expr("slice(head_starts, 1, taken)")).alias("t")).select(
        "conv_id", "length", (F.col("t.place") + 1).alias("depth"), "t.ref", "t.words_before", "t.product")
    roots = plan.select("conv_id", "length", F.lit(0).cast("long").alias("depth"), nothing.alias("ref"),
                        F.lit(0).cast("long").alias("words_before"), nothing.alias("product"))
    return plan.select("conv_id", "length", "all_words"), written(
        tails.unionByName(heads).unionByName(roots), "beginnings")


def _joined_ids_hash(ends: DataFrame) -> DataFrame:
    """(depth, product, ends_sha256): the SHA-256 of each node's ascending conv_ids, joined by commas.

    Such a hash takes its input in order. So many tasks first join ids into
    strings, of which the last step then sees a few for each node.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch.column("depth").to_pylist(), batch.column("product").to_pylist(), strict=True))
            ids, rows, at = batch.column("conv_id").to_pylist(), [], 0
            for i in range(1, len(ids) + 1):
                if i == len(ids) or keys[i] != keys[at] or i - at == STEP:
                    rows.append((*keys[at], ids[at], ",".join(map(str, ids[at:i]))))
                    at = i
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], [*NODE, "first", "ids"])

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, None
        for batch in batches:
            done = []
            for *new, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")], strict=True):
                if new == key:
                    sha.update(b"," + ids.encode())
                else:
                    if key:
                        done.append((*key, sha.hexdigest()))
                    key, sha = new, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [*NODE, "ends_sha256"])
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*key, sha.hexdigest())], [*NODE, "ends_sha256"])

    strings = (ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
               .mapInArrow(runs, "depth long, product binary, first long, ids string"))
    return (strings.repartition(*NODE).sortWithinPartitions(*NODE, "first")
            .mapInArrow(hashes, "depth long, product binary, ends_sha256 string"))


def prefix_trie(conversations: DataFrame, source: Column, head: Column, longest_head: int) -> DataFrame:
    """One row per different beginning of the rebuilt conversations, the empty one included.

    ``conversations`` has (conv_id, turn, role, text); turns go by ``turn``,
    null first, then by content. Each conversation is rebuilt from the first
    ``head`` turns (at most ``longest_head``) of conversation ``source``, both
    expressions of conv_id, and its own turns from there on. Null roles and
    texts count as empty. Rows without a conv_id are left out; other columns
    aren't read. An empty table gives an empty result.

    Returns ``conv_id`` (the node's smallest conversation), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` of the subtree, and ``ends_sha256`` of the ids of
    conversations that end here.
    """
    turns = written(_turns(conversations), "turns")
    for attempt in range(8):
        base = bases(attempt)
        plan, rows = _rebuilt(_with_products(turns, base), base, source, head, longest_head)
        nodes = written(rows.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.max("words_before").alias("words_before"), F.min("ref").alias("ref"),
            F.max("ref").alias("other_ref"), F.max(F.col("depth") < F.col("length")).alias("goes_on")), "nodes")
        if nodes.where("ref != other_ref").isEmpty():
            break
    else:
        raise RuntimeError("different beginnings have equal products for every B")
    own = nodes.where("depth > 0").groupBy("conv_id").agg(
        F.min(F.struct("depth", "words_before")).alias("top"), F.max(~F.col("goes_on")).alias("has_leaf"))
    shares = written(plan.join(own, "conv_id", "left").select(
        "conv_id", F.col("length").alias("turns"), F.coalesce("top.depth", F.col("length") + 1).alias("own_from"),
        F.coalesce("top.words_before", "all_words").alias("shared_words"), F.coalesce("has_leaf", F.lit(False)).alias("has_leaf")),
        "shares")
    members = rows.withColumn("step", F.floor(F.col("depth") / STEP)).join(
        _spread(shares, "turns").drop("turns"), ["conv_id", "step"])
    below = F.col("depth") + 1
    sums = members.groupBy(*NODE).agg(
        F.min(F.struct("conv_id", "own_from")).alias("owner"), F.count("*").alias("n_convs"),
        F.count_if((F.col("own_from") <= below) & (below <= F.col("length"))).alias("n_children"),
        F.greatest(F.count_if("has_leaf"), F.lit(1)).alias("n_leaves"),
        F.sum(F.greatest(F.col("shared_words") - F.col("words_before"), F.lit(0))).alias("saved_tokens"))
    # A conversation's first own node hangs below a node of another one.
    hung = members.where("depth > 0 AND depth = own_from - 1 AND own_from <= length").select(*NODE, F.col("conv_id").alias("child")).join(
        nodes.select(*NODE, F.col("conv_id").alias("parent")), NODE).select("child", "parent")
    ends = _joined_ids_hash(rows.where("depth = length").select(*NODE, "conv_id"))
    root = nodes.where("depth = 0").first()
    parent = (F.when(F.col("depth") > F.col("owner.own_from"), F.col("owner.conv_id"))
              .when(F.col("depth") == 1, F.lit(root and root.conv_id)).otherwise(F.col("parent")))
    return (sums.join(ends, NODE, "left").join(hung, F.col("owner.conv_id") == F.col("child"), "left").select(
        "owner.conv_id", "depth", F.when(F.col("depth") > 0, parent).alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
