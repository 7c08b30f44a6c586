"""A Merkle tree over a table: one hash vouches for every row, and a short proof ties each row to it.

Rows form one tree for each group; the groups' roots form a tree, too. While a
level has several nodes, every two neighbours become their common hash; a node
without a neighbour is hashed alone.

``BLOCK`` neighbouring nodes are kept as one string of 64 hex characters each.
Fixed-width pieces of it hash to the next level, up to the block's own root;
the roots of all blocks are the nodes of the next, much smaller, round. What
flanks a node in its pair is that level's part of its proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solelake.llm.storage import written

BLOCK_LEVELS = 8
BLOCK = 2 ** BLOCK_LEVELS
PART_BITS = 33  # monotonically_increasing_id has the partition above these bits

PARENTS = """array_join(transform(sequence(0, (length(element_at(levels, -1)) - 1) div 128),
  pair -> sha2(substring(element_at(levels, -1), 128 * pair + 1, 128), 256)), '')"""
LEVELS = f"""aggregate(filter(sequence(1, {BLOCK_LEVELS}), level -> shiftleft(1L, level - 1) < total),
  array(array_join(transform(members, m -> m.hash), '')), (levels, level) -> array_append(levels, {PARENTS}))"""
# What lies left and right of a member's ancestor in its pair, for every level below the block's root.
FLANKS = """transform(slice(levels, 1, size(levels) - 1), (hashes, level) -> named_struct(
  'left', IF(shiftright(m.place, level) % 2 = 1, substring(hashes, 64 * shiftright(m.place, level) - 63, 64), ''),
  'right', IF(shiftright(m.place, level) % 2 = 0, substring(hashes, 64 * shiftright(m.place, level) + 65, 64), '')))"""


def field(value: Column) -> Column:
    """A value so that no two rows of values read alike: ``-`` for null, else its UTF-8 bytes' number, a colon, the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def row_hash(*values: Column | str) -> Column:
    """The SHA-256 of a row of values, in lower-case hex."""
    return F.sha2(F.concat(*[field(F.col(v) if isinstance(v, str) else v) for v in values]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with ``proof``; it is the tree's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, pair: F.sha2(F.concat(pair["left"], node, pair["right"]), 256))


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``position`` in their tree and its ``total``, however large one tree is.

    Ranges of (tree, order) are sorted apart. How many rows of a tree earlier
    ranges hold takes one small row for each range and tree.
    """
    placed = written(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("at", F.monotonically_increasing_id())
                     .withColumn("part", F.shiftright("at", PART_BITS)), "sorted-leaves")
    tree = Window.partitionBy("tree")
    earlier = F.sum("many").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = placed.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count("*").alias("many")).select(
        "tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("start")).alias("shift"),
        F.sum("many").over(tree).alias("total"))
    return placed.join(parts, ["tree", "part"]).select(
        "tree", (F.col("at") + F.col("shift")).alias("position"), "total", "hash", "row")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of (tree, position, total, hash, row): its members, its levels, and the proof of its own root.

    ``above`` leads from the block's root to ``top``, the root of its tree.
    """
    member = F.struct((F.col("position") % BLOCK).cast("int").alias("place"), "hash", "row")
    blocks = written(
        nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))
        .agg(F.max("total").alias("total"), F.collect_list(member).alias("members"))
        .withColumn("members", F.array_sort("members", lambda a, b: a["place"] - b["place"]))
        .withColumn("levels", F.expr(LEVELS)), "hash-levels")
    own_root = F.element_at("levels", -1)
    if blocks.where(F.col("total") > BLOCK).isEmpty():
        nothing = F.array().cast("array<struct<left:string,right:string>>")
        return blocks.select("tree", "block", "members", "levels", nothing.alias("above"), own_root.alias("top"))
    roots = blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("total") / BLOCK).alias("total"),
                          own_root.alias("hash"), F.lit(None).cast("int").alias("row"))
    upper = _members(_blocks(roots)).select("tree", F.col("position").alias("block"), F.col("proof").alias("above"), "top")
    return blocks.join(upper, ["tree", "block"]).select("tree", "block", "members", "levels", "above", "top")


def _members(blocks: DataFrame) -> DataFrame:
    """The nodes of ``blocks``, each with its proof."""
    proven = F.expr(f"""transform(members, m -> named_struct('place', m.place, 'hash', m.hash, 'row', m.row,
        'proof', concat({FLANKS}, above)))""")
    rest = [c for c in blocks.columns if c not in ("members", "levels", "above")]
    return blocks.select(*rest, F.explode(proven).alias("m")).select(
        *rest, (F.col("block") * BLOCK + F.col("m.place")).alias("position"), "m.hash", "m.row", "m.proof")


def with_proofs(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """One row per row of ``leaves``: itself as struct ``row``, its ``proof``, ``subroot`` and ``root``.

    ``leaves`` has a column ``leaf`` with each row's hash; its other columns
    are of any names and kinds. Each ``group`` (null is one, too) is a tree
    with its leaves by ``order`` (nulls first), then by hash. ``subroot`` is
    its root; ``root`` is that of the tree over all subroots, by group, null
    first. ``proof`` has the hashes left and right of each ancestor of the
    leaf, from the lowest level up to the root; see ``folded``. An empty table
    gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))  # sorts as the group does
    nodes = written(leaves.select(tree.alias("tree"), F.col(f"`{order}`").alias("rank"), F.col("leaf").alias("hash"),
                                  F.struct(*[f"`{c}`" for c in leaves.columns]).alias("row")), "leaves")
    blocks = _blocks(_numbered(nodes, ["rank", "hash"]))
    subroots = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("top").alias("hash"), F.col("tree").alias("row"))
    forest = _members(_blocks(_numbered(subroots, ["row"]))).select(
        F.col("row").alias("tree"), F.col("proof").alias("last"), F.col("top").alias("root"))
    whole = blocks.join(forest, "tree").withColumn("above", F.concat("above", "last")).drop("last")
    return _members(whole).select("row", "proof", F.col("top").alias("subroot"), "root")
