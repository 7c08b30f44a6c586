"""The Merkle manifest against a tree that is built node by node."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from solelake.llm import manifest, queries


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes):
    """(root, siblings of each leaf from the lowest level up)."""
    above, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, at in zip(proofs, above, strict=True):
            proof += nodes[at ^ 1:(at ^ 1) + 1]
        nodes = [_sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        above = [at // 2 for at in above]
    return nodes[0], proofs


def _expected(rows):
    """{leaf: (subroot, root, siblings)} of rows (doc_id, source, lang, n_chars, text)."""
    langs = {}
    for r in rows:
        langs.setdefault(r[2], []).append(r)
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in order:
        leaves = [_leaf(*r) for r in sorted(langs[lang], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r)))]
        trees[lang] = (leaves, *_tree(leaves))
    root, last = _tree([trees[lang][1] for lang in order])
    return {leaf: (subroot, root, "".join(proof + last[i])) for i, lang in enumerate(order)
            for leaves, subroot, proofs in [trees[lang]] for leaf, proof in zip(leaves, proofs, strict=True)}


@pytest.mark.parametrize("block_levels", [1, 2, 8])
def test_every_proof_equals_that_of_a_plain_tree(spark, tmp_path, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK", 2 ** block_levels)
    monkeypatch.setattr(manifest, "LEVELS", manifest.LEVELS.replace("sequence(1, 8)", f"sequence(1, {block_levels})"))
    dice = random.Random(block_levels)
    langs = ["en"] * 41 + ["de"] * 16 + [None] * 5 + ["é"] * 2 + [""] + ["z"] * 9
    rows = [(i * 3, dice.choice(["a", None]), lang, dice.choice([None, 5]), dice.choice(["", None, "ü 1", "x" * 9000]))
            for i, lang in enumerate(langs)]
    dice.shuffle(rows)
    kind = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(rows, kind).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    want = _expected(rows)
    found = queries.manifest_proofs(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    counts = {r[0]: r[3] for r in rows}
    for r in found:
        subroot, root, siblings = want[r.leaf]
        assert (r.subroot, r.root, r.proof_sha256) == (subroot, root, _sha(siblings))
        tampered = zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and counts[r.doc_id] is not None
        assert r.verified == (r.folded_root == root) == (not tampered)


def test_repeated_rows_null_keys_and_clashing_columns(spark):
    rows = [(None, "a", 1), (None, "a", 1), (4, "a", 2), (4, "a", 3), (1, None, 4)]
    leaves = spark.createDataFrame(rows, "place int, tree string, hash int").withColumn(
        "leaf", manifest.row_hash("place", "tree", "hash"))
    found = manifest.with_proofs(leaves, "tree", "place")
    assert sorted(map(str, found.select("row.place", "row.tree", "row.hash").collect())) == sorted(
        map(str, leaves.select("place", "tree", "hash").collect()))
    assert found.where(manifest.folded(F.col("row.leaf"), F.col("proof")) != F.col("root")).isEmpty()
    assert found.select("root").distinct().count() == 1


def test_an_empty_table_has_no_proofs(spark):
    leaves = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert manifest.with_proofs(leaves, "lang", "doc_id").isEmpty()
