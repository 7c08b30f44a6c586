"""Exact and near duplicates against brute force."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import duckdb
import numpy as np
import pyarrow as pa

from solelake.llm import exact_dedup, near_dedup
from solelake.llm.components import components


def _normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies_match_brute_force(spark, documents, odd_rows):
    rows = odd_rows + [(200 + i, "one  text\nwith many copies") for i in range(300)] + [(150, "one text with many copies")]
    groups = collections.defaultdict(list)
    for i, text in rows:
        groups[_normal(text)].append(i)
    want = sorted((str(i), str(min((x for x in groups[_normal(t)] if x is not None), default=None)),
                   len(groups[_normal(t)]), hashlib.sha256(_normal(t).encode()).hexdigest()) for i, t in rows)
    found = exact_dedup.find_copies(documents(rows).repartition(7)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == want
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_dropping_copies_keeps_columns_and_one_row_of_each_text(spark, documents, odd_rows):
    docs = documents(odd_rows + [(i, "same") for i in range(500, 900)]).withColumnRenamed("source", "_sha")
    out = exact_dedup.drop_copies(docs)
    assert out.columns == docs.columns
    rows = out.collect()
    assert len(rows) == len({_normal(t) for _, t in odd_rows} | {"same"})
    assert [r.doc_id for r in rows if r.text == "same"] == [500]


def test_exact_copies_match_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    got = exact_dedup.find_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    want = con.execute(exact_dedup.FIRST_COPY_SQL).fetchall()
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.select(columns).collect())) == sorted(want)


def test_empty_tables(spark, documents):
    none = documents([(1, "x")]).where("doc_id > 1")
    assert exact_dedup.find_copies(none).count() == 0
    assert exact_dedup.drop_copies(none).count() == 0
    assert near_dedup.near_copies(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(101, 100), (102, 101), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100, 102: 100}


def test_near_copies_match_all_pairs(spark, documents, odd_rows):
    dice = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    rows = list(odd_rows)
    for base in range(12):
        text = dice.choices(words, k=300)
        for copy in range(5):
            changed = list(text)
            for _ in range(copy * 2):
                changed[dice.randrange(300)] = "new" + str(dice.random())
            rows.append((1000 + base * 10 + copy, " ".join(changed)))
    docs = documents(rows)
    weights = near_dedup.WordWeights.learn(docs)
    texts = list(dict.fromkeys(t or "" for _, t in rows))
    group = {t: t for t in texts}

    def root(t):
        while group[t] != t:
            t = group[t]
        return t

    with_words = [t for t in texts if t.split()]
    for i, text in enumerate(with_words):
        others = with_words[:i]
        if others:
            near = near_dedup.weighted_jaccard(pa.array([text] * i), pa.array(others), weights) >= near_dedup.SIMILARITY
            for k in np.flatnonzero(near):
                group[root(text)] = root(others[k])
    ids = collections.defaultdict(list)
    for i, t in rows:
        ids[root(t or "")].append(i)
    want = sorted((str(i), str(min((x for x in ids[root(t or "")] if x is not None), default=None)),
                   len(ids[root(t or "")])) for i, t in rows)
    got = near_dedup.near_copies(docs)
    assert sorted((str(r.doc_id), str(r.group_id), r.group_size) for r in got.collect()) == want
    left = near_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.where("doc_id >= 1000").collect()} <= {1000 + 10 * b + c for b in range(12) for c in range(5)}


def test_one_bucket_with_more_groups_than_leaders(spark, documents):
    dice = random.Random(3)
    rows = []
    for group in range(60):
        text = dice.choices([f"w{i}" for i in range(5000)], k=200)
        rows += [(3 * group + copy, " ".join([*text[:-1], f"end{copy}"])) for copy in range(3)]
    docs = documents(rows)
    texts = docs.select(near_dedup.text_key().alias("key"), "text", "doc_id").cache()
    members = texts.selectExpr("key", "0 AS band", "1L AS bucket")
    found = near_dedup.linked_groups(members, texts, near_dedup.WordWeights.learn(docs), near_dedup.SIMILARITY)
    groups = collections.defaultdict(set)
    for r in found.join(texts, found.node == texts.key).collect():
        groups[bytes(r.component)].add(r.doc_id)
    assert sorted(map(sorted, groups.values())) == [[3 * g, 3 * g + 1, 3 * g + 2] for g in range(60)]
