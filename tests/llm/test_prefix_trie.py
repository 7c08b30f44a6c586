"""The conversation trie against one that is built from whole rebuilt conversations. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from solelake.llm import prefix_trie, queries

TURNS = "conv_id long, turn long, role string, text string"


def _expected(rows):
    own = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            own.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    own = {c: [t[1:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = {}, {}
    for c, turns in own.items():
        head = zlib.crc32(str(c).encode()) % 4
        built = (*own.get(c - c % 20, [])[:head], *turns[head:])
        ends.setdefault(built, []).append(c)
        for d in range(len(built) + 1):
            members.setdefault(built[:d], []).append(c)
    leaves, saved, children = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(convs) - 1) * words
            leaves[node[:d]] += not children[node]
    return sorted(
        (min(convs), len(node), str(min(members[node[:-1]]) if node else None), len(convs), children[node], leaves[node],
         saved[node], hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest())
        for node, convs in members.items())


def _found(df):
    return sorted((r.conv_id, r.depth, str(r.parent_conv_id), r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                   r.ends_sha256) for r in df.collect())


@pytest.mark.parametrize("step", [3, 10_000])
def test_nodes_equal_those_of_rebuilt_conversations(spark, tmp_path, monkeypatch, step):
    monkeypatch.setattr(prefix_trie, "STEP", step)
    dice = random.Random(step)
    rows = []
    for conv in [*range(0, 70), *range(105, 130)]:
        for turn in range(dice.choice([1, 2, 3, 4, 6])):
            rows.append((conv, turn, ["user", "assistant", None][turn % 3], dice.choice(["hello", "hello there you", "", None])))
    rows += [(71, None, "user", "first"), (71, 3, None, None), (None, 1, "user", "nobody"), rows[0], rows[0]]
    rows += [(33, turn, "user", f"a long one {turn % 7}") for turn in range(10, 400)]
    dice.shuffle(rows)
    spark.createDataFrame(rows, TURNS).repartition(4).write.parquet(f"{tmp_path}/conversations.parquet")
    assert _found(queries.conversation_trie(spark, str(tmp_path))) == _expected(rows)


def test_a_table_without_conversations_has_no_nodes(spark, tmp_path):
    spark.createDataFrame([], TURNS).write.parquet(f"{tmp_path}/conversations.parquet")
    assert queries.conversation_trie(spark, str(tmp_path)).isEmpty()
