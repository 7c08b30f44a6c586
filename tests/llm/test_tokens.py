"""Token ids, bit packing, sequence packing and token totals."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from solelake.llm import packed_ids, packing, queries, token_rollup
from solelake.llm.encoding import tokenizer_file
from solelake.llm.storage import shared_path


@pytest.fixture(scope="module")
def ids_of():
    own = Tokenizer.from_file(tokenizer_file())
    return lambda text: [*own.encode(text or "", add_special_tokens=False).ids, 1]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17, 32])
def test_bit_packing_round_trip_and_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000)
    data = packed_ids.pack(ids, bits)
    assert len(data) == -(-1000 // 64) * 8 * bits
    assert (packed_ids.unpack(data, bits, 0, 1000) == ids).all()
    assert (packed_ids.unpack(data, bits, 77, 431) == ids[77:431]).all()


def test_written_ids_read_back_as_the_tokenizer_gives_them(spark, documents, odd_rows, ids_of):
    folder = shared_path(spark, "ids")
    packed_ids.write_ids(documents(odd_rows).repartition(5), tokenizer_file(), folder)
    found = sorted(packed_ids.document_index(spark, folder).collect(), key=lambda r: r.start)
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in found) == sorted(
        (str(i), len(ids_of(t)), _crc(ids_of(t))) for i, t in odd_rows)
    known = [r.doc_id for r in found if r.doc_id is not None]
    assert known == sorted(known)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    some = next(r for r in found if r.doc_id == 104)
    text = dict(odd_rows)[104]
    assert packed_ids.read_range(spark, folder, some.start, some.start + some.n_tokens).tolist() == ids_of(text)


def test_packed_sequences_hold_every_token_once(spark, documents, odd_rows, ids_of):
    rows = packing.pack_documents(documents(odd_rows), tokenizer_file(), capacity=256).collect()
    want = []
    for i, text in odd_rows:
        ids = ids_of(text)
        want += [(str(i), k, s, len(ids[s:s + 256]), _crc(ids[s:s + 256])) for k, s in enumerate(range(0, len(ids), 256))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 256 + 1


def test_shortest_piece_makes_way_for_two_that_fit_better():
    assert packing.fill_sequences(np.array([6, 3, 2, 2]), 10)[0] == [6, 2, 2]
    assert packing.fill_sequences(np.array([], np.int64), 10) == []


def test_totals_follow_signed_changes_and_ignore_repeated_commits(spark, documents):
    path = tokenizer_file()
    old = token_rollup.token_counts(documents([(1, "one two", "a"), (2, "three", "b"), (3, None, None)]), path, "v1")
    new = token_rollup.token_counts(documents([(1, "one two three four", "a")]), path, "v1")
    rollup = token_rollup.TokenRollup(spark, shared_path(spark, "totals"))
    for _ in range(2):
        rollup.commit(0, token_rollup.inserts(old))
    rollup.commit(1, token_rollup.deletes(old.where("doc_id = 2")))
    rollup.commit(2, token_rollup.revisions(old.where("doc_id = 1"), new))
    assert {(r.source, r.documents, r.tokens) for r in rollup.totals().collect()} == {("a", 1, 4), (None, 1, 0)}
    rollup.commit(2, token_rollup.inserts(old.limit(0)))
    assert {(r.source, r.documents, r.tokens) for r in rollup.totals().collect()} == {("a", 1, 2), (None, 1, 0)}


def test_token_totals_follow_drafts_deletes_and_a_repeated_batch(spark, documents, odd_rows, ids_of, tmp_path, monkeypatch):
    documents(odd_rows).write.parquet(str(tmp_path / "documents.parquet"))
    commit, seen = token_rollup.TokenRollup.commit, []

    def noted(self, batch_id, changes):
        commit(self, batch_id, changes)
        seen.append((batch_id, sum(r.documents for r in self.totals().collect()), changes.where("documents < 0").count()))

    monkeypatch.setattr(token_rollup.TokenRollup, "commit", noted)
    found = queries.token_totals(spark, str(tmp_path)).collect()
    assert [(r.source, r.documents, r.tokens) for r in found] == [
        ("a", len(odd_rows), sum(len(ids_of(t)) - 1 for _, t in odd_rows))]
    assert [batch for batch, _, _ in seen] == [0, 1, 1, 2, 3]
    held, taken = [n for _, n, _ in seen], [n for _, _, n in seen]
    assert held[0] == held[1] == held[2] > held[3] == taken[1] and held[4] == len(odd_rows)
    assert taken[3] == held[0] - held[3] > 0
