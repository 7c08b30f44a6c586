"""Byte-level BPE in chunks against the tokenizer's own encoding of whole texts. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from solelake.llm import byte_bpe, queries

ODD = ["it's", "we'll", "'re", "'", "''s", " ", "  ", "\n\n ", "\t", "né", "漢字", "🙂", "é", "12", "1", "!?", " x", "a", " ", " "]


@pytest.fixture(scope="module")
def own():
    return byte_bpe.encoder(byte_bpe.ranks_file()).bpe


@pytest.mark.parametrize(("chunk", "overlap"), [(5, 4), (11, 6), (40, 25), (32_000, 1_000)])
def test_chunks_give_the_ids_of_the_whole_text(spark, documents, odd_rows, own, chunk, overlap):
    dice = random.Random(chunk)
    rows = odd_rows[-12:] if chunk > 1000 else [r for r in odd_rows if len(r[1] or "") < 300]
    rows = rows + [(200 + i, "".join(dice.choices(ODD, k=dice.randint(1, 60)))) for i in range(150)]
    rows += [(500, "x" * 300 + " y"), (501, " " * 200 + "z"), (502, "a b " * 50)]
    tokens = byte_bpe.encode(documents(rows).repartition(3), byte_bpe.ranks_file(), chunk, overlap)
    found = byte_bpe.decode(tokens, byte_bpe.ranks_file()).collect()
    assert sorted((str(r.doc_id), list(r.ids)) for r in found) == sorted(
        (str(i), own.encode_ordinary(text or "")) for i, text in rows)
    assert sorted((str(r.doc_id), bytes(r.bytes)) for r in found) == sorted((str(i), (text or "").encode()) for i, text in rows)


def test_digests_of_tokens_and_text(spark, documents, tmp_path, own):
    documents([(1, "It's 12 o'clock."), (2, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.byte_tokens(spark, str(tmp_path)).collect()}
    ids = own.encode_ordinary("It's 12 o'clock.")
    assert found[1].n_tokens == len(ids)
    assert found[1].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert found[1].decoded_sha256 == hashlib.sha256(b"It's 12 o'clock.").hexdigest()
    assert (found[2].n_tokens, found[2].ids_sha256) == (0, hashlib.sha256(b"").hexdigest())


def test_an_empty_table_has_no_tokens(spark, documents):
    assert byte_bpe.encode(documents([]), byte_bpe.ranks_file()).isEmpty()
