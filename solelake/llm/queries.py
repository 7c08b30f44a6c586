"""One job per corpus operator over a folder of tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solelake.llm import (
    byte_bpe, exact_dedup, importance, language_model, manifest, mixing, near_dedup,
    packed_ids, packing, prefix_trie, token_rollup, toxicity, vector_search,
)
from solelake.llm.encoding import tokenizer_file
from solelake.llm.storage import shared_path, written

SMOOTHING = 0.7
KEPT_SHARE = 0.8
TARGET_DOCUMENTS = 20_000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the row that stays of all equal texts, and how many there are."""
    return exact_dedup.find_copies(_table(spark, tables_dir, "documents"))


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids bit-packed, and index them from the files."""
    folder = shared_path(spark, "token-ids")
    packed_ids.write_ids(_table(spark, tables_dir, "documents"), tokenizer_file(), folder)
    return packed_ids.document_index(spark, folder)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One epoch of the corpus with source sizes smoothed, so that large sources count less."""
    docs = _table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, mixing.smoothed_weights(docs, SMOOTHING))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, each with its place in a 4096-token sequence."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how likely its text is toxic, from a model fitted to labelled documents."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit(toxicity.labelled_texts(docs, _table(spark, tables_dir, "labels")))
    return toxicity.score(docs.select("doc_id", toxicity.held_out().alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its group of near-duplicates and how many documents that has."""
    return near_dedup.near_copies(_table(spark, tables_dir, "documents")).drop("text_key")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four fifths of all documents that look most like those labelled as good."""
    good = (_table(spark, tables_dir, "labels").where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS))
    return importance.resample(_table(spark, tables_dir, "documents"), good, KEPT_SHARE)


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, from a rollup that follows all changes.

    Two thirds of the documents come first, half of these as drafts that hold
    the first half of the text. The drafts are then revised, in a batch that is
    committed twice; the others of the first batch are deleted, and
    inserted again together with the rest.
    """
    docs, version = _table(spark, tables_dir, "documents"), "word_bpe_49k"
    third = F.pmod(F.xxhash64("doc_id"), F.lit(3))
    halves = docs.where(third == 1).withColumn("text", F.left("text", F.floor(F.length("text") / 2).cast("int")))
    drafts = written(token_rollup.token_counts(halves, tokenizer_file(), version), "draft-counts")
    counts = written(token_rollup.token_counts(docs, tokenizer_file(), version), "token-counts")
    first, revised, last = (counts.where(third == k) for k in range(3))
    rollup = token_rollup.TokenRollup(spark, shared_path(spark, "token-totals"))
    rollup.commit(0, token_rollup.inserts(first.unionByName(drafts)))
    for _ in range(2):
        rollup.commit(1, token_rollup.revisions(drafts, revised))
    rollup.commit(2, token_rollup.deletes(first))
    rollup.commit(3, token_rollup.inserts(first.unionByName(last)))
    return rollup.totals()


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its probability under word frequencies and under the hidden Markov model."""
    return language_model.score_all(_table(spark, tables_dir, "documents"))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its proof in the corpus manifest, and whether its row as delivered passes.

    Delivery is simulated: a seventh of all documents arrive with a character count that is one too high.
    """
    docs = _table(spark, tables_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select("doc_id", "lang", manifest.row_hash("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
                         F.when(changed, manifest.row_hash("doc_id", "source", "lang", F.col("n_chars") + 1, "text"))
                         .alias("changed_leaf"))
    proven = manifest.with_proofs(leaves, "lang", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda pair: F.concat(pair["left"], pair["right"])), "")
    arrived = F.coalesce("row.changed_leaf", "row.leaf")
    return proven.select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         manifest.folded(arrived, F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every different beginning of the conversations, as the nodes of a trie.

    Conversations are rebuilt as edited ones look: up to three first turns are those of the first of each twenty.
    """
    conv_id = F.col("conv_id")
    return prefix_trie.prefix_trie(_table(spark, tables_dir, "conversations"), source=conv_id - conv_id % 20,
                                   head=F.crc32(conv_id.cast("string")) % 4, longest_head=3)


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: digests of its byte-level BPE tokens, and of the text that these decode to."""
    ranks = byte_bpe.ranks_file()
    tokens = byte_bpe.decode(byte_bpe.encode(_table(spark, tables_dir, "documents"), ranks), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                         F.sha2("bytes", 256).alias("decoded_sha256"))
