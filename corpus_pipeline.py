"""From raw documents to packed training sequences, stage by stage.

Each stage works on what the one before it kept. Its result is written as
Parquet and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solelake.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from solelake.llm.encoding import tokenizer_file
from solelake.llm.queries import SMOOTHING
from solelake.llm.storage import packed, unpacked, written

TOXIC_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that are more likely toxic than not; the model learns from the ``labels`` table."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit(toxicity.labelled_texts(docs, labels))
    scored = toxicity.score(docs.select(*packed(docs, "document", apart=("text",))), model)
    return scored.where(f"score < {TOXIC_SCORE}").select(
        *unpacked(docs.columns, "document", apart=("text",)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each different text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One epoch, shuffled, in which large sources have a smaller share."""
    own = ("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs.select(*packed(docs, "document", apart=own)), mixing.smoothed_weights(docs, SMOOTHING))
    return mixed.select(*unpacked(docs.columns, "document", apart=own))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in 4096-token sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
