"""Mixing sources to target weights by Poisson replication.

Each document is repeated as often as a Poisson variable says whose mean is its
source's repetition rate: target share / actual share, times the number of
epochs. The variable is the inverse of the Poisson distribution at a number
from 0 to 1 that a seeded hash of the document gives, so a rerun repeats the
same documents equally often, on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solelake.llm.storage import packed, unpacked, written


def unit_hash(*columns: Column | str, seed: int) -> Column:
    """A number from 0 to below 1 that depends on ``seed`` and the columns only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def smoothed_weights(docs: DataFrame, power: float) -> DataFrame:
    """(source, weight): each source's number of characters to ``power``; below 1, small sources gain."""
    return docs.groupBy("source").agg(F.pow(F.sum(F.coalesce(F.length("text"), F.lit(0))), F.lit(power)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """(source, rate): the mean number of copies that gives each source its share of all characters.

    Sources that ``weights`` lacks, and those with a null, zero or negative
    weight, get rate 0. A null source is a source like any other. A source
    whose texts are all empty gets rate 0, too: no repetition gives it a share.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    wanted = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
    both = (sizes.alias("s").join(wanted.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
            .where("size > 0").select("s.source", "size", "weight"))
    total = sizes.agg(F.sum("size").alias("all_size")).crossJoin(both.agg(F.sum("weight").alias("all_weight")))
    return both.crossJoin(total).select(  # total is one row
        "source", (F.lit(epochs) * F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2, ..., far enough that what is left is below 1e-15."""
    upto = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    log_mass = F.transform(F.sequence(F.lit(1), upto), lambda k: F.log(rate) - F.log(k.cast("double")))
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))
    return F.aggregate(log_mass, start, lambda acc, x: F.struct(
        (acc["log_p"] + x).alias("log_p"),
        F.concat(acc["steps"], F.array(F.element_at(acc["steps"], -1) + F.exp(acc["log_p"] + x))).alias("steps")),
        lambda acc: acc["steps"])


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated by its source's rate, in an order that mixes all sources.

    Adds ``copy`` (from 0) and ``repetition_rate``. Rows are told apart by
    doc_id and text; identical rows are repeated equally often. An empty table
    stays empty. Columns of ``docs`` with the added names are replaced.
    """
    rates = written(repetition_rates(docs, weights, epochs).where("rate > 0")
                    .select(F.col("source").alias("rated"), "rate", poisson_steps(F.col("rate")).alias("steps")), "rates")
    own = [c for c in docs.columns if c not in ("copy", "repetition_rate")]
    rows = docs.select(*packed(docs), F.col("source").alias("own_source"), F.xxhash64("text").alias("content"),
                       F.col("doc_id").alias("id"))
    u = unit_hash("id", "content", seed=seed)
    copies = (rows.join(rates, F.col("own_source").eqNullSafe(F.col("rated")))
              .withColumn("many", F.size(F.filter("steps", lambda step: step <= u))).where("many > 0")
              .select("row", "id", "content", "rate", F.explode(F.sequence(F.lit(0), F.col("many") - 1)).alias("number")))
    place = F.xxhash64(F.lit(seed + 1), "id", "number", "content")
    return (copies.select("row", "number", "rate", place.alias("place")).repartition("place").sortWithinPartitions("place")
            .select(*unpacked(own), F.col("number").alias("copy"), F.col("rate").alias("repetition_rate")))
