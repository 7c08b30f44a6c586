"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from solelake.llm.storage import written


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` (a > b) moved towards the smallest nodes; no two nodes become connected or disconnected.

    First every link's lower end moves to that node's own smallest neighbour,
    then all lower ends of a node are tied to the smallest of them.
    """
    lowest = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("lower"))
    raised = links.join(lowest, "b", "left").select("a", F.coalesce("lower", "b").alias("b"))
    least = F.min("b").over(Window.partitionBy("a"))
    return (raised.withColumn("least", least).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a != b").distinct())


def tied_to_smallest(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes in ``links`` (a, b) that aren't the smallest of their component.

    ``component`` is that smallest node. Links are rewritten towards the
    smallest nodes until nothing changes, which takes about as many steps as
    the logarithm of the longest path.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        seen = Observation()
        links = written(links.observe(seen, F.count("*").alias("links"),
                                      F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hash")), "links")
        if seen.get == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = seen.get
        links = _to_smallest(links)


def with_smallest(tied: DataFrame) -> DataFrame:
    """``tied`` (node, component) as ``tied_to_smallest`` returns it, with a row for each component's smallest node too."""
    return tied.union(tied.select("component", "component").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b) that is linked to another; the component is its smallest node."""
    return with_smallest(tied_to_smallest(links))
