"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.rows import stored


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node that isn't the smallest of its component.

    ``links`` has two columns of one orderable type and may hold repeats and
    self-links.  Each round points the larger neighbours of every node at its
    smallest neighbour, then the smaller ones, so long chains collapse in a
    logarithmic number of rounds.  Every round is a stored table: nothing is
    gathered on the driver, and a node with very many links is split by
    adaptive joins, whose inputs are plain scans.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    links = stored(links.where("node > root").distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = stored(both.groupBy("node").agg(F.min("root").alias("low")), "lowest")
        low = low.select("node", F.least("node", "low").alias("low"))
        larger = both.where("root > node").join(low, "node")
        larger = stored(larger.select(F.col("root").alias("node"), F.col("low").alias("root")).distinct(), "larger")
        low = stored(larger.groupBy("node").agg(F.min("root").alias("low")), "lowest")
        smaller = larger.join(low, "node").where("root > low")
        smaller = smaller.select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = stored(low.select("node", F.col("low").alias("root")).union(smaller).distinct(), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links
