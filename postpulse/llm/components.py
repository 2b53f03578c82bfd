"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import stored


def _shape(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; ``root`` is the smallest node of its component.

    ``links`` has two long columns ``high`` and ``low``, ``high`` the larger.  Each round
    hangs the larger neighbours of every node below its smallest neighbour, then does
    the same among the smaller neighbours, until the links form stars.  A hub's links
    are never gathered: minima are aggregated and joined back, so adaptive execution can
    split a hub over tasks.  Joins merge, so no table of links is broadcast through the
    driver.  Rounds grow with the logarithm of a component's diameter, and each is written
    to shared storage.  An empty table gives an empty table.
    """
    links = stored(links.select("high", "low").distinct(), "links")
    before = _shape(links)
    while before[0]:
        near = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = near.groupBy("node").agg(F.min("other").alias("least"))
        links = (near.join(least.hint("merge"), "node").where("other > node")
                 .select(F.col("other").alias("high"), F.least("least", "node").alias("low")).distinct())
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        links = (links.join(least.hint("merge"), "high").where("low <> least")
                 .select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .union(least.select("high", "least")).distinct())
        links = stored(links, "links")
        after = _shape(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
