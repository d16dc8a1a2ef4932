"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiplens.llm.frames import stored

#: Each round writes so many files at most, and one more for so many links; a small graph is not scattered over all partitions.
FILES, LINKS_PER_FILE = 16, 1_000_000


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, are linked to the smallest node it sees."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("lowest")).withColumn("lowest", F.least("node", "lowest"))
    larger = (both.where("other > node").join(lowest, "node")
              .select(F.col("other").alias("high"), F.col("lowest").alias("low")).distinct())
    lowest = larger.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = (larger.join(lowest, "high").where("low <> lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low")))
    return lowest.toDF("high", "low").unionByName(moved).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node that has a smaller one in its component.

    ``links`` has two long columns, in either order of size.  Links of a node
    with itself and links with a null are ignored.  A node with very many links
    is only ever summed up or joined, never gathered in one place.
    """
    first, second = links.columns
    links = stored(links.where(F.col(first) != F.col(second))
                   .select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low")).distinct(), "links")
    digest = (F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)")))
    before = links.agg(*digest).first()
    while before[0]:
        links = stored(_towards_smallest(links).coalesce(FILES + before[0] // LINKS_PER_FILE), "links")
        after = links.agg(*digest).first()
        if after == before:
            break
        before = after
    return links.toDF("node", "root")
