"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.store import staged


def _are_stars(links: DataFrame) -> bool:
    """Whether each ``id`` has one link, and that leads to a node without any."""
    ends = links.select("id", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(links.select(F.col("to").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1").count() == 0


def component_of(links: DataFrame) -> DataFrame:
    """Per linked ``id`` the smallest id of its component, from links (``a``, ``b``).

    Links are bent towards smaller ids in turns until every component is a
    star. In the first half of a turn each node tells its larger neighbours the
    smallest id it knows, in the second half its smaller ones. The number of
    turns grows with the logarithm of the longest chain of links. A node's
    neighbours are never gathered in one place. Ids without links don't appear,
    nor does the smallest id of a component.
    """
    links = staged(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).filter("id != to").distinct(), "links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("to").alias("id"), F.col("id").alias("to")))
        smallest = both.groupBy("id").agg(F.min("to").alias("least"))
        links = both.join(smallest, "id").filter("to > id").select(F.col("to").alias("id"), F.least("id", "least").alias("to")).distinct()
        smallest = links.groupBy("id").agg(F.min("to").alias("least"))
        told = links.join(smallest, "id")
        links = told.select("id", F.col("least").alias("to")).unionByName(told.filter("to != least").select(F.col("to").alias("id"), F.col("least").alias("to")))
        links = staged(links.distinct(), "links")
    return links.select("id", F.col("to").alias("component_id"))
