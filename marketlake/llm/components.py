"""Connected groups of a graph whose links are a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import stored


def _pull_to_smallest(links: DataFrame, keep_smaller: bool) -> DataFrame:
    """Relink every node's larger (or smaller) neighbours to the smallest node it knows."""
    if keep_smaller:
        facing = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    else:
        facing = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = facing.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = facing.join(least, "a")
    moved = joined.where(F.col("b") != F.col("low")) if keep_smaller else joined.where("b > a")
    out = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if keep_smaller:
        out = out.union(least.select("a", F.col("low").alias("b")))
    return out.where("a != b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``id`` and ``smallest``: the smallest node reachable from each linked node.

    ``links`` has columns ``a`` and ``b``.  Nodes are relinked to their smallest
    neighbours, in turn among larger and among smaller ones, until every group
    is a star around its smallest node; the number of turns grows with the
    logarithm of the longest chain.  Each turn's links are written to the
    shared folder.  No links give an empty result.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        summary = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary[0] == 0 or summary == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("smallest"))
        state = summary
        links = stored(_pull_to_smallest(_pull_to_smallest(links, False), True), "links")
