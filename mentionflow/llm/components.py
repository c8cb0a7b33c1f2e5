"""Connected components of a graph of links, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, component).

    ``links`` has two columns of ids. Links are rewired to ever smaller
    neighbours until every node points at its component's smallest one; the
    number of passes grows with the logarithm of the longest chain. Nodes that
    are their own component, and nodes without links, are left out.
    """
    one, two = links.columns
    edges = saved(links.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"))
                  .where("a <> b").distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        outer = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = (outer.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(lowest.withColumnRenamed("m", "b")).distinct())
        edges = saved(inner, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
