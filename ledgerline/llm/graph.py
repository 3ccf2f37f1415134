"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for edges ``a``, ``b``.

    Every round first ties each node's larger neighbours to its smallest one, then
    its smaller neighbours, until each component is a star around its smallest
    node. The number of rounds grows with the logarithm of the graph's size. A
    node's neighbours are only ever reduced to their minimum, never gathered.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        tied = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = tied.groupBy("a").agg(F.min("b").alias("m"))
        below = tied.join(lowest, "a")
        links = stored(
            below.select("b", "m").where("b <> m").union(below.select("a", "m")).distinct().toDF("a", "b"), "links"
        )
        last, mark = mark, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == last:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
