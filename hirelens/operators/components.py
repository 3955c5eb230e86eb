"""Connected components of links between records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import fresh_dir, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked to directly or through others.

    ``links`` has two columns of one type; NULLs link nothing, and records
    without a link to another are not returned.

    Links are turned into stars around ever smaller nodes: every node hands
    its larger neighbours to its smallest one, then its smaller neighbours.
    The number of rounds grows with the logarithm of the longest chain.  A node
    with very many links is only aggregated and joined, never gathered.
    """
    spark = links.sparkSession
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = materialize(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
                        .distinct(), fresh_dir(spark, "components"))
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        larger = edges.select(F.col("to").alias("node"), F.col("node").alias("to")).join(least, "node").select(
            F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").where("to != least").select(F.col("to").alias("node"),
                                                                         F.col("least").alias("to"))
        edges = materialize(least.select("node", F.col("least").alias("to")).unionByName(smaller).distinct(),
                            fresh_dir(spark, "components"))
        # Stars stay as they are from one round to the next.
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if before == state:
            break
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.withColumnRenamed("to", "component").unionByName(roots)
