"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.session import scratch_path


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _least_neighbours(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Join each edge with the least neighbour of its source, or the source itself if that is less.

    The minima are written first, so the join shuffles both sides and a node
    with very many edges can be split across tasks.
    """
    least = edges.groupBy("source").agg(F.min("target").alias("least"))
    least = _written(spark, least.select("source", F.least("source", "least").alias("least")), "component-minima")
    return edges.join(least, "source")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links``, whose first two columns name linked nodes.

    The component is named by its least node. Each round points neighbours at the
    least node around them, first across larger neighbours, then across smaller
    ones, so the number of rounds grows with the logarithm of the longest chain.
    Links with a null end are ignored; a link of a node to itself only names it.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    pairs = links.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("source"), F.least(a, b).alias("target"))
    pairs = _written(spark, pairs.distinct(), "component-links")
    edges, before = pairs.where("source <> target"), None
    while True:
        both = edges.unionByName(edges.select(F.col("target").alias("source"), F.col("source").alias("target")))
        large = _least_neighbours(spark, both).where("target > source")
        large = large.select(F.col("target").alias("source"), F.col("least").alias("target")).distinct()
        large = _written(spark, large, "component-large")
        small = _least_neighbours(spark, large)
        small = small.select("source", F.col("least").alias("target")).union(small.select("target", "least"))
        edges = _written(spark, small.where("source <> target").distinct(), "component-small")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("source", "target").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = pairs.select(F.col("source").alias("node")).union(pairs.select("target")).distinct()
    labels = edges.withColumnRenamed("source", "node")
    return nodes.join(labels, "node", "left").select("node", F.coalesce("target", "node").alias("component"))
