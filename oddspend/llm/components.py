"""Connected components using the large-star/small-star algorithm (Kiveris et al.), suited to very large components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.operators.shards import salted_join
from oddspend.sources.scratch import checkpoint_to_parquet


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` in the edge list to `parent`, the smallest node in its component. Root nodes get no row.

    Adjacency lists are never collected, and the number of iterations grows logarithmically with component size.
    """
    edges = df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    while True:
        edges = checkpoint_to_parquet(
            _small_star(edges.where("node <> parent").distinct()), "edges"
        )
        if _is_star_forest(edges):
            return edges
        edges = _large_star(edges)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        edges.join(min_parents, "node")
        .select(child.alias("node"), F.col("smallest").alias("parent"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("smallest"))
        .withColumnRenamed("node", "parent")
    )
    joined = salted_join(edges, min_parents, ["parent"], "left")
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return not degrees.where("is_child = 1 AND degree > 1").count()
