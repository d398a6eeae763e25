"""Union-find (connected components) over an edge table, in pure Spark SQL.

Every edge points from a larger node to a smaller parent. Each iteration runs a *union* step, which merges a node's
parents under the smallest one, then *path compression*, which points nodes at their grandparents. These are the
small-star and large-star steps of Kiveris et al. (2014): the edge count never grows, and the iteration count is
logarithmic in practice. Both steps use a min with map-side aggregation and a join that splits hot keys, so no task has
to hold an entire component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from stationflow.operators.joins import look_up
from stationflow.sources.workspace import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` rows for the undirected ``edges (a, b)``.

    The root is the smallest node in its connected component and has no row of its own.
    """
    pointers = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"),
        least("a", "b").alias("parent"),
        lit(True).alias("moved"),
    )
    pointers = materialize(pointers, "links")
    while not pointers.filter("moved").isEmpty():
        pointers = materialize(_compress_paths(_union_step(pointers)), "links")
    return pointers.select("node", col("parent").alias("root"))


def with_root(
    df: DataFrame, roots: DataFrame, node: str = "node", root: str = "root"
) -> DataFrame:
    """Add the root of each row's ``node``, defaulting to the node itself if it has no match in ``roots``."""
    joined = look_up(
        df, roots.select(col("node").alias(node), col("root").alias(root)), node, "left"
    )
    return joined.withColumn(root, coalesce(root, node))


def _union_step(pointers: DataFrame) -> DataFrame:
    min_parents = pointers.groupBy("node").agg(F.min("parent").alias("least"))
    changed = col("parent") != col("least")
    return look_up(pointers, min_parents, "node").select(
        when(changed, col("parent")).otherwise(col("node")).alias("node"),
        col("least").alias("parent"),
        changed.alias("moved"),
    )


def _compress_paths(pointers: DataFrame) -> DataFrame:
    grandparents = (
        pointers.groupBy("node")
        .agg(F.min("parent").alias("grandparent"))
        .withColumnRenamed("node", "parent")
    )
    return (
        look_up(pointers, grandparents, "parent", "left")
        .groupBy("node", coalesce("grandparent", "parent").alias("parent"))
        .agg(bool_or(col("moved") | col("grandparent").isNotNull()).alias("moved"))
    )
