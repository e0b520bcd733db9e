"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.steps import aggregate_by_key, materialize
from farehouse.sources.location import Location


def connected_components(
    pairs_df: DataFrame, work_dir: Location | None = None
) -> DataFrame:
    """Label each `node` in a two-column edge list with `component`, its minimum connected node.

    The minimum node of each component is omitted from the output. Every step is a partial
    aggregation or a join that Spark can split, so skew from high-degree nodes does not overload a
    task. Intermediate results are materialized in `work_dir`.
    """
    node_cols = pairs_df.columns
    edges = pairs_df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("parent")
    )
    edges = materialize(edges.filter("node != parent").distinct(), work_dir)
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)), work_dir)
    return edges.withColumnRenamed("parent", "component")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, "node", F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    grandparents_df = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = edges.join(grandparents_df, "parent", "left")
    return joined_df.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = edges.join(_get_min_parents(edges), "node")
    return joined_df.select(
        child.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, up, down)"
    )
    counts_df = endpoints_df.groupBy("node").agg(
        (F.sum("up") + F.max("down")).alias("ties")
    )
    return counts_df.filter("ties > 1").count() == 0
