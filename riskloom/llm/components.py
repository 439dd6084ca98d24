"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter. Each
iteration uses only min aggregations and salted joins, so a node's neighbours never have to be
collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from riskloom.operators.joins import join_many_to_one
from riskloom.storage import checkpointed


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `id` in a two-column edge list to its `component`, the smallest id connected to it.

    The smallest id of each component is omitted from the `id` column.
    """
    endpoints_df = pairs_df.toDF("a", "b").filter("a != b")
    edges_df = endpoints_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    edges_df = checkpointed(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpointed(_small_star(checkpointed(_large_star(edges_df))))
    return edges_df.toDF("id", "component")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    min_parents_df = _find_min_parents(edges_df).toDF("parent", "lowest")
    joined_df = join_many_to_one(edges_df, min_parents_df, "parent", "left")
    return joined_df.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    joined_df = join_many_to_one(edges_df, _find_min_parents(edges_df), "node")
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined_df.select(
        child.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _find_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    role_count = count_if("is_child") + F.max(~col("is_child")).cast("int")
    return (
        endpoints_df.groupBy("id")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )
