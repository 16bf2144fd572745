"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from creditmart.llm.scratch import Materializer


def find_connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    Each input edge must point from a `node` to a smaller `root`. The number of iterations is
    logarithmic in the component size, and no step collects a node's full adjacency list.
    """
    edges = store(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, store), store)
    return edges


def _large_star(edges: DataFrame, store: Materializer) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = store(edges.groupBy("node").agg(F.min("root")).toDF("root", "least"))
    joined = edges.join(min_roots, "root", "left")
    return store(
        joined.select("node", coalesce("least", "root").alias("root")).distinct()
    )


def _small_star(edges: DataFrame, store: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_roots = store(edges.groupBy("node").agg(F.min("root").alias("least")))
    joined = edges.join(min_roots, "node").filter(col("root") > col("least"))
    return store(
        min_roots.union(joined.select("root", "least")).toDF("node", "root").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root points to another root."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return not degrees.filter((col("has_root") == 1) & (col("n") > 1)).count()
