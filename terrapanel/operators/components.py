"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame

from terrapanel.frames import join_null_safe
from terrapanel.functions.quoting import to_columns
from terrapanel.sources.folders import ScratchFolder, get_shared_folder


def smallest_connected(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected edges ``(a, b)`` to the smallest node in its component, as ``(node, root)``.

    Root nodes have no row of their own. The iteration count grows with the logarithm of the longest path. Each step
    uses a ``min`` aggregate and a join rather than collecting adjacency lists, so high-degree nodes are safe.
    """
    shared_folder = get_shared_folder(edges.sparkSession)
    current_folder = ScratchFolder(shared_folder, "links")
    directed_edges = current_folder.hold(_orient_edges(edges))
    while not _has_converged(directed_edges):
        previous_folder = current_folder
        current_folder = ScratchFolder(shared_folder, "links")
        directed_edges = current_folder.hold(_small_star(_large_star(directed_edges)))
        previous_folder.remove()
    return directed_edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*to_columns("min(root) AS smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's smallest neighbor, if that is smaller than the root."""
    min_neighbors = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined_df = join_null_safe(edges, min_neighbors, ["root"], "left")
    return joined_df.selectExpr("node", "coalesce(smallest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the smallest of those roots."""
    joined_df = join_null_safe(edges, _min_root_per_node(edges), ["node"])
    return _orient_edges(
        joined_df.selectExpr("IF(root = smallest, node, root) AS a", "smallest AS b")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    return (
        edges.selectExpr("stack(2, node, TRUE, root, FALSE) AS (label, has_root)")
        .groupBy("label")
        .agg(*to_columns("bool_or(has_root) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
