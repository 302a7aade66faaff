"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and the number of iterations grows with the logarithm of a component's size rather than
with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.operators.skew import lowest, with_group_aggregates
from ladderlog.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum id in its connected component.

    `edge_list` holds undirected edges as two id columns. Root nodes have no output row of their own.
    """
    id_columns = edge_list.columns
    edges = edge_list.select(
        F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias("neighbour")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("neighbour")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("neighbour", "root")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    # Salt the join to handle skew: a giant component's root becomes adjacent to nearly every node.
    return with_group_aggregates(
        edges, ["node"], spread_by="neighbour", lowest=lowest("neighbour")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter(
        F.col("neighbour") > F.col("node")
    )
    return (
        larger_neighbours.select("neighbour", F.least("node", "lowest"))
        .toDF(*edges.columns)
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    is_min_neighbour = F.col("neighbour") == F.col("lowest")
    source_node = F.when(is_min_neighbour, F.col("node")).otherwise(F.col("neighbour"))
    return (
        _with_min_neighbour(edges)
        .select(source_node, "lowest")
        .toDF(*edges.columns)
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("neighbour", "node")).alias("is_higher", "id")
    )
    not_converged = (F.max("is_higher") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
