"""Connected components of a graph stored as an edge list of ``node`` and ``neighbour``."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from pennantry.operators.skew import join_group_values
from pennantry.runtime import materialize_as_table


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node in ``range(n_nodes)`` to the minimum id reachable via ``src``-``dst`` edges."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root[root] != root).any():
            root = root[root]
    return root


def contract_to_stars(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Alternate large-star and small-star steps (Kiveris et al., 2014) until convergence.

    Edges must point from the higher node id to the lower one, and end up pointing at the minimum
    id of their ``component``. The number of iterations is logarithmic in the component size.
    The ``graph_keys`` columns identify independent graphs.
    """
    while True:
        edges = materialize_as_table(
            _small_star(_large_star(edges, graph_keys), graph_keys)
        )
        if edges.where("moved").isEmpty():
            return edges.select(
                *graph_keys, "node", col("neighbour").alias("component")
            )


def _find_min_neighbours(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*graph_keys, "node").agg(F.min("neighbour").alias("lowest"))


def _large_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges, graph_keys).withColumnRenamed(
        "node", "neighbour"
    )
    return join_group_values(
        edges, min_neighbours, [*graph_keys, "neighbour"], "left"
    ).select(
        *graph_keys,
        "node",
        coalesce("lowest", "neighbour").alias("neighbour"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum of them."""
    is_rewired = col("neighbour") != col("lowest")
    return (
        join_group_values(
            edges, _find_min_neighbours(edges, graph_keys), [*graph_keys, "node"]
        )
        .groupBy(
            *graph_keys,
            when(is_rewired, col("neighbour")).otherwise(col("node")).alias("node"),
            col("lowest").alias("neighbour"),
        )
        .agg(bool_or(col("moved") | is_rewired).alias("moved"))
    )
