"""Connected components of a document graph."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least

from pennantry.operators.components import contract_to_stars, find_component_roots
from pennantry.runtime import materialize_as_table, rows_per_task


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the lowest reachable node, omitting the roots.

    The first two columns are the edge endpoints. Graphs that fit in one task are processed there;
    larger graphs use joins.
    """
    endpoint_cols = edges_df.columns[:2]
    edges_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("neighbour")
    )
    edges_df = materialize_as_table(edges_df.where(col("node") > col("neighbour")))
    if edges_df.count() > rows_per_task(edges_df.sparkSession):
        return contract_to_stars(edges_df)
    components_df = edges_df.coalesce(1).mapInPandas(
        _contract_partition, "node long, component long"
    )
    return materialize_as_table(components_df)


def _contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    edges = np.concatenate(
        [np.empty((0, 2), np.int64), *(batch.to_numpy() for batch in batches)]
    )
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *endpoint_indices.reshape(-1, 2).T)]
    yield pd.DataFrame({"node": nodes, "component": roots})[nodes != roots]
