"""Distributed connected components for graphs of any size.

Each task first contracts its local edges into stars. Each iteration then points nodes at their parents'
smallest parents and merges stars that share a node, following Kiveris et al. (2014),
"Connected Components in MapReduce and Beyond", until the whole graph is a star forest.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions import exprs
from frostline.llm import skew
from frostline.llm.batches import rebatch
from frostline.storage import ScratchSpace

# Number of edges a task contracts per batch.
BATCH_EDGES = 500_000


def connected_components(
    edges_df: DataFrame,
    nodes_df: DataFrame,
    scratch: ScratchSpace,
    batch: int = BATCH_EDGES,
) -> DataFrame:
    """Add a ``component`` column to ``nodes_df``: the minimum ``first`` in each node's connected component.

    ``nodes_df`` must be materialised and have a unique ``serial``; ``edges_df`` connects serials ``a`` and ``b``.
    The minimum serial in the component is also added, as ``root``.
    """
    forest_df = _build_star_forest(edges_df, scratch, batch).toDF("serial", "root")
    rooted_df = nodes_df.join(forest_df, "serial", "left").withColumn(
        "root", F.coalesce("root", "serial")
    )
    components_df = scratch.store(
        rooted_df.groupBy("root").agg(
            *exprs("min(first) AS component", "count(*) AS load")
        )
    )
    return skew.skew_join(
        rooted_df, components_df.drop("load"), ["root"], "serial", components_df
    )


def find_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component. Node ids are zero-based."""
    roots = np.arange(n_nodes)
    while left.size:
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _build_star_forest(
    input_edges_df: DataFrame, scratch: ScratchSpace, batch: int
) -> DataFrame:
    """Return ``child, parent`` rows mapping each non-root node to its root, the smallest node in its component."""

    def contract_to_stars(df: DataFrame, group_key: str | None) -> DataFrame:
        def contract_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in rebatch(batches, batch, group_key):
                nodes, endpoints = np.unique(
                    [table["child"].to_numpy(), table["parent"].to_numpy()],
                    return_inverse=True,
                )
                parents = nodes[
                    find_local_components(len(nodes), *endpoints.reshape(2, -1))
                ]
                yield pa.record_batch(
                    {
                        "child": nodes[parents != nodes],
                        "parent": parents[parents != nodes],
                    }
                )

        return scratch.store(
            df.mapInArrow(contract_partition, "child long, parent long")
        )

    # After this step each child has at most one parent per batch, so grouping by child is not skewed.
    edges_df = contract_to_stars(
        input_edges_df.selectExpr("a AS child", "b AS parent"), group_key=None
    )
    while True:
        endpoints_df = edges_df.selectExpr(
            "stack(2, child, parent, parent, NULL) AS (node, above)"
        )
        node_stats_df = endpoints_df.groupBy("node").agg(
            *exprs("min(above) AS above", "count(above) AS n_above", "count(*) AS load")
        )
        if not node_stats_df.filter("n_above > 0 AND load > 1").count():
            return edges_df
        reparented_df = skew.skew_join(
            edges_df,
            node_stats_df.withColumnRenamed("node", "parent"),
            ["parent"],
            "child",
        )
        reparented_df = reparented_df.selectExpr(
            "child", "least(parent, above) AS parent"
        )
        edges_df = contract_to_stars(
            reparented_df.repartition("child").sortWithinPartitions("child"),
            group_key="child",
        )
