"""Connected components of a graph of bigint ids.

Implements the alternating large-star and small-star contraction of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations grows logarithmically rather
than linearly with path length, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from starkiln.operators.joins import Lookup
from starkiln.sources.folders import truncate_lineage


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one (``node``, ``root``) row for each id that is connected to a smaller id.

    ``root`` is the smallest id in the node's component. Roots and isolated ids have no row.
    """
    contracted_edges = truncate_lineage(
        _contract_within_partitions(_orient_edges(edges, src_col, dst_col))
    )
    while not _is_star_forest(contracted_edges):
        contracted_edges = _small_star(_large_star(contracted_edges))
    return contracted_edges


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``root``, dropping self-loops and duplicates."""
    oriented_edges = edges.select(
        greatest(src_col, dst_col), least(src_col, dst_col)
    ).toDF("node", "root")
    return oriented_edges.where("node <> root").distinct()


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return truncate_lineage(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's lowest neighbour, if the target has a smaller one."""
    neighbour_lookup = Lookup(
        _lowest_neighbours(edges).withColumnRenamed("node", "root"), on="root"
    )
    redirected_edges = neighbour_lookup.attach(edges).select(
        "node", coalesce("lowest", "root").alias("root")
    )
    return truncate_lineage(redirected_edges)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the lowest id among them."""
    lowest_neighbours = _lowest_neighbours(edges)
    neighbour_edges = (
        Lookup(lowest_neighbours, on="node").attach(edges).select("root", "lowest")
    )
    return truncate_lineage(
        _orient_edges(lowest_neighbours.union(neighbour_edges), "node", "lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every ``node`` has exactly one outgoing edge and every ``root`` has none."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, outgoing)")
    node_status = endpoints.groupBy("id").agg(
        expr("bool_or(outgoing) AND count(*) > 1 AS unsettled")
    )
    return node_status.where("unsettled").isEmpty()


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract components locally in each partition to reduce the number of global iterations."""

    def contract_partition(batches):
        import numpy as np
        import pyarrow as pa

        edge_arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not edge_arrays:
            return
        ids, endpoints = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(ids))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
        non_root_mask = ids != ids[root]
        yield pa.record_batch(
            [ids[non_root_mask], ids[root][non_root_mask]], names=["node", "root"]
        )

    return edges.mapInArrow(contract_partition, "node bigint, root bigint")
