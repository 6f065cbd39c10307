"""Connected components over a DataFrame of edges between 64-bit node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.skew import salted_join
from basketcast.sources.scratch import materialize

LINKS = "node bigint, root bigint"


class UnionFind:
    """Union-find over the nodes in a single task. Nodes are referenced by their index in `values`."""

    def __init__(self, values: np.ndarray):
        self._nodes, self._node_at = np.unique(values, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        left = self._node_at[left]
        right = self._node_at[right]
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to the smallest node in its component.

        This preserves the components while using fewer edges than nodes.
        """
        roots = self._nodes[self._roots]
        return pa.record_batch({"node": self._nodes, "root": roots}).filter(
            pa.array(roots != self._nodes)
        )


def connected_components(edges_df: DataFrame, chunk_size: int = 1_000_000) -> DataFrame:
    """Return (node, root) for each non-root node, where `root` is the smallest node in its component.

    Every row of `edges_df` must have `node > root`. Two steps alternate, as in Kiveris et al.,
    "Connected Components in MapReduce and Beyond": tasks contract chunks of about `chunk_size` edges into
    star graphs, then each edge is redirected to its root's parent. No task needs to hold an entire component.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_by_node(batches, chunk_size):
            union_find = UnionFind(
                np.concatenate([chunk["node"].to_numpy(), chunk["root"].to_numpy()])
            )
            union_find.link(*np.arange(2 * len(chunk)).reshape(2, -1))
            yield union_find.stars()

    while True:
        edges_df = materialize(
            edges_df.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(contract_partition, LINKS)
        )
        unconverged_df = materialize(_find_unconverged_nodes(edges_df))
        if unconverged_df.isEmpty():
            return edges_df
        joined_df = salted_join(
            edges_df, unconverged_df, "root", "n_children", "node", "left"
        )
        edges_df = joined_df.select("node", F.coalesce("parent", "root").alias("root"))


def _chunk_by_node(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Rebatch edges sorted by node into tables of about `chunk_size` rows, keeping each node's edges together."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= chunk_size:
            table = pa.Table.from_batches(buffer)
            nodes = table["node"].to_numpy()
            split_idx = np.searchsorted(nodes, nodes[-1])
            yield table.slice(0, split_idx)
            buffer = table.slice(split_idx).to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return (root, parent, n_children) for nodes with multiple parents, or with both a parent and children."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, root, root, CAST(NULL AS BIGINT)) AS (root, parent)"
    )
    nodes_df = endpoints_df.groupBy("root").agg(
        F.min("parent").alias("parent"),
        F.count("parent").alias("n_parents"),
        F.count_if(F.isnull("parent")).alias("n_children"),
    )
    return nodes_df.filter("n_parents > 1 OR n_parents = 1 AND n_children > 0").drop(
        "n_parents"
    )
