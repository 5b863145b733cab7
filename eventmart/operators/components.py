"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020). Each iteration labels every node with the nearby node that has the lowest random priority,
and relabels the edges accordingly. The resulting self-loops are dropped, so the graph only shrinks
and the expected number of iterations is logarithmic regardless of its diameter.

Here "nearby" is extended from direct neighbours to all nodes connected within one block of a
task's edges, which saves most of the iterations. Blocks are split by size, not by node, so a
high-degree node is distributed across many tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.joins import join_summaries, skew_join
from eventmart.session import IterationState, materialize

BLOCK_BYTES = 32 * 2**20


def connected_components(edges: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find the connected components of an undirected, two-column edge list.

    Returns one row per ``node`` that is connected to another node, with its ``component`` (the
    smallest node id in the component) and the component's ``size``.
    """
    edge_state = IterationState()
    edges = edge_state.advance(_deduplicate_edges(edges.toDF("a", "b")))
    label_mappings: list[DataFrame] = []
    while not label_mappings or not edges.isEmpty():
        labels = materialize(
            _local_component_labels(edges, len(label_mappings), block_bytes)
        )
        label_mappings.append(labels)
        edges = edge_state.advance(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)
            )
        )

    node_labels = label_mappings.pop()
    while label_mappings:
        node_labels = _relabel_nodes(label_mappings.pop(), "name", node_labels)
    components = node_labels.groupBy("name").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_summaries(node_labels, components, "name", "size").select(
        "node", "component", "size"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where("a != b").select(*endpoints).distinct()


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = skew_join(df, labels.toDF(column, "_renamed"), [column], "left")
    return joined.withColumn(column, F.coalesce("_renamed", column)).drop("_renamed")


def _local_component_labels(edges: DataFrame, seed: int, block_bytes: int) -> DataFrame:
    """Map each ``node`` to its label for this iteration (``name``), the id of a connected node.

    The helpers are nested so they are serialized with the task, and the package does not have to
    be installed on executors.
    """

    def label_block(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            block["a"].chunks + block["b"].chunks
        ).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        priority = np.empty(len(nodes), np.int64)
        priority[codes] = np.concatenate([block["priority_a"], block["priority_b"]])
        # Index nodes by priority rank, so the smallest index in a component is its label.
        by_priority = np.argsort(priority)
        ranked_edges = np.argsort(by_priority)[codes].reshape(2, -1)

        # Union-find: attach each edge's larger root to its smaller root, then compress paths.
        root = np.arange(len(nodes))
        min_root, max_root = np.sort(ranked_edges, axis=0)
        while (min_root != max_root).any():
            np.minimum.at(root, max_root, min_root)
            while (root[root] != root).any():
                root = root[root]
            min_root, max_root = np.sort(root[ranked_edges], axis=0)

        label_indices = by_priority[root]
        columns = [
            nodes.take(by_priority),
            nodes.take(label_indices),
            priority[label_indices],
        ]
        return pa.table(columns, ["node", "name", "priority"]).to_batches()

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[pa.RecordBatch] = []
        for batch in batches:
            block.append(batch)
            if sum(buffered.nbytes for buffered in block) >= block_bytes:
                yield from label_block(block)
                block = []
        if block:
            yield from label_block(block)

    node_type = edges.schema["a"].dataType.simpleString()
    priorities = {
        f"priority_{endpoint}": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("a", "b")
    }
    candidate_labels = edges.withColumns(priorities).mapInArrow(
        label_partition, f"node {node_type}, name {node_type}, priority bigint"
    )
    best_labels = candidate_labels.groupBy("node").agg(
        F.min(F.struct("priority", "name")).alias("best")
    )
    return best_labels.select("node", "best.name")
