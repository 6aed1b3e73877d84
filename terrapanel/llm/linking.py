"""Cluster documents by the connected components of a graph whose nodes are distinct shingle sets."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.llm.skew import SaltedGroups
from terrapanel.operators.components import smallest_connected
from terrapanel.sources.folders import materialize

LINKS_PER_TASK = 1_000_000
EDGE_SCHEMA = "node BIGINT, root BIGINT"


def contract_to_stars(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce the edges ``(nodes[src], nodes[dst])`` to at most one root edge per node, preserving connectivity."""
    roots = np.arange(len(nodes))
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return pa.table({"node": nodes, "root": nodes[roots]}).filter(nodes != nodes[roots])


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for connected nodes, contracting edges within each partition first to avoid most joins."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.column_stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if endpoints:
            nodes, node_indices = np.unique(
                np.concatenate(endpoints), return_inverse=True
            )
            yield from contract_to_stars(
                nodes, *node_indices.reshape(-1, 2).T
            ).to_batches()

    links = materialize(links)
    num_partitions = max(1, math.ceil(links.count() / LINKS_PER_TASK))
    return smallest_connected(
        links.repartition(num_partitions)
        .mapInArrow(contract_partition, EDGE_SCHEMA)
        .toDF("a", "b")
    )


def group_by_component(nodes: DataFrame, roots: DataFrame) -> SaltedGroups:
    """Group the nodes by their connected ``component``."""
    labelled_nodes = nodes.join(roots, "node", "left").withColumn(
        "component", F.coalesce("root", "node")
    )
    return SaltedGroups(labelled_nodes.drop("root"), "component", spread_by="node")


def with_min_doc_id(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``smallest_id``, the minimum ``doc_id`` in each node's component."""
    component_groups = group_by_component(nodes, roots)
    return component_groups.attach(
        component_groups.summarize("min(doc_id) AS smallest_id")
    )
