"""Near-duplicate detection: circulant MinHash LSH generates candidates, and exact Jaccard similarity verifies them.

Texts with the same band hash share a bucket. All matches within a bucket are connected without enumerating its pairs:

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Each bucket's best-connected node is its *pivot*. The other nodes in a pivot's buckets form its *candidate group*.
   Every node is compared with its pivots, which resolves a cluster of near-duplicates in linear time.
3. Nodes in candidate groups that still span multiple components, such as pages from one template, go through a single
   exact prefix join on their rarest shingles. Each node enters that join once, however many groups it belongs to.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapanel.llm import linking
from terrapanel.llm.blocks import blocks, make_block_udf
from terrapanel.llm.expressions import sanitize_text
from terrapanel.llm.jaccard_join import group_similar_documents
from terrapanel.llm.minhash import SKETCH_TYPE, CirculantMinHash, SimilarityConfig
from terrapanel.llm.skew import SaltedGroups
from terrapanel.llm.verdicts import (
    join_on_row_identity,
    filter_kept_documents,
    row_identity_columns,
)
from terrapanel.sources.folders import materialize


def near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster directly or transitively similar documents, and mark the smallest id in each cluster as kept.

    Texts are split on ASCII whitespace, with A to Z lowercased. Null texts and texts without words never match.
    Matching uses only the text: duplicate rows get the same result, and a null ``doc_id`` represents a cluster only
    if the cluster has no other id.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for each input row.
    """
    sketch = make_block_udf(lambda: CirculantMinHash(similarity).sketch, SKETCH_TYPE)(
        sanitize_text()
    ).alias("sketch")
    sketches = materialize(
        documents.select(*row_identity_columns(), sketch).select(
            "doc_id", "text_hash", "sketch.*"
        )
    )
    digest_groups = SaltedGroups(sketches, "set_digest", spread_by="doc_id")
    nodes = materialize(_build_nodes(digest_groups))

    candidate_pairs = materialize(_assign_bucket_pivots(nodes))
    texts = materialize(_get_candidate_texts(documents, nodes, candidate_pairs))
    roots = linking.find_connected_components(
        _links_with_pivots(candidate_pairs, texts, similarity)
    )
    unresolved_nodes = materialize(_get_unresolved_nodes(candidate_pairs, roots))
    if not unresolved_nodes.isEmpty():
        unresolved_texts = texts.join(unresolved_nodes, "node", "left_semi").selectExpr(
            "node AS doc_id", "text"
        )
        roots = linking.find_connected_components(
            roots.union(
                group_similar_documents(unresolved_texts, similarity).drop("n_shingles")
            )
        )

    labels = linking.with_min_doc_id(nodes, roots).select(
        "set_digest", "salts", "smallest_id"
    )
    component_id = "coalesce(smallest_id, doc_id)"
    return digest_groups.attach(labels, "left").selectExpr(
        "doc_id",
        "n_shingles",
        f"{component_id} AS component_id",
        f"doc_id <=> {component_id} AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that :func:`near_duplicates` keeps, with all columns. Duplicate rows are returned once."""
    return filter_kept_documents(documents, near_duplicates(documents, similarity))


def _build_nodes(digest_groups: SaltedGroups) -> DataFrame:
    """Return one node per distinct non-empty shingle set, with its first document. Materialize it for stable ids."""
    first_document = (
        "min(struct(doc_id IS NULL, doc_id, text_hash, n_shingles, bands)) AS first"
    )
    fields = (
        f"first.{name}" for name in ("doc_id", "text_hash", "n_shingles", "bands")
    )
    distinct_sets = digest_groups.summarize(first_document).filter(
        "first.n_shingles > 0"
    )
    return distinct_sets.select(
        F.monotonically_increasing_id().alias("node"), "set_digest", "salts", *fields
    )


def _assign_bucket_pivots(nodes: DataFrame) -> DataFrame:
    """Return ``(pivot, node)`` candidate pairs, at most one per node and band.

    The pivot is the node with the largest total bucket size: it is the most central, so it matches most of the others.
    """
    buckets = SaltedGroups(
        nodes.select("node", F.explode("bands").alias("bucket")),
        "bucket",
        spread_by="node",
    )
    shared_buckets = buckets.attach(
        buckets.summarize("count(*) AS members").filter("members > 1")
    )
    centrality = F.sum("members").over(Window.partitionBy("node")).alias("company")
    members = SaltedGroups(
        materialize(shared_buckets.select("bucket", "node", centrality)),
        "bucket",
        spread_by="node",
    )
    pivots = members.summarize("max(struct(company, node)).node AS pivot")
    return (
        members.attach(pivots)
        .filter("node <> pivot")
        .select("pivot", "node")
        .distinct()
    )


def _get_candidate_texts(
    documents: DataFrame, nodes: DataFrame, candidate_pairs: DataFrame
) -> DataFrame:
    """Return the text of each node that shares a bucket. Texts are smaller than shingle sets, so cheaper to shuffle."""
    candidates = nodes.join(
        candidate_pairs.selectExpr("explode(array(pivot, node)) AS node").distinct(),
        "node",
        "left_semi",
    )
    candidate_keys = materialize(
        candidates.select("node", "doc_id", "text_hash", "n_shingles")
    )
    matched = join_on_row_identity(
        documents.select("doc_id", "text"), candidate_keys, "inner"
    )
    return matched.select(
        "node", "n_shingles", sanitize_text().alias("text")
    ).dropDuplicates(["node"])


def _iter_shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    return (
        shingles
        for block in blocks(texts)
        for shingles in similarity.shingle_sets(block)
    )


def _links_with_pivots(
    candidate_pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                _iter_shingle_sets(batch["text"], similarity),
                _iter_shingle_sets(batch["pivot_text"], similarity),
            )
            sizes = [
                (len(np.intersect1d(*pair, assume_unique=True)), *map(len, pair))
                for pair in pairs
            ]
            yield batch.select(["node", "pivot"]).filter(
                similarity.holds(*np.array(sizes).T)
            )

    pivot_texts = texts.selectExpr("node AS pivot", "text AS pivot_text")
    pivots = (
        SaltedGroups(candidate_pairs, "pivot", spread_by="node")
        .summarize()
        .join(pivot_texts, "pivot")
    )
    members = SaltedGroups(
        candidate_pairs.join(texts.select("node", "text"), "node"),
        "pivot",
        spread_by="node",
    )
    return members.attach(pivots).mapInArrow(
        filter_similar_pairs, "node BIGINT, pivot BIGINT"
    )


def _get_unresolved_nodes(candidate_pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes in candidate groups that span multiple connected components."""
    members = candidate_pairs.join(roots, "node", "left").selectExpr(
        "pivot", "node", "coalesce(root, node) AS component"
    )
    candidate_groups = SaltedGroups(materialize(members), "pivot", spread_by="node")
    unresolved_groups = candidate_groups.summarize(
        "min(component) < max(component) AS spans"
    ).filter("spans")
    return candidate_groups.attach(unresolved_groups).select("node").distinct()
