"""Exact Jaccard self-join on word n-grams with adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

With shingles sorted by ascending document frequency, two sets with an overlap of at least ``o`` share at least ``m``
shingles among the first ``size - o + m`` of each. A longer *prefix* scans more index entries but requires more
``matches``, which leaves fewer candidates to verify. Each set uses the prefix length with the lowest estimated cost.

Documents with the same text form one *node*. A node is *hot* (has a non-null ``crowd``) if its prefix contains a
high-frequency shingle, as in a large cluster of near-duplicates. Two optimizations avoid enumerating all pairs in such
clusters:

- Hot nodes probe in blocks, which scan each posting list once and are verified with one matrix multiplication.
- They first probe only the most representative nodes of each posting list. This connects a near-duplicate cluster in
  linear time, and the full probe that follows only searches from one component into a larger one.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapanel.functions.quoting import to_columns
from terrapanel.llm import linking
from terrapanel.llm.blocks import offsets_to_parent_indices
from terrapanel.llm.minhash import SimilarityConfig
from terrapanel.llm.rarity import DistinctTexts, RarityOrderedSets
from terrapanel.llm.skew import SaltedGroups
from terrapanel.sources.folders import materialize

MAX_MATCHES = 8
# Cost of verifying a candidate, in index entries scanned: a fixed cost plus one per SHINGLES_PER_ENTRY shingles.
ENTRIES_PER_CANDIDATE = 20
SHINGLES_PER_ENTRY = 8

CROWD_HOLDERS = 64
TYPICAL_NODES = 32
# A tile pairs a block with one partition of its candidates. These limits bound the average size of each side.
BLOCK_SHINGLES = 1 << 18
BLOCK_NODES = 1 << 10

_COLUMN_BATCH_SIZE = 2048
_NODE_SCHEMA = "digest BINARY, n_shingles BIGINT, shared ARRAY<BIGINT>, matches BIGINT, crowd BIGINT, oddity DOUBLE"


def group_similar_documents(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents whose shingle sets are similar, directly or transitively, with no false negatives.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words than the shingle size becomes a
    single shingle. Sets are compared in full, as 64-bit hashes. Null texts and texts without words match nothing.
    Matching depends only on the text: duplicate rows get the same result, and a null ``doc_id`` represents a
    cluster only if the cluster has no other ID.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ID in the cluster) for each row.
    """
    texts = DistinctTexts(documents)
    node_features = texts.map_ordered_sets(
        similarity, partial(_build_nodes, similarity), _NODE_SCHEMA
    )
    nodes = materialize(
        node_features.withColumn("node", F.monotonically_increasing_id())
    )
    roots = _find_components(nodes.filter("matches IS NOT NULL"), similarity)

    text_nodes = texts.summary.join(
        nodes.select("digest", "node", "n_shingles"), "digest"
    )
    labelled = texts.copies.attach(
        linking.with_min_doc_id(text_nodes, roots).drop("doc_id")
    )
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "IF(n_shingles = 0, doc_id, smallest_id) AS component_id",
    )


def choose_min_matches(
    holders: np.ndarray, offsets: np.ndarray, overlaps: np.ndarray
) -> np.ndarray:
    """Choose each set's required match count, and thus its prefix length, to minimize the estimated cost.

    ``holders`` contains the shingles' document frequencies, ``offsets`` delimits the sets, and ``overlaps`` is each
    set's minimum overlap for an edge. A prefix costs one index entry for every occurrence of its shingles in another
    set. If these were evenly distributed, ``entries / matches`` candidates would pass the filter. Random overlaps are
    usually small, so the estimate divides by ``matches`` again.
    """
    matches = np.arange(1, MAX_MATCHES + 1)
    cumulative_entries = np.append(0, np.cumsum(holders - 1))
    starts = offsets[:-1, None]
    stops = offsets[1:, None]
    overlaps = overlaps[:, None]
    entries = (
        cumulative_entries[np.clip(stops - overlaps + matches, starts, stops)]
        - cumulative_entries[starts]
    )
    costs = entries + entries / matches**2 * (
        ENTRIES_PER_CANDIDATE + overlaps / SHINGLES_PER_ENTRY
    )
    return np.where(matches <= overlaps, costs, np.inf).argmin(axis=1) + 1


def _build_nodes(similarity: SimilarityConfig, sets: RarityOrderedSets) -> pa.Table:
    """Build one node per text, leaving ``shared`` empty and ``matches`` null if it shares too few shingles to match.

    Shingles unique to a text would sort first in its prefix and never intersect, so only their count is kept.
    ``crowd`` is the blocking key: the first shingle about as frequent as the prefix's last, which near-duplicates
    share. ``oddity`` is an outlier score: lower means fewer rare shingles and a set closer to its cluster's center.
    """
    (numerator, denominator), shared_counts, parent_indices = (
        similarity.ratio,
        np.diff(sets.offsets),
        offsets_to_parent_indices(sets.offsets),
    )
    overlaps = -(-sets.sizes * numerator // denominator)
    is_pruned = shared_counts < np.maximum(overlaps, 1)
    matches = choose_min_matches(sets.holders, sets.offsets, overlaps)

    shingles = sets.shingles.view(np.int64)
    max_prefix_freq = np.append(sets.holders, 0).take(
        sets.offsets[1:] - overlaps + matches - 1, mode="clip"
    )
    rare_counts = np.bincount(
        parent_indices[2 * sets.holders < max_prefix_freq[parent_indices]],
        minlength=len(shared_counts),
    )
    shared_offsets = np.append(
        0, np.cumsum(np.where(is_pruned, 0, shared_counts))
    ).astype(np.int32)
    columns = {
        "digest": sets.digests,
        "n_shingles": sets.sizes,
        "shared": pa.ListArray.from_arrays(
            shared_offsets, shingles[~is_pruned[parent_indices]]
        ),
        "matches": pa.array(matches, mask=is_pruned),
        "crowd": pa.array(
            np.append(shingles, 0)[sets.offsets[:-1] + rare_counts],
            mask=max_prefix_freq <= CROWD_HOLDERS,
        ),
        "oddity": sets.sizes
        - shared_counts
        + np.bincount(parent_indices, 1 / sets.holders, len(shared_counts)).astype(
            float
        ),
    }
    return pa.table(columns)


def _build_prefix_index(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index with one row per node and ``shingle`` of its longest possible prefix.

    ``left`` counts the shingles from that position onward, and ``is_probe`` marks those in the node's chosen prefix.
    """
    numerator, denominator = similarity.ratio
    slack_expr = f"int(size(shared) - ({numerator} * n_shingles + {denominator - 1}) DIV {denominator})"
    node_columns = ("node", "n_shingles", "matches", "crowd", "oddity", "rank")
    prefixes = nodes.selectExpr(
        *node_columns, f"{slack_expr} AS spare", "size(shared) AS whole", "shared"
    )
    exploded = prefixes.selectExpr(
        "*", f"posexplode(slice(shared, 1, spare + {MAX_MATCHES})) AS (place, shingle)"
    )
    return exploded.selectExpr(
        *node_columns,
        "shingle",
        "whole - place AS left",
        "place < spare + matches AS is_probe",
    )


def _find_components(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(node, root)`` for all connected nodes. A probe only matches nodes with a higher ``rank``."""
    hot_index = _build_prefix_index(
        nodes.filter("crowd IS NOT NULL").withColumn("rank", F.lit(0)), similarity
    )
    roots = nodes.limit(0).selectExpr("node", "node AS root")
    if not hot_index.isEmpty():
        oddity_rank = F.row_number().over(
            Window.partitionBy("shingle").orderBy(
                F.round("oddity"), F.hash("node"), "node"
            )
        )
        representatives = materialize(
            hot_index.withColumn("rank", oddity_rank).filter(
                F.col("rank") <= TYPICAL_NODES
            )
        )
        roots = linking.find_connected_components(
            _find_verified_edges(
                hot_index.filter("is_probe"), representatives, nodes, similarity
            )
        )

    component_groups = linking.group_by_component(nodes.select("node"), roots)
    ranks = component_groups.attach(
        component_groups.summarize(
            "shiftleft(bigint(log2(count(*))), 56) + component AS rank"
        )
    )
    index = materialize(
        _build_prefix_index(nodes.join(ranks.drop("component"), "node"), similarity)
    )
    posting_lists = SaltedGroups(index, "shingle", spread_by="node")
    probes = materialize(
        posting_lists.attach(posting_lists.summarize("max(rank) AS highest")).filter(
            "is_probe AND rank < highest"
        )
    )
    return (
        roots
        if probes.isEmpty()
        else linking.find_connected_components(
            _find_verified_edges(probes, index, nodes, similarity).union(roots)
        )
    )


def _find_verified_edges(
    probes: DataFrame, index: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    probes = _assign_blocks(probes)
    tiles = materialize(
        _tiles(probes, materialize(_generate_candidates(probes, index, similarity)))
    )
    tiles_by_node = SaltedGroups(tiles, "node", spread_by="tile")
    tiles_with_shingles = tiles_by_node.attach(
        tiles_by_node.summarize().join(
            nodes.select("node", "n_shingles", "shared"), "node"
        )
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        block = tile.filter(pc.field("is_probe"))
        candidates = tile.filter(~pc.field("is_probe"))
        overlaps = intersection_sizes(
            block["shared"].combine_chunks(), candidates["shared"].combine_chunks()
        )
        is_similar = similarity.holds(
            overlaps,
            block["n_shingles"].to_numpy()[:, None],
            candidates["n_shingles"].to_numpy(),
        )
        node_ids, node_indices = np.unique(
            np.append(block["node"], candidates["node"]), return_inverse=True
        )
        probe_indices, candidate_indices = np.nonzero(is_similar)
        return linking.contract_to_stars(
            node_ids,
            node_indices[probe_indices],
            node_indices[len(block) + candidate_indices],
        )

    return tiles_with_shingles.groupBy("tile").applyInArrow(
        verify_tile, linking.EDGE_SCHEMA
    )


def _block_weight_expr() -> str:
    """Return a SQL expression for the fraction of a block or candidate partition that a node occupies."""
    return f"greatest(n_shingles, {BLOCK_SHINGLES // BLOCK_NODES}) / {BLOCK_SHINGLES}"


def _assign_blocks(probes: DataFrame) -> DataFrame:
    """Add ``block``: split large ``crowd`` groups, pack small ones together, and give other nodes a block each."""
    hot_probes = probes.filter("crowd IS NOT NULL")
    hot_groups = SaltedGroups(
        hot_probes.select("crowd", "node", "n_shingles").distinct(),
        "crowd",
        spread_by="node",
    )
    group_weights = materialize(
        hot_groups.summarize(f"sum({_block_weight_expr()}) AS filled")
    )
    num_blocks = math.ceil(group_weights.agg(F.sum("filled")).first()[0] or 1)
    block_expr = (
        f"pmod(hash(crowd) + pmod(hash(node), ceil(filled)), {num_blocks}) AS block"
    )
    blocked_probes = (
        SaltedGroups(hot_probes, "crowd", spread_by="node")
        .attach(group_weights)
        .selectExpr(*probes.columns, block_expr)
    )
    return blocked_probes.union(
        probes.filter("crowd IS NULL").selectExpr("*", "-1 - node AS block")
    )


def _generate_candidates(
    probes: DataFrame, index: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(block, node, n_shingles)`` for nodes that reach the required match count of some node in the block.

    A match only counts between sets of comparable size (length filter) and within the prefixes implied by their sizes
    (positional filter).
    """
    numerator, denominator = similarity.ratio
    bound_aggs = to_columns(
        "min(rank) AS probe_rank",
        "min(n_shingles) AS smallest",
        "max(n_shingles) AS largest",
        "min(matches) AS fewest_matches",
        "max(matches) AS most_matches",
        "max(left + matches - 1) AS reach",
    )
    probe_bounds = probes.groupBy("shingle", "block").agg(*bound_aggs)
    posting_lists = SaltedGroups(
        index.select("shingle", "node", "n_shingles", "left", "rank"),
        "shingle",
        spread_by="node",
    )
    match_condition = f"""rank > probe_rank
        AND {denominator} * n_shingles >= {numerator} * smallest AND {denominator} * largest >= {numerator} * n_shingles
        AND {numerator + denominator} * least(reach, left + most_matches - 1)
            >= {numerator} * (smallest + n_shingles)"""
    grouped_matches = (
        posting_lists.attach(posting_lists.summarize().join(probe_bounds, "shingle"))
        .filter(match_condition)
        .groupBy("block", "node", "n_shingles")
    )
    return (
        grouped_matches.agg(*to_columns("count(*) >= min(fewest_matches) AS enough"))
        .filter("enough")
        .drop("enough")
    )


def _tiles(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(tile, node, is_probe)``, partitioning each block's candidates and replicating the block per tile."""
    candidates_by_block = SaltedGroups(candidates, "block", spread_by="node")
    partition_counts = candidates_by_block.summarize(
        f"ceil(sum({_block_weight_expr()})) AS parts"
    )
    tiled_candidates = candidates_by_block.attach(partition_counts).selectExpr(
        "block", "xxhash64(block, pmod(hash(node), parts)) AS tile", "node"
    )
    tiled_probes = (
        probes.select("block", "node")
        .distinct()
        .join(tiled_candidates.select("block", "tile").distinct(), "block")
    )
    return tiled_candidates.selectExpr("tile", "node", "FALSE AS is_probe").union(
        tiled_probes.selectExpr("tile", "node", "TRUE")
    )


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying indicator matrices of the elements common to both sides."""
    left_elements = left.flatten().unique()
    common_elements = left_elements.filter(pc.is_in(left_elements, right.flatten()))

    def to_sparse_coords(sets: pa.ListArray) -> tuple[int, np.ndarray, np.ndarray]:
        columns = pc.index_in(sets.flatten(), common_elements).fill_null(-1).to_numpy()
        order = np.argsort(columns)
        return (
            len(sets),
            np.repeat(np.arange(len(sets)), sets.value_lengths())[order],
            columns[order],
        )

    def build_indicator_matrix(
        start: int, num_rows: int, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros(
            (num_rows, min(_COLUMN_BATCH_SIZE, len(common_elements) - start)),
            np.float32,
        )
        batch_slice = slice(*columns.searchsorted([start, start + _COLUMN_BATCH_SIZE]))
        matrix[rows[batch_slice], columns[batch_slice] - start] = 1
        return matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    left_coords = to_sparse_coords(left)
    right_coords = to_sparse_coords(right)
    for start in range(0, len(common_elements), _COLUMN_BATCH_SIZE):
        sizes += (
            build_indicator_matrix(start, *left_coords)
            @ build_indicator_matrix(start, *right_coords).T
        ).astype(np.int64)
    return sizes
