"""Partition documents into byte-balanced shards clustered by metadata, using the leaves of a k-d tree in Spark SQL.

The tree is built level by level. All nodes of a level are split by the same few aggregations over a narrow table of
points, and only bounded-size histograms are collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from terrapanel.llm.expressions import constant_array, let
from terrapanel.llm.skew import SaltedGroups, count_by_group, row_number_within_group
from terrapanel.llm.verdicts import join_on_row_identity, row_identity_columns
from terrapanel.sources.folders import materialize, prepare_output_folder

RECORD_OVERHEAD_BYTES = 8
MAX_SHARDS = 1 << 17
HISTOGRAM_BINS = (
    1 << 13
)  # Shared across all nodes of a level, with at least MIN_BINS per node.
MIN_BINS = 8
# To co-locate duplicate texts, a split may be off by this fraction of a shard or by half the largest document.
BALANCE_TOLERANCE = 0.02

# A point's key in each dimension is its coordinate followed by a text hash and a row hash as tie-breakers. This lets a
# median split rows with equal coordinates, and even duplicate texts, which sort next to each other.
_COORDINATE_BITS = 16
_TEXT_BITS = 25
_ROW_BITS = 22
_TIE_BITS = _TEXT_BITS + _ROW_BITS


@dataclass
class _KdTreeNode:
    """A node covering ``shards`` shards. Once split, keys up to ``cut`` go to ``left`` and the rest to ``left + 1``."""

    first_shard: int
    shards: int
    dimension: int | None = None
    cut: int | None = None
    left: int | None = None


@dataclass
class _MedianSearch:
    """The key range ``[low, high]`` containing a node's weighted median, which is ``wanted`` bytes into the range."""

    dimension: int
    low: int
    high: int
    wanted: float


def assign_shards(
    documents: DataFrame,
    metadata: Sequence[str] = (),
    *,
    shards: int | None = None,
    target_bytes: int = 1 << 30,
) -> DataFrame:
    """Assign each row to one of ``shards`` shards. By default, the shard count is derived from ``target_bytes``.

    A row's ``size`` is the UTF-8 byte length of its text (0 if null) plus 8. The dimensions are the log of the size
    and the ``metadata`` columns, each min-max scaled; non-numeric values are hashed, and nulls sort first.
    A node is split along its widest dimension at the exact byte-weighted median, or in proportion to its children's
    shard counts if its own is odd. Duplicate texts are co-located at their minimum coordinates, and are separated only
    if the split would otherwise be off by more than ``BALANCE_TOLERANCE``. A shard's size therefore differs from the
    mean by at most twice that tolerance, or by about the size of the largest document. Some shards stay empty if there
    are too few distinct rows. Duplicate rows share a shard but get separate slots.

    Returns ``doc_id``, ``text_hash``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (0-based).
    """
    rows = materialize(_measure_documents(documents, metadata))
    axes = [name for name in rows.columns if name.startswith("axis_")]
    stats = rows.agg(
        F.sum("size"),
        F.max("size"),
        F.array(*map(F.min, axes)),
        F.array(*map(F.max, axes)),
    ).first()
    total_bytes = stats[0] or 0
    max_row_bytes = stats[1] or 0
    shards = max(1, math.ceil(total_bytes / target_bytes)) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"The number of shards must be between 1 and {MAX_SHARDS}, not {shards}"
        )

    points = materialize(_build_points(rows, dict(zip(axes, zip(*stats[2:])))))
    tree = _build_kd_tree(
        points,
        len(axes),
        shards,
        max(BALANCE_TOLERANCE * total_bytes / shards, max_row_bytes / 2),
    )
    shard = constant_array([node.first_shard for node in tree], "INT")[
        _node_id_column(tree)
    ]
    sharded = points.withColumn("shard", shard).drop("keys")
    slot = row_number_within_group(
        sharded,
        F.col("shard"),
        count_by_group(sharded, F.col("shard")),
        "doc_id",
        "text_hash",
    )
    return sharded.withColumn("slot", slot)


def write_shards(
    documents: DataFrame, assignment: DataFrame, output_dir: str
) -> DataFrame:
    """Write each shard to ``shards/shard=N`` as one Parquet file sorted by slot, and return the written table.

    Existing ``shard`` and ``slot`` columns in the documents are replaced.
    """
    slots = materialize(
        assignment.groupBy("doc_id", "text_hash", "shard").agg(
            F.min("slot").alias("slot")
        )
    )
    source = documents.drop("shard", "slot")
    sharded = join_on_row_identity(source, slots, "inner").select(
        source["*"], slots["shard"], slots["slot"]
    )
    folder = prepare_output_folder(documents.sparkSession, output_dir) / "shards"
    # Duplicate rows share a join key, so the slots must be renumbered.
    renumbered = sharded.withColumn(
        "slot", F.expr("row_number() OVER (PARTITION BY shard ORDER BY slot) - 1L")
    )
    return folder.write_table(
        renumbered.sortWithinPartitions("shard", "slot"), ["shard"]
    )


def _measure_documents(documents: DataFrame, metadata: Sequence[str]) -> DataFrame:
    def to_coordinate(name: str) -> Column:
        if isinstance(documents.select(name).schema[0].dataType, NumericType):
            value = F.col(name).cast("double")
            return F.when(F.abs(value) < math.inf, value)
        return F.crc32(F.col(name).cast("string")).cast("double")

    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES
    axes = (
        axis.alias(f"axis_{index}")
        for index, axis in enumerate([F.log(size), *map(to_coordinate, metadata)])
    )
    return documents.select(
        *row_identity_columns(),
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        *axes,
    )


def _build_points(rows: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Compute one integer sort key per dimension for each row. Rows with equal keys cannot be separated."""
    text_groups = SaltedGroups(rows, "text_hash", spread_by="doc_id")
    min_coordinates = text_groups.summarize(
        *(f"min({axis}) AS group_{axis}" for axis in ranges)
    )
    hash_prefix = F.shiftrightunsigned("text_hash", 64 - _TEXT_BITS)
    tiebreak = F.shiftleft(hash_prefix, _ROW_BITS) + F.shiftrightunsigned(
        F.xxhash64("text_hash", "doc_id"), 64 - _ROW_BITS
    )

    def build_key(axis: str, low: float | None, high: float | None) -> Column:
        # Halve the operands so that the difference of two finite values cannot overflow.
        scaled = (
            (F.col(f"group_{axis}") / 2 - low / 2) / (high / 2 - low / 2)
            if low != high
            else F.lit(0)
        )
        quantized = F.coalesce(
            F.floor(scaled * ((1 << _COORDINATE_BITS) - 1)), F.lit(0)
        ).cast("bigint")
        return F.shiftleft(quantized, _TIE_BITS) + tiebreak

    keys = F.array(
        *(build_key(axis, *bounds) for axis, bounds in ranges.items())
    ).alias("keys")
    return text_groups.attach(min_coordinates).select(
        "doc_id", "text_hash", "size", "text_crc32", keys
    )


def _node_id_column(tree: list[_KdTreeNode]) -> Column:
    """Return an expression for the id of the deepest node in the current tree that contains each point."""
    nodes = constant_array(
        [asdict(node) for node in tree],
        "STRUCT<dimension: INT, cut: BIGINT, left: INT>",
    )

    def descend(node_id: Column, _: Column) -> Column:
        child = let(
            nodes[node_id],
            lambda node: node.left
            + (F.col("keys")[node.dimension] > node.cut).cast("int"),
        )
        return F.coalesce(child, node_id)

    return F.aggregate(
        F.array_repeat(F.lit(0), (tree[0].shards - 1).bit_length()), F.lit(0), descend
    )


def _build_kd_tree(
    points: DataFrame, dimensions: int, shards: int, tolerance_bytes: float
) -> list[_KdTreeNode]:
    tree = [_KdTreeNode(0, shards)]
    keys = [F.col("keys")[dimension] for dimension in range(dimensions)]
    for _ in range((shards - 1).bit_length()):
        # The explode stops the optimizer from inlining the tree traversal into every downstream filter.
        node_points = points.select(
            F.explode(F.array(_node_id_column(tree))).alias("node"), "keys", "size"
        )
        stats = node_points.groupBy("node").agg(
            F.sum("size"), F.array(*map(F.min, keys)), F.array(*map(F.max, keys))
        )
        searches = {}
        for node_id, weight, lows, highs in stats.collect():
            if (node_shards := tree[node_id].shards) > 1:
                widths = [
                    (high >> _TIE_BITS) - (low >> _TIE_BITS)
                    for low, high in zip(lows, highs)
                ]
                widest = widths.index(max(widths))
                searches[node_id] = _MedianSearch(
                    widest,
                    lows[widest],
                    highs[widest],
                    weight * (node_shards // 2) / node_shards,
                )

        for node_id, split_key in sorted(
            _find_weighted_medians(node_points, searches, tolerance_bytes).items()
        ):
            node = tree[node_id]
            half = tree[node_id].shards // 2
            node.dimension, node.cut, node.left = (
                searches[node_id].dimension,
                split_key,
                len(tree),
            )
            tree += [
                _KdTreeNode(node.first_shard, half),
                _KdTreeNode(node.first_shard + half, node.shards - half),
            ]
    return tree


def _find_weighted_medians(
    points: DataFrame, searches: dict[int, _MedianSearch], tolerance_bytes: float
) -> dict[int, int]:
    """Return the last key of each node's left half. Each pass narrows a search to one byte-weighted histogram bin."""
    split_keys: dict[int, int] = {}
    while searches:
        next_searches = {}
        for node_id, bins in _collect_histograms(points, searches).items():
            remaining = searches[node_id].wanted
            for bucket in sorted(bins, key=lambda row: row.low):
                if bucket.weight >= remaining:
                    break
                remaining -= bucket.weight
            is_single_text = bucket.low >> _ROW_BITS == bucket.high >> _ROW_BITS
            if bucket.low == bucket.high or (
                is_single_text
                and min(remaining, bucket.weight - remaining) <= tolerance_bytes
            ):
                split_keys[node_id] = (
                    bucket.high if 2 * remaining >= bucket.weight else bucket.low - 1
                )
            else:
                next_searches[node_id] = _MedianSearch(
                    searches[node_id].dimension, bucket.low, bucket.high, remaining
                )
        searches = next_searches
    return split_keys


def _collect_histograms(
    points: DataFrame, searches: dict[int, _MedianSearch]
) -> dict[int, list[Row]]:
    by_node = [
        asdict(searches[node_id]) if node_id in searches else None
        for node_id in range(max(searches) + 1)
    ]
    search = F.get(
        constant_array(by_node, "STRUCT<dimension: INT, low: BIGINT, high: BIGINT>"),
        F.col("node"),
    )
    num_bins = max(MIN_BINS, HISTOGRAM_BINS // len(searches))
    # While a search spans multiple texts, ignore the row hash bits so that duplicate texts share a bin.
    shift_bits = (
        f"IF(shiftright(search.low ^ search.high, {_ROW_BITS}) = 0, 0, {_ROW_BITS})"
    )
    key, low, high = (
        f"shiftright({value}, {shift_bits})"
        for value in ("key", "search.low", "search.high")
    )
    rows = (
        points.select(
            "node",
            "size",
            F.col("keys")[search.dimension].alias("key"),
            search.alias("search"),
        )
        .filter("key BETWEEN search.low AND search.high")
        .groupBy(
            "node", F.expr(f"({key} - {low}) DIV (({high} - {low}) DIV {num_bins} + 1)")
        )
        .agg(
            F.sum("size").alias("weight"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
    )
    histograms = defaultdict(list)
    for row in rows.select("node", "weight", "low", "high").collect():
        histograms[row.node].append(row)
    return histograms
