"""Best-fit packing of tokenized documents into training sequences, planned from a histogram of chunk lengths.

Chunks of equal length are interchangeable, so best-fit decreasing can assign them in bulk. The plan's size depends
only on the capacity. Each chunk is then joined to its planned slot by its rank among chunks of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapanel.frames import create_local_df
from terrapanel.llm.bpe import ID_BYTES, BytePairCodec, token_count
from terrapanel.llm.expressions import let
from terrapanel.llm.skew import (
    broadcast_if_small,
    count_by_group,
    row_number_within_group,
)
from terrapanel.sources.folders import materialize

DEFAULT_SEQUENCE_LENGTH = 2048


class SlotRange(NamedTuple):
    """Slots for chunks of one ``length`` from ``first_rank`` on, ``each`` per sequence in consecutive ``sequences``."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    first_offset: int


def chunk_documents(
    documents: DataFrame,
    codec: BytePairCodec,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    separator: int = 0,
) -> DataFrame:
    """Tokenize each document, append the ``separator`` id, and split the result only if it exceeds ``capacity``.

    The first chunk holds the remainder and all others are full. A null or empty text yields only the separator, and
    duplicate rows yield duplicate chunks. Returns ``doc_id``, ``piece``, ``start``, ``length`` and packed ``ids``.
    """

    def split_into_chunks(ids: Column) -> Column:
        def build_chunk(end: Column, index: Column) -> Column:
            start = F.greatest(end - capacity, F.lit(0))
            chunk_ids = F.substr(
                ids, start * ID_BYTES + 1, (end - start) * ID_BYTES
            ).alias("ids")
            return F.struct(
                index.alias("piece"),
                start.alias("start"),
                (end - start).alias("length"),
                chunk_ids,
            )

        first_length = (token_count(ids) - 1) % capacity + 1
        return F.transform(
            F.sequence(first_length, token_count(ids), F.lit(capacity).cast("bigint")),
            build_chunk,
        )

    encoded = documents.select("doc_id", codec.encode("text").alias("ids"))
    ids_with_separator = F.concat("ids", F.lit(separator.to_bytes(ID_BYTES, "little")))
    return encoded.select(
        "doc_id", F.inline_outer(let(ids_with_separator, split_into_chunks))
    )


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a length histogram, with the same result as packing one chunk at a time.

    Sequences with identical contents so far are tracked as a single run. Each length adds at most three runs.
    """
    plan: list[SlotRange] = []
    runs: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence id, sequence count), sorted by free space.
    next_id = 0
    for length in sorted(counts, reverse=True):
        assigned = 0
        while (remaining := counts[length] - assigned) > 0:
            best_fit_index = bisect_left(runs, (length,))
            if best_fit_index < len(runs):
                free_space, first_id, available = runs.pop(best_fit_index)
            else:
                free_space = capacity
                first_id = next_id
                available = -(-remaining // (capacity // length))
                next_id += available
            chunks_per_sequence = min(free_space // length, remaining)
            used = min(available, remaining // chunks_per_sequence)
            plan.append(
                SlotRange(
                    length,
                    assigned,
                    first_id,
                    used,
                    chunks_per_sequence,
                    capacity - free_space,
                )
            )
            assigned += used * chunks_per_sequence
            insort(runs, (free_space - chunks_per_sequence * length, first_id, used))
            if used < available:
                insort(runs, (free_space, first_id + used, available - used))
    return plan


def pack(chunks: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH) -> DataFrame:
    """Add or replace the ``sequence_id`` and ``offset`` columns on rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Other columns are preserved and shuffled once.
    Duplicate rows and null ids each get their own slot. Raises ``ValueError`` for lengths outside 1 to ``capacity``.
    """
    materialized = materialize(chunks.drop("sequence_id", "offset"))
    length = F.col("length").cast("int")
    counts = count_by_group(
        materialized, F.when(F.col("length").between(1, capacity), length)
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have a length that is not between 1 and {capacity}"
        )

    schema = ", ".join(f"{name} BIGINT" for name in SlotRange._fields)
    plan = create_local_df(
        chunks.sparkSession,
        (slots._asdict() for slots in plan_best_fit(counts, capacity)),
        schema,
    )
    rank = row_number_within_group(materialized, length, counts, "doc_id", "piece")
    ranked = materialized.select(F.struct("*").alias("piece"), rank.alias("rank"))
    join_condition = F.expr(
        "piece.length = length AND rank >= first_rank AND rank < first_rank + sequences * each"
    )
    return ranked.join(broadcast_if_small(plan), join_condition).selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with unpadded packed ``ids`` and ``documents`` spans for the attention mask."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "transform(parts, part -> struct(part.doc_id, part.offset, part.length)) AS documents",
    )
