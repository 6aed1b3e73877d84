"""Ranked lexical search over a document-sharded inverted index, merging the top-k results of each shard.

The index is built in one pass without shuffling any text. A search computes each query term's document frequency across
all shards, groups each shard's matching posting lists with a batch of queries, and merges the per-shard results. Shards
and batches are bounded in size, so a term can safely appear in every document and every query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapanel.llm.blocks import configure_arrow_batch_size
from terrapanel.llm.expressions import sanitize_text
from terrapanel.llm.max_score import Bm25, PostingLists, search_top_k
from terrapanel.llm.postings import iter_shard_term_counts, build_inverted_index
from terrapanel.llm.skew import (
    SALT_BUCKETS,
    SaltedGroups,
    broadcast_if_small,
    is_broadcastable,
)
from terrapanel.sources.folders import Folder, materialize, prepare_output_folder

SHARD_BYTES = 16 << 20
# Average number of query terms per batch.
BATCH_TERMS = 100_000

_INDEX_TABLE = "lexical_index"
# Each shard has one row per term, plus a metadata row with a null term that lists its documents.
_INDEX_SCHEMA = """
    doc_ids ARRAY<BIGINT>, lengths ARRAY<INT>, term STRING, holders INT, headers BINARY, postings BINARY,
    shard BIGINT"""
_HIT_SCHEMA = "shard BIGINT, item_id BIGINT, doc_id BIGINT, score BIGINT"


@dataclass(frozen=True)
class LexicalIndex:
    """A sharded inverted index. Its stored ``rows`` contain no corpus-wide statistics or ranking parameters."""

    rows: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        output_dir: str | None = None,
        shard_bytes: int = SHARD_BYTES,
    ) -> "LexicalIndex":
        """Build a full-text index, persisted to ``output_dir`` or otherwise kept until the application exits.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Null texts and
        texts without terms are excluded from results and statistics. Duplicate rows are each indexed and returned.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, term_counts in enumerate(
                iter_shard_term_counts(batches, shard_bytes),
                TaskContext.get().partitionId() << 32,
            ):
                rows = pa.concat_tables(
                    build_inverted_index(term_counts), promote_options="default"
                )
                yield from rows.append_column(
                    "shard", pa.repeat(shard_id, len(rows))
                ).to_batches(max_chunksize=20_000)
            pa.default_memory_pool().release_unused()

        rows = _texts(documents, "doc_id").mapInArrow(index_partition, _INDEX_SCHEMA)
        if output_dir is None:
            return cls(materialize(rows))
        folder = (
            prepare_output_folder(documents.sparkSession, output_dir) / _INDEX_TABLE
        )
        with folder.publishing():
            return cls((folder / "shards").write_table(rows))

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str) -> "LexicalIndex":
        """Open an index persisted by :meth:`build`. Raises an error if the build did not complete."""
        folder = Folder(spark, output_dir) / _INDEX_TABLE
        folder.require_published()
        return cls((folder / "shards").read_table())

    def search(
        self, queries: DataFrame, top_k: int = 10, ranking: Bm25 = Bm25()
    ) -> DataFrame:
        """Return the exact ``top_k`` documents with a positive score for each ``(item_id, text)`` query.

        Query terms are deduplicated, and a query without terms returns nothing. Rows with the same ``item_id``,
        including null, form one query. Ties are broken by ascending ``doc_id``, nulls last. Other columns are ignored.

        Returns ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.
        """
        if top_k < 1:
            raise ValueError("A search must ask for at least one document")
        shards = self.rows.filter("term IS NULL").select("shard", "doc_ids", "lengths")
        doc_lengths = shards.select(F.explode("lengths").alias("length")).filter(
            "length > 0"
        )
        corpus_documents, corpus_terms = doc_lengths.agg(
            F.count("*"), F.sum("length")
        ).first()

        query_terms = materialize(_extract_query_terms(queries))
        num_batches = max(1, math.ceil(query_terms.count() / BATCH_TERMS))
        posting_lists = self._weighted_lists(
            query_terms.withColumn("batch", F.pmod(F.hash("item_id"), num_batches)),
            corpus_documents,
        )
        shards = shards.withColumn(
            "batch", F.explode(F.sequence(F.lit(0), F.lit(num_batches - 1)))
        )
        length_norm = partial(
            ranking.damping,
            corpus_documents=corpus_documents,
            corpus_terms=corpus_terms,
        )

        def search_shard(rows: pa.Table) -> pa.Table:
            return _search_shard(rows, length_norm, top_k)

        shard_batches = posting_lists.unionByName(
            shards, allowMissingColumns=True
        ).groupBy("shard", "batch")
        return _merged(shard_batches.applyInArrow(search_shard, _HIT_SCHEMA), top_k)

    def _weighted_lists(
        self, query_terms: DataFrame, corpus_documents: int
    ) -> DataFrame:
        """Return the posting lists for the query terms of each ``batch``, with IDF ``weight`` and ``item_ids``."""
        posting_lists = self.rows.filter("term IS NOT NULL").drop("doc_ids", "lengths")
        queries_by_term = query_terms.groupBy("batch", "term").agg(
            F.expr("collect_list(struct(item_id)).item_id AS item_ids")
        )
        queries_by_term = broadcast_if_small(materialize(queries_by_term))
        matched_postings = SaltedGroups(
            posting_lists.join(queries_by_term, "term", "left_semi"),
            "term",
            spread_by="shard",
        )
        idf_weights = matched_postings.summarize(
            f"floor(1000 * ln({2 * corpus_documents + 2}D / (2 * sum(holders) + 1))) AS weight"
        )
        weighted_terms = materialize(
            idf_weights.filter("weight > 0").join(queries_by_term, "term")
        )
        if is_broadcastable(weighted_terms):
            return posting_lists.join(F.broadcast(weighted_terms), "term").drop(
                "term", "salts"
            )
        return (
            SaltedGroups(posting_lists, "term", spread_by="shard")
            .attach(weighted_terms)
            .drop("term")
        )


def _texts(rows: DataFrame, id_column: str) -> DataFrame:
    configure_arrow_batch_size(rows.sparkSession)
    return rows.select(F.col(id_column).cast("bigint"), sanitize_text().alias("text"))


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (term_counts,) in iter_shard_term_counts(batches, shard_bytes=0):
            yield pa.record_batch(
                {
                    "item_id": term_counts.ids.take(term_counts.document),
                    "term": term_counts.vocabulary.take(term_counts.term),
                }
            )

    return (
        _texts(queries, "item_id")
        .mapInArrow(tokenize, "item_id BIGINT, term STRING")
        .distinct()
    )


def _search_shard(rows: pa.Table, length_norm: partial, top_k: int) -> pa.Table:
    """Return one shard's top-k hits for each query in a batch, given its metadata row and matching posting lists."""
    shard_metadata = rows.filter(pc.field("lengths").is_valid())
    posting_rows = rows.filter(pc.field("lengths").is_null())
    if not len(posting_rows):
        return pa.table(
            dict.fromkeys(
                ("shard", "item_id", "doc_id", "score"), pa.array([], pa.int64())
            )
        )
    doc_ids = shard_metadata["doc_ids"][0].values
    idf_weights = posting_rows["weight"].to_numpy()
    posting_lists = PostingLists(
        posting_rows, length_norm(shard_metadata["lengths"][0].values.to_numpy())
    )
    tie_order = np.argsort(pc.array_sort_indices(doc_ids).to_numpy())

    query_list_pairs = pa.table(
        {
            "item_id": pc.list_flatten(posting_rows["item_ids"]),
            "list": pc.list_parent_indices(posting_rows["item_ids"]),
        }
    )
    queries = query_list_pairs.group_by("item_id", use_threads=False).aggregate(
        [("list", "list")]
    )
    query_hits = [
        search_top_k(
            posting_lists, idf_weights, list_indices.values.to_numpy(), tie_order, top_k
        )
        for list_indices in queries["list_list"]
    ]
    doc_indices, scores = map(np.concatenate, zip(*query_hits))
    item_ids = queries["item_id"].take(
        np.repeat(
            np.arange(len(query_hits)),
            [len(hit_indices) for hit_indices, _ in query_hits],
        )
    )
    shard_ids = pa.repeat(shard_metadata["shard"][0], len(scores))
    return pa.table(
        {
            "shard": shard_ids,
            "item_id": item_ids,
            "doc_id": doc_ids.take(doc_indices),
            "score": scores,
        }
    )


def _merged(shard_hits: DataFrame, top_k: int) -> DataFrame:
    """Merge each query's top-k hits per salt bucket, then globally. Spark also merges per task before the shuffle."""

    def select_top_k(hits: DataFrame, *partition_columns: str) -> DataFrame:
        rank_window = Window.partitionBy(*partition_columns).orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= top_k
        )

    partial_top_k = select_top_k(
        shard_hits.withColumn("part", F.pmod(F.hash("shard"), SALT_BUCKETS)),
        "item_id",
        "part",
    )
    return select_top_k(partial_top_k, "item_id").select(
        "item_id", "rank", "doc_id", "score"
    )
