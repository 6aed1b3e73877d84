"""Jobs that apply a single corpus operator to an entire input table and return row-level results."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapanel.llm import packing, warc
from terrapanel.llm.bpe import BytePairCodec, token_count
from terrapanel.llm.clustering import cluster_embeddings
from terrapanel.llm.exact_dedup import DigestIndex
from terrapanel.llm.jaccard_join import group_similar_documents
from terrapanel.llm.language import train_language_model
from terrapanel.llm.lexical_search import LexicalIndex
from terrapanel.llm.max_score import Bm25
from terrapanel.llm.minhash import SimilarityConfig
from terrapanel.llm.near_dedup import near_duplicates
from terrapanel.llm.quality import train_quality_model
from terrapanel.llm.sharding import assign_shards
from terrapanel.llm.skew import SaltedGroups
from terrapanel.sources.folders import materialize
from terrapanel.sources.tables import read_table

QUALITY_THRESHOLD = 0.3


def load_reference_sql(name: str) -> str:
    """Load a job's DuckDB reference query from the ``sql`` folder. These queries favor clarity over speed."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def find_exact_duplicates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical document for its text, and add unseen texts to a digest index.

    The index is persisted in the output folder, so later runs using that folder also deduplicate against this run.
    """
    return (
        DigestIndex(spark, output_dir)
        .add(read_table(spark, input_dir, "documents"))
        .drop("text_hash")
    )


def find_near_duplicates(
    spark: SparkSession, input_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by five-word shingle similarity, and mark the first of each group as kept."""
    return near_duplicates(
        read_table(spark, input_dir, "documents"), SimilarityConfig(threshold)
    ).drop("text_hash")


def audit_tokenization(
    spark: SparkSession, input_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer)
    tokenized = read_table(spark, input_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return tokenized.select(
        "doc_id",
        token_count("trip.ids").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def score_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with a ranking model trained on an 80% split of the labels."""
    documents = read_table(spark, input_dir, "documents")
    is_held_out = _in_fold(0, folds=5)
    model = train_quality_model(
        documents, read_table(spark, input_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(documents, QUALITY_THRESHOLD).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def plan_shards(spark: SparkSession, input_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and clustering by length, language and source."""
    assignment = assign_shards(
        read_table(spark, input_dir, "documents"), ["lang", "source"], shards=shards
    )
    return assignment.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def archive_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each page's capture metadata."""
    records = warc.read_records(
        spark, warc.write_archives(read_table(spark, input_dir, "pages"), output_dir)
    )
    stripped_records = records.withColumn(
        "payload", F.expr("IF(record_type = 'metadata', payload, NULL)")
    )
    page_id = f"regexp_extract(string(get(metadata, 0).payload), '{warc.PAGE_ID_FIELD}: (-?[0-9]+)')"
    captures = materialize(
        warc.assemble_captures(materialize(stripped_records)).selectExpr(
            "record_id",
            f"try_cast({page_id} AS BIGINT) AS page_id",
            "coalesce(original.payload_bytes, response.payload_bytes) AS payload_bytes",
            "coalesce(original.payload_digest, response.payload_digest) AS payload_digest",
            "response.record_type",
            "coalesce(original.record_id, record_id) AS stored_in",
        )
    )
    groups = SaltedGroups(captures, "stored_in", spread_by="record_id")
    originals = groups.summarize(
        "min(page_id) FILTER (WHERE record_type = 'response') AS stored_page"
    )
    refers_to = "IF(record_type = 'revisit', stored_page, NULL) AS refers_to"
    return groups.attach(originals).selectExpr(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def identify_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with context trees trained on a 75% split of the documents."""
    documents = read_table(spark, input_dir, "documents")
    is_held_out = _in_fold(2, folds=4)
    model = train_language_model(documents.filter(~is_held_out))
    predictions = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.predict().alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.confidence AS score"
    )


def plan_packing(
    spark: SparkSession, input_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, and return the position and checksum of each chunk."""
    chunks = packing.chunk_documents(
        read_table(spark, input_dir, "documents"), BytePairCodec(spark, tokenizer)
    )
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def cluster_vectors(
    spark: SparkSession,
    input_dir: str,
    clusters: int = 16,
    dimensions: int = 64,
    rounds: int = 3,
) -> DataFrame:
    """Cluster all embeddings, and return each one's cluster and distance with the inertia and centroid digest."""
    result = cluster_embeddings(
        read_table(spark, input_dir, "embeddings"), clusters, dimensions, rounds
    )
    stats = result.clusters.selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        f"{result.inertia}L AS inertia",
        "sha2(array_join(centroid, ','), 256) AS centroid_sha256",
    )
    return result.members.join(F.broadcast(stats), "cluster").select(
        *result.members.columns, *stats.columns[1:]
    )


def search_benchmark_items(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, top: int = 50
) -> DataFrame:
    """Rank documents against each benchmark item by BM25 to detect possible benchmark contamination.

    The index is persisted in the output folder for later searches.
    """
    index = LexicalIndex.build(read_table(spark, input_dir, "documents"), output_dir)
    return index.search(
        read_table(spark, input_dir, "benchmark"), top, Bm25(k1=2.0, b=0.5)
    )


def join_similar_documents(
    spark: SparkSession, input_dir: str, threshold: float = 0.9, width: int = 3
) -> DataFrame:
    """Label each document with the smallest id in its connected component under word n-gram Jaccard similarity."""
    return group_similar_documents(
        read_table(spark, input_dir, "documents"), SimilarityConfig(threshold, width)
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether a document's id hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
