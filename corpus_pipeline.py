"""Build packed training sequences from raw documents: filter by quality and language, deduplicate, and pack.

Every stage takes the session, the previous stage's output, and the input directory. All but the last return a subset
of their input rows unchanged, including any extra columns, and empty input produces empty output. Texts are never
truncated, and any column may contain nulls.
"""

import json
import uuid
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from terrapanel.inputs import get_input_fingerprints
from terrapanel.llm.bpe import BytePairCodec
from terrapanel.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from terrapanel.llm.language import train_language_model
from terrapanel.llm.minhash import SimilarityConfig
from terrapanel.llm.near_dedup import drop_near_duplicates
from terrapanel.llm.packing import assemble_sequences, chunk_documents, pack
from terrapanel.llm.quality import train_quality_model
from terrapanel.sources.folders import Folder, prepare_output_folder, scratch_scope
from terrapanel.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quantile that best separates the good and bad ``labels``.

    Null text is scored as empty. Identical texts, including duplicate rows, are all kept or all dropped.
    """
    return train_quality_model(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def filter_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Drop documents not identified as one of ``languages`` (default: all languages in the ``lang`` column).

    Null texts and texts without letters are dropped. Identical texts, including duplicate rows, are all kept or all
    dropped.
    """
    return train_language_model(docs).keep(docs, languages)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep the already indexed document, or else the one with the largest id.

    Null and empty texts are equal, null ids sort first, and duplicate rows are kept once.
    """
    return drop_exact_duplicates(docs, DigestIndex(spark, index_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Texts without words never match and are kept. Null ids sort last, and duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, width=5))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence.

    Null or empty text yields only the separator token. Duplicate rows are each packed, and other columns are dropped.
    """
    return pack(chunk_documents(docs, BytePairCodec(spark)))


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("exact_dedup", remove_exact_duplicates),
    ("minhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Run all stages on the input ``documents`` table and return the packed chunks.

    Each stage's output is written as Parquet under ``deliveries/<id>/<stage>/rows``, where the id is derived from the
    input files and the requested ``languages``. An interrupted run resumes after its last completed stage.

    If ``output_dir`` is set, the training sequences are written alongside the stages in ``sequences/rows``. The digest
    index also persists in ``output_dir``, so later deliveries to it are deduplicated against earlier ones.
    """
    out = prepare_output_folder(spark, output_dir)
    delivery_key = [
        get_input_fingerprints(spark, sf_dir, ["documents", "labels"]),
        languages and sorted(languages),
    ]
    delivery_folder = (
        out / f"deliveries/{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(delivery_key))}"
    )
    options = {
        "language_id": {"languages": languages},
        "exact_dedup": {"index_dir": out.path},
    }
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _materialize_stage(
            delivery_folder / name,
            partial(stage, spark, docs, sf_dir, **options.get(name, {})),
        )
    if output_dir is not None:
        _materialize_stage(
            delivery_folder / "sequences", partial(assemble_sequences, docs)
        )
    return docs


def _materialize_stage(folder: Folder, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Return a stage's output, computing and writing it unless already published. Scratch data is cleaned up."""
    if folder.published() is None:
        with folder.publishing(), scratch_scope():
            (folder / "rows").write_table(build_df())
    return (folder / "rows").read_table()
