"""Exact deduplication against a persistent index of text digests. Everything runs as Spark SQL."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrapanel.llm.expressions import ascii_lower, sanitize_text
from terrapanel.llm.skew import SaltedGroups
from terrapanel.llm.verdicts import filter_kept_documents, row_identity_columns
from terrapanel.session import get_shuffle_partitions
from terrapanel.sources.external_tables import bucketed_table
from terrapanel.sources.folders import (
    ScratchFolder,
    materialize,
    prepare_output_folder,
    get_shared_folder,
)

LAYOUT_METADATA_FILE = "_layout.json"


class DigestIndex:
    """An index from each text digest to its canonical document ID, bucketed and sorted by digest.

    The index is stored at ``path`` and persists across sessions. Without a path, a temporary index is created in the
    shared folder and removed when the application exits. The number of ``buckets`` is fixed at creation (default: the
    number of shuffle partitions); use :meth:`copy_to` to rebucket. Incoming batches are shuffled to match the buckets,
    while the index is append-only and read without a shuffle. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        root = (
            ScratchFolder(get_shared_folder(spark), "digests")
            if path is None
            else prepare_output_folder(spark, path)
        )
        folder = root / "digest_index"
        layout = folder.read_note(LAYOUT_METADATA_FILE)
        if layout is None:
            layout = {"buckets": buckets or get_shuffle_partitions(spark)}
            folder.write_note(LAYOUT_METADATA_FILE, layout)
        if path is None:
            root.remove_on_exit()
        self._spark = spark
        self._buckets = layout["buckets"]
        schema = StructType.fromDDL("digest BINARY, keep_id BIGINT")
        self._as_table = partial(
            bucketed_table, folder, schema, "digest", self._buckets
        )

    def entries(self) -> DataFrame:
        """Return the ``digest`` and ``keep_id`` of every text currently in the index."""
        with self._as_table() as table:
            return self._spark.table(table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, documents: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and return a deduplication verdict for each row.

        Texts are compared after ASCII lowercasing, with null treated as empty. A text that is already indexed keeps
        its canonical document. Among new duplicates, the largest ``doc_id`` is kept, with null ordered lowest.
        Duplicate rows are each counted and get the same verdict. The operation is idempotent: retrying a batch, even
        after a partial failure, returns the same verdicts and creates no duplicate entries.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in the batch with that text), ``kept``,
        ``text_sha256`` (of the lowercased text) and ``text_hash``.
        """
        digest = F.unhex(F.sha2(ascii_lower(F.col("text")), 256)).alias("digest")
        texts = documents.select(*row_identity_columns(), sanitize_text().alias("text"))
        digest_groups = SaltedGroups(
            materialize(texts.select("doc_id", "text_hash", digest)),
            "digest",
            spread_by="doc_id",
        )
        distinct_digests = materialize(
            digest_groups.summarize("max(doc_id) AS keep_id", "count(*) AS group_size")
        )
        self._append_unseen(distinct_digests.select("digest", "keep_id"))

        resolved = distinct_digests.drop("keep_id").join(
            self.entries().hint("merge"), "digest"
        )
        verdict_exprs = (
            "doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )
        return digest_groups.attach(resolved).selectExpr(
            "doc_id", "keep_id", "group_size", *verdict_exprs, "text_hash"
        )

    def copy_to(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy missing entries into the index at ``path`` and return it, leaving this index unchanged.

        Every batch adds a file to each bucket, whereas a new copy is compacted to one sorted file in each of its
        ``buckets`` (default: same as this index). Rerunning resumes an interrupted copy or brings it up to date.
        """
        target_index = DigestIndex(self._spark, path, buckets or self._buckets)
        target_index._append_unseen(self.entries())
        return target_index

    def _append_unseen(self, entries: DataFrame) -> None:
        with self._as_table() as table:
            self.unseen(entries).repartition(self._buckets, "digest").write.insertInto(
                table
            )


def drop_exact_duplicates(
    documents: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return the documents kept by :meth:`DigestIndex.add`, with all columns. Duplicate rows are returned once."""
    return filter_kept_documents(
        documents, (index or DigestIndex(documents.sparkSession)).add(documents)
    )
