"""Write pages as WARC transactions, read WARC records, and assemble the records into captures."""

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terrapanel.functions.quoting import to_columns
from terrapanel.llm.blocks import BLOCK_BYTES
from terrapanel.llm.skew import SaltedGroups
from terrapanel.llm.warc_format import (
    HEADER_TERMINATOR,
    PART_BYTES,
    Fields,
    compress_record,
    read_archive,
)
from terrapanel.sources.folders import Folder, prepare_output_folder
from terrapanel.sources.listing import change_extensions, list_files
from terrapanel.sources.storage import open_file

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "page-id"

RECORD_SCHEMA = """
    archive STRING, record_type STRING, record_id STRING, concurrent_to ARRAY<STRING>, refers_to STRING,
    target_uri STRING, date STRING, http_header STRING, payload_bytes BIGINT, payload_digest STRING, payload BINARY"""

# Characters allowed in a URI besides letters and digits; all others are percent-encoded.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_PAGE_BATCH_SIZE = 256
_BYTES_PER_TASK = 32 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str | None = None,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> str:
    """Write pages ``(page_id, url, html)`` as ``.warc.gz`` files, one per task, and return the output folder.

    Each page produces a response, a request and a metadata record holding its id. The payload is the UTF-8 encoded
    html, or empty if that is null. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the smallest ``page_id`` (nulls last) stores the payload, and the others get revisit records. A null url becomes
    ``about:blank``, and characters not allowed in a URI are percent-encoded. Duplicate rows are written again with the
    same record ids. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url_expr = "coalesce(nullif(make_valid_utf8(url), ''), 'about:blank') AS url"
    with_payloads = pages.selectExpr(
        "page_id", url_expr, "binary(coalesce(html, '')) AS payload"
    )
    by_digest = SaltedGroups(
        with_payloads.withColumn("digest", F.sha2("payload", 256)),
        "digest",
        spread_by="page_id",
    )
    originals = (
        by_digest.summarize(
            "min(struct(page_id IS NULL, page_id, url)) AS first",
            f"count(*) > 1 AND min(octet_length(payload)) >= {min_revisit_bytes} AS is_revisited",
        )
        .where("is_revisited")
        .selectExpr(
            "digest", "salts", "first.page_id AS first_id", "first.url AS first_url"
        )
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAGE_BATCH_SIZE):
                chunk = batch.slice(start, _PAGE_BATCH_SIZE).to_pylist()
                yield pa.record_batch(
                    {
                        "records": [
                            _strip_trailing_zero_byte(_build_page_records(date, **page))
                            for page in chunk
                        ]
                    }
                )

    transactions = by_digest.attach(originals, "left", heavy_rows=True).mapInArrow(
        serialize, "records BINARY"
    )
    folder = prepare_output_folder(pages.sparkSession, output_dir) / "archives"
    # The text writer passes bytes through unchanged and commits each task's file exactly once, even with retries.
    writer = transactions.selectExpr("string(records)").write.mode("overwrite")
    writer.text(folder.path, compression="none", lineSep="\0")
    change_extensions(folder, ".txt", ".warc.gz")
    return folder.path


def read_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files under a folder into one ``RECORD_SCHEMA`` row per record.

    ``payload`` is the block as transferred, without its ``http_header``. Its size and SHA-256 are computed rather than
    read from the record's header fields. Bytes that do not form a valid record (e.g. after truncation, a bit flip or an
    incorrect length) produce a ``damaged`` row, and all later intact records are still read. Each file is streamed.
    """
    archives = list_files(Folder(spark, archive_dir)).where(
        "endswith(path, '.warc.gz') OR endswith(path, '.warc')"
    )
    num_files, num_bytes = archives.agg(F.count("*"), F.sum("file_bytes")).first()
    num_tasks = max(
        1,
        min(
            num_files,
            max(
                (num_bytes or 0) // _BYTES_PER_TASK,
                2 * spark.sparkContext.defaultParallelism,
            ),
        ),
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            with open_file(uri, PART_BYTES) as file:
                records = read_archive(file, is_compressed=uri.endswith(".gz"))
                yield from _to_record_batches(
                    (
                        _parse_record_row(uri.rpartition("/")[2], *record)
                        for record in records
                    ),
                    schema,
                )

    return (
        archives.select("uri").repartition(num_tasks).mapInArrow(parse, RECORD_SCHEMA)
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per response or revisit, joined with the other records of its transaction.

    A request or metadata record belongs to a capture if either references the other in ``WARC-Concurrent-To``, or both
    reference the same record; they may be in different files. A record referenced by several captures, such as a file's
    warcinfo, does not identify a transaction. Records are deduplicated by id. Records with no id, of other types or
    with no matching capture are dropped. All input columns are preserved. The input is scanned several times, so
    materialize it first.

    The result has ``record_id``, the ``response`` record, and the arrays ``requests`` and ``metadata`` sorted by id.
    A revisit also has ``original``: the id, payload size and digest of the response it refers to, or null if that
    response is not in the input.
    """
    nested = records.where("record_id IS NOT NULL").select(
        F.struct("*").alias("record")
    )
    captures = nested.where("record.record_type IN ('response', 'revisit')")
    auxiliary = nested.where("record.record_type IN ('request', 'metadata')")

    join_key = "explode(array_union(array(record.record_id), coalesce(record.concurrent_to, array()))) AS handle"
    id_expr = "IF(bool_or(record_id = handle), handle, IF(min(record_id) = max(record_id), min(record_id), NULL))"
    lookup = (
        captures.selectExpr("record.record_id", join_key)
        .groupBy("handle")
        .agg(F.expr(id_expr).alias("record_id"))
    )
    linked = auxiliary.selectExpr(
        "record.record_id AS own_id", "record", join_key
    ).join(lookup.dropna(), "handle")
    template = "sort_array(collect_list(struct(own_id, record)) FILTER (WHERE record.record_type = '{}')).record AS {}"
    aggregates = to_columns(
        template.format("request", "requests"), template.format("metadata", "metadata")
    )
    transactions = (
        linked.dropDuplicates(["record_id", "own_id"])
        .groupBy("record_id")
        .agg(*aggregates)
    )

    responses = captures.selectExpr(
        "record.record_id", "record AS response"
    ).dropDuplicates(["record_id"])
    return (
        responses.join(transactions, "record_id", "left")
        .join(_resolve_revisits(records), "record_id", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
        )
    )


def _resolve_revisits(records: DataFrame) -> DataFrame:
    """Look up the response each revisit refers to. The join is salted because ``refers_to`` can be heavily skewed."""
    references = (
        records.where("record_type = 'revisit'")
        .select("record_id", "refers_to")
        .dropna()
    )
    revisits = SaltedGroups(references, "refers_to", spread_by="record_id")
    responses = records.where("record_type = 'response'").selectExpr(
        "record_id AS refers_to",
        "struct(record_id, payload_bytes, payload_digest) AS original",
    )
    resolved = revisits.attach(
        revisits.summarize().join(responses.distinct(), "refers_to")
    )
    return resolved.groupBy("record_id").agg(F.min("original").alias("original"))


def _build_page_records(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    first_id: int | None,
    first_url: str | None,
) -> bytes:
    """Serialize a page's response (or revisit), request and metadata records.

    ``first_id`` and ``first_url`` identify the original page and are set only for deduplicated payloads.
    """

    def make_id(record_type: str, *page_key: object) -> str:
        """Return a deterministic record id that is stable across retries and can be recomputed by other tasks."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((record_type, date, digest, *page_key))).urn}>"

    uri = quote(url, _URI_SAFE_CHARS)
    capture_id = make_id("capture", page_id, url)

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra: dict[str, str],
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return compress_record(fields | extra | {"Content-Type": content_type}, block)

    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    record_type, block, fields = (
        "response",
        http_header.encode() + payload,
        {"WARC-Payload-Digest": f"sha256:{digest}"},
    )
    if first_url is not None and (first_id, first_url) != (page_id, url):
        record_type, block = "revisit", http_header.encode()
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_id("capture", first_id, first_url)
        fields["WARC-Refers-To-Target-URI"] = quote(first_url, _URI_SAFE_CHARS)
        fields["WARC-Refers-To-Date"] = date

    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    metadata = b"" if page_id is None else f"{PAGE_ID_FIELD}: {page_id}\r\n".encode()
    link = {"WARC-Concurrent-To": capture_id}
    return (
        build_record(
            record_type, capture_id, "application/http; msgtype=response", block, fields
        )
        + build_record(
            "request",
            make_id("request", page_id, url),
            "application/http; msgtype=request",
            request,
            link,
        )
        + build_record(
            "metadata",
            make_id("metadata", page_id, url),
            "application/warc-fields",
            metadata,
            link,
        )
    )


def _strip_trailing_zero_byte(members: bytes) -> bytes:
    """Strip the final zero byte from gzip members; the text writer adds it back as the line separator.

    A member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB. If the last
    member is larger, an empty member is appended first.
    """
    return (members + gzip.compress(b"", mtime=0) if members[-1] else members)[:-1]


def _parse_record_row(archive: str, fields: Fields | None, block: bytes) -> dict:
    first_values = {
        name: values[0]
        for name, values in (fields or {"warc-type": ["damaged"]}).items()
    }
    header, payload = None, block
    if first_values.get("content-type", "").lower().startswith("application/http"):
        header, _, payload = block.partition(HEADER_TERMINATOR)
    return {
        "archive": archive,
        "record_type": first_values.get("warc-type", "").lower(),
        "record_id": first_values.get("warc-record-id"),
        "concurrent_to": (fields or {}).get("warc-concurrent-to", []),
        "refers_to": first_values.get("warc-refers-to"),
        "target_uri": first_values.get("warc-target-uri"),
        "date": first_values.get("warc-date"),
        "http_header": None if header is None else header.decode("latin-1"),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload,
    }


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += record["payload_bytes"] + 1024
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
