"""WARC 1.1 (ISO 28500) record framing, with resynchronization after corrupt data."""

import gzip
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

WARC_MAGIC = "WARC/1."
HEADER_TERMINATOR = b"\r\n\r\n"

# Records declaring a larger block are treated as corrupt, which limits how much a reader buffers for a bad length.
MAX_BLOCK_BYTES = 256 << 20
PART_BYTES = 1 << 20

Fields = dict[str, list[str]]
# A record's header fields and content block. The fields are None for bytes that do not form a valid record.
Record = tuple[Fields | None, bytes]

_WARC_MAGIC_BYTES = WARC_MAGIC.encode()
_GZIP_MAGIC = b"\x1f\x8b\x08"
_COMPRESSED_CHUNK_BYTES = 1 << 13


def compress_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, which archive tools require to seek to it."""
    header = "".join(
        [
            f"{WARC_MAGIC}1\r\n",
            *(f"{name}: {value}\r\n" for name, value in fields.items()),
        ]
    )
    record = (
        f"{header}Content-Length: {len(block)}".encode()
        + HEADER_TERMINATOR
        + block
        + HEADER_TERMINATOR
    )
    return gzip.compress(record, compresslevel=1, mtime=0)


def parse_header_fields(header: bytes) -> Fields:
    """Parse ``Name: value`` lines into values keyed by lowercase name. An indented line continues the previous one."""
    fields = defaultdict(list)
    for line in (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    ):
        name, colon, value = line.partition(":")
        if colon:
            fields[name.lower()].append(value.strip())
    return dict(fields)


def read_archive(file: BinaryIO, is_compressed: bool) -> Iterator[Record]:
    """Stream the records from a WARC file of any size.

    Records never span gzip members. If a member is truncated or fails its checksum, its last record is reported as
    corrupt and reading resumes at the next member found.
    """
    if not is_compressed:
        yield from split_records(iter(partial(file.read, PART_BYTES), b""))
        return
    file_size = file.seek(0, 2)
    offset = 0
    is_resyncing = False
    while offset < file_size:
        file.seek(offset)
        member, pending_record = _GzipMember(file), None
        for record in split_records(member.inflated()):
            if pending_record:
                yield pending_record
            pending_record = record
        if member.is_whole and pending_record:
            yield pending_record
        elif not member.is_whole and (pending_record or not is_resyncing):
            yield None, pending_record[1] if pending_record else b""
        is_resyncing = not member.is_whole
        offset = _find_next_member(file, offset + 1) if is_resyncing else file.tell()


def split_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Split a stream of uncompressed byte chunks into records.

    Records are framed by their declared length, so a block may itself look like a record. A length is accepted only if
    it ends at a record boundary. After corrupt data, reading resumes at the next record that has an id.
    """
    buffer = _StreamBuffer(chunks)
    corrupt_bytes = bytearray()
    is_resyncing = False
    while buffer.has(1):
        fields, block_start, block_end = _parse_record_frame(buffer)
        if fields and (not is_resyncing or "warc-record-id" in fields):
            if corrupt_bytes.strip():
                yield None, bytes(corrupt_bytes)
            yield fields, buffer.take(block_end)[block_start:]
            corrupt_bytes, is_resyncing = bytearray(), False
            continue
        next_offset = buffer.find(_WARC_MAGIC_BYTES, 1)
        skipped = buffer.take(
            next_offset if next_offset > 0 else PART_BYTES - len(_WARC_MAGIC_BYTES)
        )
        corrupt_bytes += skipped
        is_resyncing = is_resyncing or not skipped.isspace()
        if len(corrupt_bytes) >= PART_BYTES:
            yield None, bytes(corrupt_bytes)
            corrupt_bytes.clear()
    if corrupt_bytes.strip():
        yield None, bytes(corrupt_bytes)


class _StreamBuffer:
    """Lookahead buffer of bytes read from a stream but not yet consumed."""

    def __init__(self, chunks: Iterable[bytes]):
        self._parts, self.data = iter(chunks), bytearray()

    def has(self, size: int) -> bool:
        while len(self.data) < size and (chunk := next(self._parts, None)) is not None:
            self.data += chunk
        return len(self.data) >= size

    def find(self, marker: bytes, start: int) -> int:
        """Return the marker's offset within the next ``PART_BYTES``, or -1 if not found."""
        self.has(PART_BYTES)
        return self.data.find(marker, start, PART_BYTES)

    def take(self, size: int) -> bytes:
        consumed = bytes(self.data[:size])
        del self.data[:size]
        return consumed


def _parse_record_frame(buffer: _StreamBuffer) -> tuple[Fields | None, int, int]:
    """Return ``(fields, block_start, block_end)`` for the record at the buffer's start; fields are None if invalid."""
    buffer.has(len(_WARC_MAGIC_BYTES))
    header_end = (
        buffer.find(HEADER_TERMINATOR, 0)
        if buffer.data.startswith(_WARC_MAGIC_BYTES)
        else -1
    )
    fields = parse_header_fields(buffer.data[:header_end]) if header_end > 0 else {}
    length = fields.get("content-length", [""])[0]
    if not length.isdecimal() or float(length) > MAX_BLOCK_BYTES:
        return None, 0, 0
    start = header_end + len(HEADER_TERMINATOR)
    end = start + int(length)
    lookahead = len(HEADER_TERMINATOR + _WARC_MAGIC_BYTES)
    buffer.has(end + lookahead)
    tail = buffer.data[end : end + lookahead]
    is_boundary = (
        tail.startswith(HEADER_TERMINATOR)
        or tail.lstrip().startswith(_WARC_MAGIC_BYTES)
        or not tail.strip()
    )
    return fields if is_boundary and buffer.has(end) else None, start, end


class _GzipMember:
    """Reader for the gzip member at the current file offset. Once ``is_whole`` is set, the offset is just past it."""

    def __init__(self, file: BinaryIO):
        self._file, self.is_whole = file, False

    def inflated(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(wbits=31)
        while not decompressor.eof:
            compressed = decompressor.unconsumed_tail or self._file.read(
                _COMPRESSED_CHUNK_BYTES
            )
            try:
                chunk = decompressor.decompress(compressed, PART_BYTES)
            except zlib.error:
                return
            if not compressed and not chunk:
                return
            yield chunk
        self._file.seek(-len(decompressor.unused_data), 1)
        self.is_whole = True


def _find_next_member(file: BinaryIO, start: int) -> int:
    """Return the offset of the first gzip magic number at or after ``start``, or the end of the file."""
    while True:
        file.seek(start)
        data = file.read(_COMPRESSED_CHUNK_BYTES)
        if (index := data.find(_GZIP_MAGIC)) >= 0 or len(
            data
        ) < _COMPRESSED_CHUNK_BYTES:
            return start + (index if index >= 0 else len(data))
        start += len(data) - len(_GZIP_MAGIC)
