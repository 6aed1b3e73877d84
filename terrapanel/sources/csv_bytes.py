"""Executor-side CSV parsing of headers, quote state and record boundaries. Fields are split later in SQL."""

import re
import sys
from collections.abc import Callable, Iterator
from io import BufferedReader

import pyarrow as pa
from pyspark import cloudpickle

from terrapanel.functions.csv_text import FIELD_PATTERN, LFS_POINTER_SIGNATURE
from terrapanel.sources.storage import open_file

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Longer headers or records (e.g. from an unclosed quote in a large file) are treated as errors and not loaded.
LONGEST_RECORD_BYTES = 256 << 20

_BYTE_ORDER_MARK = "\ufeff".encode()
_COMPLETE_RECORD_PATTERN = re.compile(
    rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\Z)".encode()
)
_OPEN_QUOTE_PATTERN = re.compile(
    rf'(?:{FIELD_PATTERN}(?:,|\r?\n))*+"[^"]*+(?:""[^"]*+)*+\Z'.encode()
)


def visit_files(
    batches: Iterator[pa.RecordBatch],
    visit: Callable[[BufferedReader, dict], Iterator[dict]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Call ``visit`` on the file at each row's ``uri`` and emit one row per result, merged with the input row."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        with open_file(row["uri"]) as file:
            yield pa.RecordBatch.from_pylist(
                [row | result for result in visit(file, row)], schema
            )


def read_header(file: BufferedReader, _: dict) -> Iterator[dict]:
    """Yield the ``header_status`` and, if it is ``ok``, the ``header_line`` and the ``body_start`` offset."""
    line = file.readline(LONGEST_RECORD_BYTES)
    is_lfs_pointer = line.startswith(LFS_POINTER_SIGNATURE.encode())
    line = line.removeprefix(_BYTE_ORDER_MARK)
    while line in (b"\n", b"\r\n"):
        line = file.readline(LONGEST_RECORD_BYTES)
    header_bytes = bytearray(line)
    in_quotes = _ends_in_quotes(line, False)
    while in_quotes and (
        line := file.readline(LONGEST_RECORD_BYTES - len(header_bytes))
    ):
        header_bytes += line
        in_quotes = _ends_in_quotes(line, True)

    header_match = len(
        header_bytes
    ) < LONGEST_RECORD_BYTES and _COMPLETE_RECORD_PATTERN.fullmatch(header_bytes)
    if is_lfs_pointer or not header_bytes:
        yield {"header_status": "lfs_pointer" if is_lfs_pointer else "empty"}
    elif header_match and (header := _try_decode(header_match[1])) is not None:
        yield {"header_status": "ok", "header_line": header, "body_start": file.tell()}
    else:
        yield {"header_status": "error"}


def trace_quotes(file: BufferedReader, split: dict) -> Iterator[dict]:
    """Yield the final quote state and the first record offset for the lines that start in a split.

    Both depend on whether the first line starts inside a quoted field, so they are computed for both cases.
    """
    file.seek(split["start"] - 1)
    skipped = file.readline(split["stop"] - split["start"])
    first_line_offset = file.tell() if skipped.endswith(b"\n") else split["stop"]
    lines = file.read(split["stop"] - first_line_offset)
    if lines and not lines.endswith(b"\n"):
        lines += file.readline(LONGEST_RECORD_BYTES)
    continuation_match = _COMPLETE_RECORD_PATTERN.match(b'"' + lines)
    yield {
        "from_outside": _ends_in_quotes(lines, False),
        "from_inside": _ends_in_quotes(lines, True),
        "first_if_outside": first_line_offset if lines else None,
        "first_if_inside": continuation_match
        and first_line_offset + continuation_match.end() - 1,
    }


def count_records(file: BufferedReader, span: dict) -> Iterator[dict]:
    """Yield the span's record count as ``span_records``, or null if it cannot be parsed."""
    records = _parse_records(file, span)
    yield {"span_records": None if records is None else len(records)}


def read_records(file: BufferedReader, span: dict) -> Iterator[dict]:
    """Yield the span's ``records`` in blocks of up to ``block_records``. Always yields at least one block."""
    records = _parse_records(file, span)
    if records is None or len(records) != span["span_records"]:
        raise OSError(f"{span['uri']} has changed since it was opened")
    for offset in range(0, max(len(records), 1), span["block_records"]):
        block = records[offset : offset + span["block_records"]]
        yield {"records": block, "records_before": span["records_before"] + offset}


def _parse_records(file: BufferedReader, span: dict) -> list[str] | None:
    """Return a span's raw records, or None on invalid UTF-8, malformed quoting, or more fields than the header has."""
    file.seek(span["start"])
    size = span["stop"] - span["start"]
    text = _try_decode(file.read(size)) if size <= LONGEST_RECORD_BYTES else None
    if text is None:
        return None
    num_columns = len(span["header"])
    record_pattern = rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN}){{0,{num_columns - 1}}}+)(?:(?:\r?\n)++|\Z)"
    # Fast path: usually each line is one record, and lines without quotes can be validated without the regex.
    lines = list(filter(None, text.replace("\r\n", "\n").split("\n")))
    is_record = re.compile(record_pattern).fullmatch
    if all(
        is_record(line) if '"' in line else line.count(",") < num_columns
        for line in lines
    ):
        return lines
    # A malformed record consumes the rest of the text and produces an empty capture.
    records = re.compile(rf"(?!\Z)(?:{record_pattern}|(?s:.++))").findall(
        text, re.match(r"(?:\r?\n)*+", text).end()
    )
    return None if records and not records[-1] else records


def _ends_in_quotes(lines: bytes, starts_in_quotes: bool) -> bool:
    if b'"' not in lines:
        return starts_in_quotes
    return (
        _OPEN_QUOTE_PATTERN.match(b'"' + lines if starts_in_quotes else lines)
        is not None
    )


def _try_decode(data: bytes) -> str | None:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return None
