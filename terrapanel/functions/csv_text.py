"""Parse CSV text stored in a column.

``from_csv`` needs one schema for all rows and tolerates malformed quoting. Landed files each have their own header and
must be rejected if corrupt, so they are parsed with regular expressions instead. All quantifiers are possessive, so
matching takes linear time and constant stack space regardless of file or field length.
"""

# Prefix of a Git LFS pointer file, a placeholder for data that was never fetched.
LFS_POINTER_SIGNATURE = "version https://git-lfs."

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED_FIELD_PATTERN = r'(?!")[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
FIELD_PATTERN = f"(?:{_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"
# Captures the next line if it has at most %d delimiters. Otherwise consumes the remaining text without capturing.
_LINE_PATTERN = rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)(?:({FIELD_PATTERN}(?:,{FIELD_PATTERN}){{0,%d}}+)(?:\r?\n|\z)|(?s:.++))"
_UNLIMITED_WIDTH = 2**31 - 1


def is_lfs_pointer(content: str) -> str:
    """Check whether the content is a Git LFS pointer."""
    return f"startswith({content}, '{LFS_POINTER_SIGNATURE}')"


def has_no_records(content: str) -> str:
    """Check whether well-formed CSV text contains only a header. Only the header is scanned."""
    return rf"{content} RLIKE r'\A\x{{FEFF}}?+(?:\r?\n)*+{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+(?:\r?\n)*+\z'"


def extract_header_line(content: str) -> str:
    """Return the header line, or an empty string if it is missing or has malformed quoting."""
    return f"regexp_extract({content}, r'{_LINE_PATTERN % _UNLIMITED_WIDTH}', 1)"


def split_lines(content: str, max_fields: str) -> str:
    """Split CSV text into an array of the header and records, dropping the byte-order mark and empty lines.

    Quoted line breaks are preserved. On malformed quoting or a record with more than ``max_fields`` fields, parsing
    stops and the array ends with an empty string.
    """
    return f"regexp_extract_all({content}, format_string(r'{_LINE_PATTERN}', greatest({max_fields} - 1, 0)), 1)"


def _extract_raw_fields(line: str) -> str:
    return rf"regexp_extract_all(concat({line}, ','), r'\G({FIELD_PATTERN}),', 1)"


def count_fields(line: str) -> str:
    """Count the fields in a CSV line."""
    return f"array_size({_extract_raw_fields(line)})"


def split_fields(line: str) -> str:
    """Split a CSV line into fields and unquote them."""
    unquoted = """IF(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return f"""IF(contains({line}, '"'), transform({_extract_raw_fields(line)}, raw -> {unquoted}), split({line}, ','))"""


def join_fields(fields: str) -> str:
    """Join an array of strings into a CSV line, quoting as needed. Nulls become empty fields."""
    quoted = """concat('"', replace(field, '"', '""'), '"')"""
    return rf"""array_join(transform({fields}, field -> IF(field RLIKE r'[",\r\n]', {quoted}, field)), ',', '')"""
