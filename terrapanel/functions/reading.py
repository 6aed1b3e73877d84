"""Lenient parsing of numbers, dates, years and months from strings. Unparseable values become null.

Spark's casts are too permissive for published tables (``12d`` casts to a double, ``2021`` to a date), so values are
validated with a regex before casting. The most common format is tried first. Results do not depend on the session
time zone or ANSI mode.
"""

from terrapanel.functions.months import MONTH_NAMES
from terrapanel.functions.quoting import sql_literals, map_lookup
from terrapanel.functions.text import (
    ascii_lower,
    finite_or_null,
    is_missing,
    present,
    trim,
)

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INTEGER_PATTERN = r"[+-]?\d++"
_SHORT_DECIMAL_PATTERN = r"-?\d{1,20}+(?:\.\d++)?"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_UTC_DATE_PATTERN = (
    rf"{_ISO_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}Z?)?|{_YEAR_PATTERN}/\d\d/\d\d"
)
_OFFSET_TIMESTAMP_PATTERN = rf"{_ISO_DATE_PATTERN}[ T]{_TIME_PATTERN}[+-]\d\d:\d\d"
_US_DATE_PATTERN = rf"(\d\d?)/(\d\d?)/({_YEAR_PATTERN})"
_RFC_1123_TIMESTAMP_PATTERN = (
    rf"[A-Za-z]{{3}}, \d\d [A-Z][a-z][a-z] {_YEAR_PATTERN} {_TIME_PATTERN} GMT"
)

_MONTH_BY_NAME = {name: number for number, name in enumerate(MONTH_NAMES, start=1)}
_MONTH_BY_ABBREVIATION = {name[:3]: number for name, number in _MONTH_BY_NAME.items()}


def _full_match(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def _full_match_padded(text: str, pattern: str) -> str:
    return _full_match(
        text, rf"\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+"
    )


def _try_cast_double(text: str) -> str:
    return f"try_cast({trim(text)} AS DOUBLE)"


def read_number(text: str) -> str:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    return f"""CASE
        WHEN {_full_match(text, _SHORT_DECIMAL_PATTERN)} THEN try_cast({text} AS DOUBLE)
        WHEN {_full_match_padded(text, _NUMBER_PATTERN)} THEN {finite_or_null(_try_cast_double(text))}
    END"""


def read_date(text: str) -> str:
    """Parse a date or timestamp string into a UTC date.

    Accepts ``2021-03-05``, ``2021/03/05``, ``3/5/2021`` (month first), ``2021-03-05T14:00:00`` (``T`` or a space as
    the separator, with an optional ``Z`` or offset) and ``Fri, 05 Mar 2021 14:00:00 GMT``.
    """
    trimmed = trim(text)
    rfc_month = map_lookup(f"substr({trimmed}, 9, 3)", _MONTH_BY_ABBREVIATION)
    utc_date = f"date_from_unix_date(int(floor(unix_seconds(try_cast({trimmed} AS TIMESTAMP_LTZ)) / 86400)))"
    return f"""CASE
        WHEN {_full_match(text, _ISO_DATE_PATTERN)} THEN try_cast({text} AS DATE)
        WHEN {_full_match_padded(text, _UTC_DATE_PATTERN)} THEN try_cast(replace(substr({trimmed}, 1, 10), '/', '-') AS DATE)
        WHEN {_full_match_padded(text, _RFC_1123_TIMESTAMP_PATTERN)}
            THEN try_cast(concat(substr({trimmed}, 13, 4), '-', {rfc_month}, '-', substr({trimmed}, 6, 2)) AS DATE)
        WHEN {_full_match_padded(text, _US_DATE_PATTERN)}
            THEN try_cast(regexp_replace({trimmed}, r'{_US_DATE_PATTERN}', '$3-$1-$2') AS DATE)
        WHEN {_full_match_padded(text, _OFFSET_TIMESTAMP_PATTERN)} AND year({utc_date}) BETWEEN 1 AND 9999 THEN {utc_date}
    END"""


def to_bounded_int(number: str, max_value: int) -> str:
    """Cast a numeric value to an int if it is a whole number from 1 to ``max_value``, otherwise return null."""
    return f"IF({number} >= 1 AND {number} <= {max_value} AND {number} % 1 = 0, try_cast({number} AS INT), NULL)"


def _parse_bounded_int(text: str, max_value: int) -> str:
    return f"IF({_full_match_padded(text, _NUMBER_PATTERN)}, {to_bounded_int(_try_cast_double(text), max_value)}, NULL)"


def read_year(value: str, data_type: str = "string") -> str:
    """Parse a year as an integer from 1 to 9999."""
    if data_type != "string":
        return to_bounded_int(value, 9999)
    return f"IF({_full_match(value, _YEAR_PATTERN)}, try_cast({value} AS INT), {_parse_bounded_int(value, 9999)})"


def _parse_month_prefix(text: str) -> str:
    month_by_prefix = {
        abbreviation.lower(): number
        for abbreviation, number in _MONTH_BY_ABBREVIATION.items()
    }
    return map_lookup(ascii_lower(f"substr({trim(text)}, 1, 3)"), month_by_prefix)


def read_month(value: str, data_type: str = "string") -> str:
    """Parse a month from an integer (1 to 12), falling back to a date, then to a three-letter English month prefix."""
    if data_type != "string":
        return to_bounded_int(value, 12)
    candidates = (
        map_lookup(value, _MONTH_BY_NAME),
        _parse_bounded_int(value, 12),
        f"month({read_date(value)})",
        _parse_month_prefix(value),
    )
    return f"coalesce({', '.join(candidates)})"


def detect_month_format(text: str) -> str:
    """Return which :func:`read_month` rule matches the text. ``prefix`` is unreliable: it parses 'decade' as 12."""
    month_names = [
        name.lower() for name in (*_MONTH_BY_NAME, *_MONTH_BY_ABBREVIATION, "Sept")
    ]
    return f"""CASE
        WHEN {is_missing(text)} THEN 'missing'
        WHEN {_parse_bounded_int(text, 12)} IS NOT NULL THEN 'number'
        WHEN {read_date(text)} IS NOT NULL THEN 'date'
        WHEN {ascii_lower(trim(text))} IN ({sql_literals(month_names)}) THEN 'name'
        WHEN {_parse_month_prefix(text)} IS NOT NULL THEN 'prefix'
        ELSE 'none'
    END"""


def read_boolean(text: str) -> str:
    """Parse ``true`` or ``false``, ignoring case."""
    return f"IF({_full_match_padded(text, '(?i:true|false)')}, try_cast({trim(text)} AS BOOLEAN), NULL)"


def parse_as(text: str, data_type: str) -> str:
    """Parse the text as the given Spark type. Integers keep full precision, and ``7.0`` is accepted as an integer."""
    if data_type in ("int", "bigint"):
        number = _try_cast_double(text)
        return f"""CASE
            WHEN {_full_match_padded(text, _INTEGER_PATTERN)} THEN try_cast({trim(text)} AS {data_type})
            WHEN {_full_match_padded(text, _NUMBER_PATTERN)} AND {number} % 1 = 0 THEN try_cast({number} AS {data_type})
        END"""
    parser = {"double": read_number, "date": read_date, "boolean": read_boolean}.get(
        data_type, present
    )
    return f"try_cast({parser(text)} AS {data_type})"


VALUE_KINDS = ("boolean", "date", "decimal", "integer", "text")


def infer_value_kind(text: str) -> str:
    """Infer the narrowest of :data:`VALUE_KINDS` that the text parses as, or null if it is missing.

    Text that starts with an ASCII letter cannot be a number and can only be a date if it contains a time zone, so it
    skips most of the regex checks.
    """
    boolean_or_text = f"IF({read_boolean(text)} IS NULL, 'text', 'boolean')"
    return f"""CASE
        WHEN {is_missing(text)} THEN NULL
        WHEN {text} >= 'A' AND {text} < '~' AND NOT contains({text}, ' GMT') THEN {boolean_or_text}
        WHEN {_full_match_padded(text, _INTEGER_PATTERN)} THEN 'integer'
        WHEN {text} NOT RLIKE '[0-9]' THEN {boolean_or_text}
        WHEN {read_number(text)} IS NOT NULL THEN 'decimal'
        WHEN {read_date(text)} IS NOT NULL THEN 'date'
        ELSE 'text'
    END"""
