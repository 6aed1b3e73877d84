"""Calendar month expressions. A month index is ``year * 12 + month``, so consecutive months differ by one."""

from terrapanel.functions.quoting import sql_literals

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Expressions over the panel's ``year`` and ``month`` columns.
HAS_YEAR_MONTH = "(year IS NOT NULL AND month IS NOT NULL)"
MONTH_INDEX = "(year * 12 + month)"
MONTH_START = "make_date(year, month, 1)"
MONTH_NAME = f"get(array({sql_literals(MONTH_NAMES)}), month - 1)"


def year_from_index(index: str) -> str:
    """Return the year of a month index."""
    return f"int(({index} - 1) DIV 12)"


def month_from_index(index: str) -> str:
    """Return the month (1 to 12) of a month index."""
    return f"(({index} - 1) % 12 + 1)"


def month_start_from_index(index: str) -> str:
    """Return the first day of the month for a month index."""
    return f"make_date({year_from_index(index)}, {month_from_index(index)}, 1)"
