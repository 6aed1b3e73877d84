"""Common aggregate expressions. All use fixed-size state, so they are partially aggregated before the shuffle."""

from collections.abc import Sequence

from terrapanel.functions.quoting import literal, map_lookup

# Statistics are reported to this many decimals, which hides the effect of summation order on doubles.
DECIMALS = 9


def total(value: str) -> str:
    """Sum the non-null values, returning 0 if there are none."""
    return f"coalesce(sum({value}), 0)"


def most_frequent(value: str, count: str) -> str:
    """Return the most frequent non-null value, given one count per value. Ties resolve to the smallest value."""
    return f"min(named_struct('rank', -{count}, 'value', {value})) FILTER (WHERE {value} IS NOT NULL).value"


def nulls_last_sort_fields(*columns: str) -> str:
    """Return struct fields that make ``min`` order by these columns with nulls last."""
    return ", ".join(f"{column} IS NULL, {column}" for column in columns)


def bitmask_agg(value: str, members: Sequence[str]) -> str:
    """Aggregate values into a bitmask of up to 63 known members, so Spark can still use hash aggregation."""
    bits = map_lookup(
        value, {member: 1 << position for position, member in enumerate(members)}
    )
    return f"coalesce(bit_or({bits}), 0)"


def bitmask_to_string(bitmask: str, members: Sequence[str]) -> str:
    """Decode a :func:`bitmask_agg` result into a ``|``-separated string, in ``members`` order."""
    names = (
        f"IF(getbit({bitmask}, {position}) = 1, {literal(member)}, NULL)"
        for position, member in enumerate(members)
    )
    return f"concat_ws('|', {', '.join(names)})"


def percent(numerator: str, denominator: str) -> str:
    """Return one count as a percentage of another, to four decimals. Decimal math keeps half-even rounding exact."""
    return f"double(bround(try_divide(CAST({numerator} AS DECIMAL(16)), CAST({denominator} AS DECIMAL(21))), 6) * 100)"


def has_variance(min_value: str, max_value: str) -> str:
    """Check whether the minimum and maximum differ by more than floating-point noise."""
    return f"round({min_value}, {DECIMALS}) < round({max_value}, {DECIMALS})"


def pearson(sum_products: str, sum_squares_a: str, sum_squares_b: str) -> str:
    """Compute the Pearson correlation from sums of centred products and squares, or null if it is undefined."""
    return f"round(nanvl(try_divide({sum_products}, sqrt({sum_squares_a}) * sqrt({sum_squares_b})), NULL), {DECIMALS})"
