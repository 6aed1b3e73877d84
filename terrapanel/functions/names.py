"""Column and table naming helpers. These operate on schema metadata in Python, never on rows."""

import re
from collections import defaultdict
from collections.abc import Iterable
from pathlib import PurePosixPath

from terrapanel.errors import NameCollisionError


def slug_name(label: str) -> str:
    """Slugify a label by lowercasing its ASCII alphanumeric runs and joining them with underscores."""
    return "_".join(re.findall("[A-Za-z0-9]+", label)).lower()


def table_name(output_name: str) -> str:
    """Sanitize a configured output name into a single, safe folder name."""
    return slug_name(PurePosixPath(output_name).stem) or "source"


def derive_source_prefix(output_name: str) -> str:
    """The feature prefix that a cleaned table's name implies: ``clean_gdacs_country_month.csv`` gives ``gdacs``."""
    stem = re.sub(r"\.(csv|parquet)\Z", "", output_name)
    return (
        slug_name(stem.removeprefix("clean_").removesuffix("_country_month"))
        or "source"
    )


def ensure_prefix(prefix: str, column: str) -> str:
    """Add the prefix to a column name unless it is already present."""
    return f"{prefix}_{column.removeprefix(prefix + '_')}"


def find_first_column(candidates: Iterable[str], columns: Iterable[str]) -> str | None:
    """Return the first candidate found in ``columns``, or None."""
    available_columns = set(columns)
    return next(
        (candidate for candidate in candidates if candidate in available_columns), None
    )


def require_unique_names(renames: Iterable[tuple[str, str]]) -> None:
    """Raise if two (old, new) pairs have the same new name, compared case-insensitively as in Spark."""
    old_names_by_new = defaultdict(list)
    for old, new in renames:
        old_names_by_new[new.lower()].append(old)
    collisions = [
        f"{old_names} would all be named {new!r}"
        for new, old_names in old_names_by_new.items()
        if len(old_names) > 1
    ]
    if collisions:
        raise NameCollisionError("; ".join(collisions))
