"""Reference implementations of the jobs in DuckDB SQL, written for clarity rather than speed. Tests compare the two.

A ``.sql`` file alongside the jobs can select from the input tables and from other such files by name. It can also
apply the macros in ``functions/sql`` to a column, as in ``read_date(from_date)``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_DEFINITION_PATHS = {
    path.stem: path for path in _PACKAGE_DIR.glob("functions/sql/*.sql")
}
_QUERY_PATHS = {
    path.stem: path
    for folder in ("plans", "streaming")
    for path in _PACKAGE_DIR.glob(f"{folder}/sql/*.sql")
}


def names() -> list[str]:
    """Return the sorted query names accepted by :func:`build_statement`."""
    return sorted(_QUERY_PATHS)


def build_statement(name: str) -> str:
    """Build the named query as a single SQL statement that depends only on the input tables."""
    return complete(_QUERY_PATHS[name].read_text(encoding="utf-8"))


def complete(query: str) -> str:
    """Prepend a query's dependencies as CTEs and expand all macro calls."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in _QUERY_PATHS and name not in ctes:
                dependency_sql = _QUERY_PATHS[name].read_text(encoding="utf-8")
                resolve_dependencies(dependency_sql)
                ctes[name] = dependency_sql

    def expand_macro(match: re.Match) -> str:
        return f"({_DEFINITION_PATHS[match[1]].read_text(encoding='utf-8').strip().replace('$1', match[2])})"

    resolve_dependencies(query)
    ctes["result"] = query
    sql = (
        "WITH "
        + ",\n".join(f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items())
        + "\nSELECT * FROM result"
    )
    macro_pattern = re.compile(rf"\b({'|'.join(_DEFINITION_PATHS)})\(([\w.]+)\)")
    while macro_pattern.search(sql):
        sql = macro_pattern.sub(expand_macro, sql)
    return sql
