"""Reference DuckDB queries that the tests use to verify job output.

Each query is in the ``sql`` directory next to its job. They favor clarity over performance and are
not used to produce results. A ``-- uses: a, b`` line declares dependencies on other queries.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a reference query with its dependencies inlined as CTEs.

    The input tables must be registered as views under their table names.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"(?m)^-- uses:(.*)$", sql))
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
