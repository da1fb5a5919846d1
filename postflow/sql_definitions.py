"""Reference DuckDB SQL for the queries, used by the tests to validate the Spark jobs.

Each query is defined in ``sql/<query name>.sql`` in its package. A ``{{name}}`` placeholder expands
to the shared expression or subquery in ``operators/sql/<name>.sql``.
"""

from __future__ import annotations

import re
from importlib import resources

_QUERY_PACKAGES = ("postflow.plans", "postflow.streaming")
_FRAGMENT_PACKAGE = "postflow.operators"


def load_sql_statements(package: str) -> dict[str, str]:
    """Load the files in a package's ``sql`` folder, keyed by name without the ``.sql`` suffix."""
    files = (resources.files(package) / "sql").iterdir()
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}


def expand_fragments(statement: str) -> str:
    """Recursively expand fragment placeholders so the statement depends only on input tables."""
    fragments = load_sql_statements(_FRAGMENT_PACKAGE)
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{expand_fragments(fragments[match[1]])})",
        statement,
    )


def load_query_definitions() -> dict[str, str]:
    """Load the expanded SQL for every query with an exact result, keyed by query name."""
    return {
        name: expand_fragments(statement)
        for package in _QUERY_PACKAGES
        for name, statement in sorted(load_sql_statements(package).items())
    }
