"""DuckDB reference SQL that defines the expected results of some queries, independently of the Spark code.

Each file is named after its query. Files that start with ``_`` hold shared table expressions, which
other files include through a ``{name}`` placeholder.
"""

from __future__ import annotations

from importlib import resources


def get_sql_statements() -> dict[str, str]:
    """Return the SQL statements keyed by query name. They reference the snapshot's tables by name."""
    statements = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    shared_expressions = {
        name[1:]: statements.pop(name)
        for name in list(statements)
        if name.startswith("_")
    }
    for name, expression in shared_expressions.items():
        statements = {
            query_name: sql.replace(f"{{{name}}}", expression)
            for query_name, sql in statements.items()
        }
    return dict(sorted(statements.items()))
