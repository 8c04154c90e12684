"""DuckDB reference SQL that independently computes the expected query results from the input tables.

A file in the `sql` directory can include another as a subquery with a `{{name}}` placeholder.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def has_expected_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Queries based on estimates or trained models have none."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """Return a query's reference SQL as one self-contained statement, expanding placeholders recursively."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )
