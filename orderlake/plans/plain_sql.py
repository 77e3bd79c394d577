"""Plain SQL reference implementations that document the queries and verify them in tests.

Each query's SQL is stored next to its module as ``<query>.sql``. It runs on DuckDB against views
named after the tables, is not optimized for scale, and omits columns that the input does not
determine, such as surrogate keys and estimates. All statements build on ``cleaned_inputs.sql``.
"""

from collections.abc import Callable
from importlib import resources


def read_query_sql(query: Callable) -> str | None:
    """Read the SQL file next to a query's module, or return None if it does not exist."""
    file = (
        resources.files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    )
    return file.read_text("utf-8") if file.is_file() else None


def build_standalone_sql(query: Callable) -> str | None:
    """Return self-contained SQL for an ``orderlake.plans`` query, or None if it has no SQL file."""
    statement = read_query_sql(query)
    return statement and with_cleaned_inputs(statement)


def with_cleaned_inputs(statement: str) -> str:
    """Prepend the shared common table expressions (CTEs) to a statement."""
    ctes = (resources.files(__package__) / "cleaned_inputs.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{statement}\n)"
