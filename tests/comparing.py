"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import io
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from dataclasses import dataclass
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema

from orderlake.plans.plain_sql import build_standalone_sql, with_cleaned_inputs
from orderlake.schemas import TABLES
from orderlake.sources.tables import table_path

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


@dataclass(frozen=True)
class Result:
    """A DataFrame with its collected rows."""

    frame: DataFrame
    rows: list[Row]

    @classmethod
    def of(cls, df: DataFrame) -> "Result":
        return cls(df, df.collect())

    @property
    def plan(self) -> str:
        """The physical plan that produced the rows."""
        with redirect_stdout(io.StringIO()) as output:
            self.frame.explain()
        return output.getvalue()

    def pick(self, *columns: str) -> list[tuple]:
        return [tuple(row[name] for name in columns) for row in self.rows]

    def column(self, name: str) -> list:
        return [row[name] for row in self.rows]


def connect(data_dir: str):
    """Open a DuckDB connection with a view per table. Missing tables are registered as empty."""
    connection = duckdb.connect(config={"threads": 1})
    for name in TABLES:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        else:
            connection.register(name, to_arrow_schema(TABLES[name]).empty_table())
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the cleaned inputs."""
    return connect(data_dir).execute(with_cleaned_inputs(sql)).fetchall()


def assert_matches_sql(
    result: DataFrame | Result, query: Callable, data_dir: str
) -> None:
    """Assert that types and rows match the query's reference SQL for the columns it selects."""
    result = Result.of(result) if isinstance(result, DataFrame) else result
    connection = connect(data_dir)
    sql = build_standalone_sql(query)
    sql_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    types = {
        name: _SPARK_TYPES.get(dtype.lower(), dtype.lower())
        for name, dtype, *_ in sql_schema
    }
    assert [column for column in result.frame.dtypes if column[0] in types] == list(
        types.items()
    )
    assert_same_rows(result.pick(*types), connection.execute(sql).fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    actual = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), (
        actual[len(expected) :] or expected[len(actual) :]
    )[:3]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: Sequence) -> list:
    return [
        (0, 0) if value is None else (1, 0) if value != value else (2, value)
        for value in row
    ]
