"""Run ad hoc SQL against any layer of a lake by table name."""

import re
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame

from orderlake.events.kinds import KINDS
from orderlake.events.replay import REPLAYED_TABLES
from orderlake.schemas import STAGING_TABLES
from orderlake.sources.lake import Lake
from orderlake.sources.tables import read_table
from orderlake.streaming.live import get_live_tables
from orderlake.warehouse.refresh import STAR_TABLES
from orderlake.warehouse.tables import REFRESH_LOG


def get_table_readers(lake: Lake) -> dict[str, Callable[[], DataFrame]]:
    """Map table names to reader functions. Star schema tables share one warehouse snapshot."""
    snapshot = lake.warehouse.snapshot()
    live_tables = get_live_tables(lake.staging)
    replay_store = lake.store("replayed")
    return {
        "raw_events": lake.read_raw,
        **{kind.table: partial(lake.read_processed, kind) for kind in KINDS},
        **{
            f"replayed_{table.name}": partial(replay_store.read, table)
            for table in REPLAYED_TABLES.values()
        },
        **{
            name: partial(read_table, lake.spark, lake.staging, name)
            for name in STAGING_TABLES
        },
        **{
            table.name: partial(snapshot.read, table)
            for table in (*STAR_TABLES, REFRESH_LOG)
        },
        **{
            name: partial(table.read, lake.live(name))
            for name, table in live_tables.items()
        },
    }


def run_sql(lake: Lake, statement: str) -> DataFrame:
    """Run a SQL statement, registering only the tables it names as temp views for this call."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    with ExitStack() as stack:
        for name, read in get_table_readers(lake).items():
            if name in tokens:
                read().createTempView(name)
                stack.callback(lake.spark.catalog.dropTempView, name)
        return lake.spark.sql(statement)
