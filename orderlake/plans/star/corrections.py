"""Fact corrections: restatements and late-arriving dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup
from orderlake.plans.schedule import LOAD_DATES, Dates, Load, backfill
from orderlake.schemas import ITEM_KEY, LOADED_FACT
from orderlake.sources.lake import open_lake
from orderlake.sources.store import Transaction
from orderlake.sources.tables import read_table
from orderlake.warehouse import inferred
from orderlake.warehouse.arrivals import Tracked
from orderlake.warehouse.restatement import RESTATED_ROWS, restate
from orderlake.warehouse.tables import FACT_TRANSACTIONS
from orderlake.warehouse.writing import replace_rows


def fact_restate_from_replay(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    start_date_key: int = 20231002,
    end_date_key: int = 20231130,
) -> DataFrame:
    """Restate fact rows in a date key range from the raw archive and return each row's outcome.

    If the fact table does not exist yet, it is seeded from ``loaded_fact``.
    """
    with open_lake(spark, lake_dir) as lake:
        if not lake.warehouse.snapshot().folders(FACT_TRANSACTIONS):
            with lake.warehouse.change() as txn:
                replace_rows(
                    txn, FACT_TRANSACTIONS, read_table(spark, data_dir, "loaded_fact")
                )
        restate(
            lake.warehouse,
            read_table(spark, data_dir, "raw_archive"),
            start_date_key,
            end_date_key,
        )
        snapshot = lake.warehouse.snapshot()
    fact = snapshot.read(FACT_TRANSACTIONS).join(
        snapshot.read(RESTATED_ROWS), "transaction_key", "left"
    )
    return fact.select(
        *LOADED_FACT.names, F.coalesce("outcome", F.lit("outside")).alias("outcome")
    )


def fact_inferred_members(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    dates: Dates = LOAD_DATES,
) -> DataFrame:
    """Load an item fact table, using inferred members for late-arriving customers and products."""

    def apply_load(txn: Transaction, staged: Tracked, load: Load) -> None:
        inferred.load_with_inferred_members(txn, staged, load.day)

    with open_lake(spark, lake_dir) as lake:
        fact = backfill(spark, data_dir, lake.root, inferred.FACT, apply_load, dates)
        snapshot = lake.warehouse.snapshot()
    columns = []
    for name, dimension in inferred.DIMENSIONS.items():
        key = dimension.table.key
        was_inferred = F.col(f"{name}_inferred")
        members = snapshot.read(dimension.table).select(key, F.struct("*").alias(name))
        fact, member = lookup(fact, members, key, "inner"), F.col(name)
        columns += [
            key,
            member[dimension.entity].alias(dimension.entity),
            was_inferred,
            F.when(was_inferred, member["filled_on"]).alias(f"{name}_filled_on"),
            *[
                F.nullif(member[attr], F.lit("")).alias(attr)
                for attr in dimension.tracked
            ],
        ]
    return fact.select(*ITEM_KEY, "loaded_on", *columns, "item_price", "payment_value")
