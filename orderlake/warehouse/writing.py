"""Writers for keyed tables that assign surrogate keys and validate constraints before commit."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlake.functions.times import utc_now
from orderlake.operators.joins import prefilter_by_join_keys
from orderlake.operators.keys import surrogate_keys_after
from orderlake.sources.store import Transaction, Snapshot, Table
from orderlake.sources.tables import union_all
from orderlake.sources.workspace import materialize
from orderlake.warehouse.tables import FOREIGN_KEYS, KeyedTable


class ConstraintError(ValueError):
    """Raised when written rows violate a table constraint, aborting the transaction."""


def last_key(snapshot: Snapshot, table: KeyedTable) -> int:
    """Return the highest assigned surrogate key from metadata, without scanning the table."""
    return snapshot.notes(table).get("last_key", 0)


def append_rows(txn: Transaction, table: KeyedTable, df: DataFrame) -> DataFrame:
    """Append rows, assigning ``created_at`` and surrogate keys above all previous keys."""
    return append_keyed_rows(
        txn, table, _apply_layout_and_audit_columns(txn, table, df)
    )


def append_keyed_rows(txn: Transaction, table: KeyedTable, df: DataFrame) -> DataFrame:
    """Append rows whose keys must exceed all previous keys, and return them as read back."""
    metadata = txn.notes(table)
    prev_max_key = last_key(txn, table)
    written_df = txn.append(table, df)
    metrics = _validate_and_collect_metrics(
        table, written_df, first_key=F.min(table.key)
    )
    if metrics.n_rows and metrics.first_key <= prev_max_key:
        raise ConstraintError(
            f"{table.name}: {table.key} {metrics.first_key} is not new"
        )
    metadata["n_rows"] = metadata.get("n_rows", 0) + metrics.n_rows
    metadata["last_key"] = metrics.last_key or prev_max_key
    return written_df


def append_revisions(txn: Transaction, table: KeyedTable, versions: DataFrame) -> None:
    """Append new and changed rows to an SCD Type 2 dimension without rewriting unchanged rows."""
    metadata = txn.notes(table)
    prev_max_key = last_key(txn, table)
    generated_cols = {
        table.key: F.coalesce(table.key, surrogate_keys_after(prev_max_key)),
        "created_at": F.coalesce("created_at", utc_now()),
        "revision": F.coalesce(F.col("revision") + 1, F.lit(0)),
    }
    written_df = txn.append(
        table, table.layout(versions.to(table.schema)).withColumns(generated_cols)
    )
    is_new = F.col("revision") == 0
    is_expired = ~F.col("is_current")
    metrics = _validate_and_collect_metrics(
        table, written_df, n_new=F.count_if(is_new), n_expired=F.count_if(is_expired)
    )
    metadata["n_rows"] = metadata.get("n_rows", 0) + metrics.n_new
    metadata["n_expired"] = metadata.get("n_expired", 0) + metrics.n_expired
    metadata["last_key"] = max(metrics.last_key or 0, prev_max_key)


def replace_rows(txn: Transaction, table: KeyedTable, df: DataFrame) -> DataFrame:
    """Overwrite the table with ``df``, assigning surrogate keys if it has no key column."""
    keyed_df = (
        table.layout(df)
        if table.key in df.columns
        else _apply_layout_and_audit_columns(txn, table, df)
    )
    written_df = txn.replace(table, keyed_df.to(table.schema))
    metrics = _validate_and_collect_metrics(table, written_df)
    max_key = max(metrics.last_key or 0, last_key(txn, table))
    txn.notes(table).clear()
    txn.notes(table).update(n_rows=metrics.n_rows, last_key=max_key)
    return written_df


def check_foreign_keys(snapshot: Snapshot, *fact_dfs: DataFrame) -> None:
    """Verify that every non-null foreign key in ``fact_dfs`` matches exactly one dimension row."""

    def extract_foreign_keys(df: DataFrame) -> DataFrame:
        key_structs = [
            _entry(table, column)
            for table, _, columns in FOREIGN_KEYS
            for column in columns
            if column in df.columns
        ]
        return df.select(F.inline(F.array(*key_structs))).where(F.isnotnull("key"))

    foreign_keys = materialize(
        union_all(map(extract_foreign_keys, fact_dfs)).distinct()
    )
    dimension_keys = union_all(
        snapshot.read(table).select(_entry(table, key).alias("entry")).select("entry.*")
        for table, key, _ in FOREIGN_KEYS
    )
    unique_keys = (
        prefilter_by_join_keys(dimension_keys, foreign_keys, "key")
        .groupBy("dimension", "key")
        .count()
        .where("count = 1")
    )
    if violation := foreign_keys.join(
        unique_keys, ["dimension", "key"], "left_anti"
    ).first():
        raise ConstraintError(
            f"{violation.dimension} has no single row with the key {violation.key}"
        )


def _entry(table: Table, column: str) -> Column:
    return F.struct(
        F.lit(table.name).alias("dimension"), F.col(column).cast("long").alias("key")
    )


def _apply_layout_and_audit_columns(
    txn: Transaction, table: KeyedTable, df: DataFrame
) -> DataFrame:
    generated_cols = {
        table.key: surrogate_keys_after(last_key(txn, table)),
        "created_at": utc_now(),
    }
    return table.layout(df).withColumns(generated_cols)


def _validate_and_collect_metrics(
    table: KeyedTable, written_df: DataFrame, **metric_exprs: Column
) -> Row:
    """Validate key and not-null constraints on the persisted rows and collect metrics in one pass."""
    non_null_counts = {f"n_{name}": F.count(name) for name in table.required}
    metric_exprs |= {
        "n_rows": F.count("*"),
        "n_keys": F.count_distinct(table.key),
        "last_key": F.max(table.key),
    }
    metrics = written_df.agg(
        *[expr.alias(name) for name, expr in (metric_exprs | non_null_counts).items()]
    ).first()
    if metrics.n_keys != metrics.n_rows:
        raise ConstraintError(f"{table.name}: {table.key} is null or repeated")
    for name in table.required:
        if n_nulls := metrics.n_rows - metrics[f"n_{name}"]:
            raise ConstraintError(f"{table.name}: {name} is null in {n_nulls} rows")
    return metrics
