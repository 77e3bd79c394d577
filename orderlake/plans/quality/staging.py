"""Auditing, profiling and deduplication of the staging tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from orderlake import schemas
from orderlake.events.kinds import KINDS, EventKind
from orderlake.operators.dedup import first_with_counts
from orderlake.operators.ordered import with_previous
from orderlake.session import run_concurrently
from orderlake.sources.folder import Folder
from orderlake.sources.lake import open_lake
from orderlake.sources.tables import (
    current_path,
    literal_table,
    read_table,
    table_path,
    union_all,
)
from orderlake.warehouse.staged import Staged
from orderlake.warehouse.tables import NARROW_TEXT_BYTES, TEXT_BYTES

_DIMENSION_IDS = ("customer_id", "product_id")
_AMOUNT_LIMIT = 10.0 ** (schemas.AMOUNT.precision - schemas.AMOUNT.scale)
_UNTRACKED_COLUMNS = {
    "customer": ["customer_unique_id", "customer_zip_code_prefix"],
    "product": list(schemas.PRODUCT_MEASURES),
}


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged values that would violate a not-null, length or decimal range constraint."""

    def audit_table(table: str) -> DataFrame:
        checks = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(rule).alias("rule_name"),
                F.count("*").alias("n_rows"),
                F.count_if(is_violated).alias("n_violations"),
            )
            for field in schemas.TABLES[table]
            for rule, is_violated in _get_violation_conditions(field).items()
        ]
        results = read_table(spark, data_dir, table).agg(
            F.array(*checks).alias("checks")
        )
        return results.select(F.inline("checks"))

    return union_all(map(audit_table, schemas.STAGING_TABLES))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness, exact cardinality and skew of staging columns in one scan per table."""

    def count_values(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        columns = df.columns
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        # Each grouping set contains one column; all other columns are null in its rows.
        grouping_col = F.coalesce(
            *[F.when(F.grouping(name) == 0, name) for name in columns]
        )
        counts = df.groupingSets([[name] for name in columns], *columns).agg(
            grouping_col.alias("column_name"), F.count("*").alias("n")
        )
        return counts.select(
            F.lit(table).alias("table_name"),
            "column_name",
            F.greatest(*[F.isnotnull(name) for name in columns]).alias("has_value"),
            (F.coalesce(*string_cols) == "").alias("is_empty"),
            "n",
        )

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("n")).otherwise(0)

    # Add a zero count for every column so that empty tables still appear in the result.
    zero_counts = literal_table(
        spark,
        schemas.schema(
            table_name=schemas.STRING, column_name=schemas.STRING, n=schemas.BIGINT
        ),
        [
            (t, name, 0)
            for t in schemas.STAGING_TABLES
            for name in schemas.TABLES[t].names
        ],
    )
    return (
        union_all(map(count_values, schemas.STAGING_TABLES))
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(row_count_if(~F.col("has_value"))).alias("n_null"),
            F.sum(row_count_if(F.col("is_empty"))).alias("n_empty"),
            F.count_if("has_value").alias("n_distinct"),
            F.max(row_count_if(F.col("has_value"))).alias("top_count"),
        )
    )


def staging_dedup(
    spark: SparkSession, data_dir: str, repaired_dir: str | None = None
) -> DataFrame:
    """Deduplicate staging, keeping the first ingested row per key, and report the removed counts.

    All five tables are written to ``repaired_dir``, which can be used as the input to a refresh.
    """
    with open_lake(spark, repaired_dir) as target:

        def write_table(df: DataFrame, table: str) -> DataFrame:
            df.write.parquet(table_path(target.root, table))
            return spark.read.schema(df.schema).parquet(table_path(target.root, table))

        def deduplicate(kind: EventKind) -> DataFrame:
            df = read_table(spark, data_dir, kind.staging_table)
            deduped = write_table(
                first_with_counts(df, kind.key, "ingested_at"), kind.staging_table
            )
            return deduped.select(
                F.lit(kind.table).alias("table_name"),
                "order_id",
                kind.line_no().alias("line_no"),
                "ingested_at",
                "n_removed",
                "n_versions",
            )

        for table in ("stg_customers", "stg_products"):
            if Folder(spark, current_path(spark, data_dir, table)).exists():
                write_table(read_table(spark, data_dir, table), table)
        return union_all(run_concurrently(spark, deduplicate, KINDS))


def untracked_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes to customer and product columns that the SCD Type 2 loads do not track."""
    staged = Staged(spark, data_dir)

    def normalize(entity: str, dim: DataFrame) -> DataFrame:
        col_names = _UNTRACKED_COLUMNS[entity]
        return dim.select(
            F.lit(entity).alias("entity"),
            F.col(f"{entity}_id").alias("entity_id"),
            "load_seq",
            "load_date",
            F.array(*[F.col(name).cast("string") for name in col_names]).alias(
                "values"
            ),
        )

    df = normalize("customer", staged.customers).unionByName(
        normalize("product", staged.products)
    )
    col_names = F.coalesce(
        *[
            F.when(F.col("entity") == e, F.lit(_UNTRACKED_COLUMNS[e]))
            for e in _UNTRACKED_COLUMNS
        ]
    )
    col_index = F.col("place")
    return (
        with_previous(df, ["values"], ["load_seq"], ["entity_id", "entity"])
        .where("previous IS NOT NULL")
        .select("*", F.posexplode("values").alias("place", "new_value"))
        .select(
            "entity",
            "load_seq",
            col_names[col_index].alias("column_name"),
            "entity_id",
            "load_date",
            F.col("previous.values")[col_index].alias("old_value"),
            "new_value",
        )
        .where("old_value IS DISTINCT FROM new_value")
    )


def _get_violation_conditions(field: StructField) -> dict[str, Column]:
    """Map each rule that applies to a staged column to its violation condition."""
    value, rules = F.col(field.name), {}
    if field.name in _DIMENSION_IDS:
        rules["not_null"] = value.isNull()
    if field.dataType == schemas.STRING:
        rules["too_long"] = F.octet_length(value) > NARROW_TEXT_BYTES.get(
            field.name, TEXT_BYTES
        )
    if field.dataType == schemas.DOUBLE:
        rules["bad_amount"] = F.isnan(value) | (F.abs(value) >= _AMOUNT_LIMIT)
    return rules
