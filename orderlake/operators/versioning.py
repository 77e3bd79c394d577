"""Slowly changing dimension (SCD) Type 2 logic as DataFrame transformations.

A version is valid from ``effective_date`` through ``expiration_date``. New versions are returned
with nulls in columns that exist only in the stored dimension, such as its surrogate key.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup

# The expiration date of a version that is still current.
OPEN_END_DATE = "9999-12-31"


def expire_and_insert(
    stored: DataFrame, staged: DataFrame, entity: str, tracked: Sequence[str], day: date
) -> DataFrame:
    """Return the rows expired or inserted by loading ``staged`` on ``day``.

    A current row expires if any staged row for its entity differs in a tracked column. Every
    staged row whose entity then has no current row is inserted as a current version.
    """
    state = _state(tracked)
    # Comparing with the min and max staged states detects a difference from any staged row.
    state_bounds = staged.groupBy(entity).agg(
        F.min(state).alias("_low"), F.max(state).alias("_high")
    )
    has_changed = (state != F.col("_low")) | (state != F.col("_high"))
    updated = _expire_versions(
        lookup(stored.where("is_current"), state_bounds, entity), has_changed, day
    )
    current_keys = updated.where("is_current").select(entity).distinct()
    inserted = as_current_versions(
        lookup(staged, current_keys, entity, "left_anti"), day
    )
    return _union_versions(stored, updated.where("NOT is_current"), inserted)


def upsert(
    stored: DataFrame, staged: DataFrame, entity: str, tracked: Sequence[str], day: date
) -> DataFrame:
    """Return the rows updated or inserted by merging one staged row per entity on ``day``.

    A change in a tracked column creates a new version (Type 2). Otherwise the current row's
    untracked columns are overwritten in place with the staged values (Type 1).
    """
    state = _state(tracked)
    untracked = [name for name in staged.columns if name not in (entity, *tracked)]
    current = stored.where("is_current")
    incoming = staged.select(
        entity, state.alias("_state"), F.struct(*untracked).alias("_new")
    )
    state_matches = state == F.col("_state")
    changed = current.join(incoming, entity).where(
        ~state_matches | (F.struct(*untracked) != F.col("_new"))
    )
    updated = changed.withColumns(
        {
            name: F.when(state_matches, F.col("_new")[name]).otherwise(F.col(name))
            for name in untracked
        }
    )
    current_states = current.select(entity, state.alias("_state"))
    inserted = staged.withColumn("_state", state).join(
        current_states, [entity, "_state"], "left_anti"
    )
    return _union_versions(
        stored,
        _expire_versions(updated, ~state_matches, day),
        as_current_versions(inserted, day),
    )


def build_scd2_history(
    snapshots: DataFrame, entity: str, tracked: Sequence[str], day: str
) -> DataFrame:
    """Build the full version history from one row per entity and ``day``.

    Versions are numbered in ``version_no``. Each window partition has at most one row per day.
    """
    entity_window = Window.partitionBy(entity).orderBy(day)
    state = _state(tracked)
    flagged = snapshots.withColumn(
        "_starts", ~state.eqNullSafe(F.lag(state).over(entity_window))
    )
    next_start = F.lead(day).over(entity_window)
    version_cols = {
        "version_no": F.row_number().over(entity_window),
        "effective_date": F.col(day),
        "expiration_date": F.coalesce(
            F.date_sub(next_start, 1), F.lit(OPEN_END_DATE).cast("date")
        ),
        "is_current": next_start.isNull(),
    }
    return flagged.where("_starts").withColumns(version_cols).drop("_starts")


def _state(tracked: Sequence[str]) -> Column:
    """Combine the tracked string columns into a struct for comparison, treating null as empty."""
    return F.struct(*[F.coalesce(name, F.lit("")).alias(name) for name in tracked])


def _expire_versions(current: DataFrame, has_changed: Column, day: date) -> DataFrame:
    expiration = F.when(has_changed, F.date_sub(F.lit(day), 1)).otherwise(
        F.col("expiration_date")
    )
    return current.withColumns(
        {
            "expiration_date": expiration,
            "is_current": F.when(has_changed, False).otherwise(True),
        }
    )


def as_current_versions(staged: DataFrame, day: date) -> DataFrame:
    """Mark the staged rows as current versions, effective from ``day``."""
    return staged.withColumns(
        {
            "effective_date": F.lit(day),
            "expiration_date": F.lit(OPEN_END_DATE).cast("date"),
            "is_current": F.lit(True),
        }
    )


def _union_versions(
    stored: DataFrame, changed: DataFrame, inserted: DataFrame
) -> DataFrame:
    return changed.unionByName(inserted, allowMissingColumns=True).select(
        *stored.columns
    )
