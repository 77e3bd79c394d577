"""Live tables that track order state. Each ``start_`` function maintains its tables in a store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.events.decoding import is_kind, valid_events
from orderlake.events.kinds import ITEM, ORDER, PAYMENT
from orderlake.functions.money import to_amount, total_or_zero
from orderlake.functions.times import delivery_measures, minutes, to_instant
from orderlake.operators.joins import lookup, prefilter_by_join_keys
from orderlake.operators.ordered import with_previous
from orderlake.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    EVENT_KEY,
    INT,
    STRING,
    TIME,
    TOTAL,
    schema,
)
from orderlake.sources.store import Transaction, Store, Table, evenly
from orderlake.streaming.dedup import deduplicate_keep_first
from orderlake.streaming.sinks import (
    cached,
    start_transactional_sink,
    start_upsert_sink,
)

_MILESTONES = (
    "purchase_ts",
    "approved_ts",
    "carrier_ts",
    "delivered_ts",
    "estimated_ts",
)


def _merge_statuses(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(
        F.min_by("first_status", "first_sequence_number").alias("first_status"),
        F.max_by("latest_status", "last_sequence_number").alias("latest_status"),
        F.min("first_sequence_number").alias("first_sequence_number"),
        F.max("last_sequence_number").alias("last_sequence_number"),
        F.max_by("last_arrival_ts", "last_sequence_number").alias("last_arrival_ts"),
        F.sum("n_snapshots").alias("n_snapshots"),
    )


def _merge_milestones(rows: DataFrame) -> DataFrame:
    timestamp_aggs = [
        F.max_by(name, f"{name}_source").alias(name) for name in _MILESTONES
    ]
    source_aggs = [
        F.max(f"{name}_source").alias(f"{name}_source") for name in _MILESTONES
    ]
    return rows.groupBy("order_id").agg(*timestamp_aggs, *source_aggs)


def _merge_balances(rows: DataFrame) -> DataFrame:
    balances = rows.groupBy("order_id").agg(
        F.max("has_snapshot").alias("has_snapshot"),
        F.sum("n_items").alias("n_items"),
        F.sum("n_payments").alias("n_payments"),
        total_or_zero(F.sum("billed")).alias("billed"),
        total_or_zero(F.sum("paid")).alias("paid"),
    )
    is_settled = (
        F.col("has_snapshot")
        & (F.col("n_items") > 0)
        & (F.col("paid") >= F.col("billed"))
    )
    return balances.withColumn("is_settled", is_settled)


def _drop_resolved_flags(rows: DataFrame) -> DataFrame:
    matches = rows.where("is_matched")
    paid_orders = matches.select("order_id").distinct()
    return matches.unionByName(
        rows.where("NOT is_matched").join(paid_orders, "order_id", "anti")
    )


ORDER_STATUS = Table(
    "order_status",
    schema(
        order_id=STRING,
        first_status=STRING,
        latest_status=STRING,
        first_sequence_number=BIGINT,
        last_sequence_number=BIGINT,
        last_arrival_ts=TIME,
        n_snapshots=BIGINT,
    ),
    _merge_statuses,
)
STATUS_TRANSITIONS = Table(
    "status_transitions",
    schema(
        sequence_number=BIGINT,
        order_id=STRING,
        from_status=STRING,
        to_status=STRING,
        arrival_ts=TIME,
    ),
)
# Each milestone is stored with the sequence number of its source snapshot.
ORDER_MILESTONES = Table(
    "order_milestones",
    schema(
        order_id=STRING,
        **dict.fromkeys(_MILESTONES, TIME),
        **{f"{name}_source": BIGINT for name in _MILESTONES},
    ),
    _merge_milestones,
)
ORDER_BALANCES = Table(
    "order_balances",
    schema(
        order_id=STRING,
        has_snapshot=BOOLEAN,
        n_items=BIGINT,
        n_payments=BIGINT,
        billed=TOTAL,
        paid=TOTAL,
        is_settled=BOOLEAN,
    ),
    _merge_balances,
)
PAYMENT_MATCHES = Table(
    "payment_matches",
    schema(
        order_id=STRING,
        payment_sequential=INT,
        is_matched=BOOLEAN,
        order_arrival_ts=TIME,
        payment_arrival_ts=TIME,
        payment_value=DOUBLE,
    ),
    _drop_resolved_flags,
)
_ARRIVALS = Table(
    "arrivals",
    schema(
        event_type=STRING,
        order_id=STRING,
        line_no=INT,
        arrival_ts=TIME,
        arrival_second=BIGINT,
        payment_value=DOUBLE,
    ),
    layout=lambda rows: rows.sortWithinPartitions("arrival_second"),
)


def start_order_status(
    bus: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``ORDER_STATUS``, including later snapshots the consumer drops as duplicates."""
    return start_upsert_sink(
        _parse_order_snapshots(bus), store, ORDER_STATUS, _to_status_rows, every
    )


def start_status_transitions(
    bus: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append a row to ``STATUS_TRANSITIONS`` whenever an order's status changes.

    ``ORDER_STATUS`` is updated in the same transaction and supplies each order's previous status.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with cached(batch_df):
            stored_statuses = txn.read(
                ORDER_STATUS,
                lambda rows: prefilter_by_join_keys(rows, batch_df, "order_id"),
            )
            previous_snapshots = stored_statuses.select(
                "order_id",
                F.col("latest_status").alias("order_status"),
                F.col("last_sequence_number").alias("sequence_number"),
                F.col("last_arrival_ts").alias("arrival_ts"),
            )
            txn.append(
                STATUS_TRANSITIONS,
                _get_status_transitions(batch_df.unionByName(previous_snapshots)),
            )
            txn.append(ORDER_STATUS, _merge_statuses(_to_status_rows(batch_df)))

    return start_transactional_sink(
        _parse_order_snapshots(bus), store, process_batch, every
    )


def start_order_milestones(
    bus: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``ORDER_MILESTONES``: the latest non-null value of each milestone timestamp.

    The consumer keeps only an order's first snapshot, which is often sent before delivery.
    """

    def transform(batch_df: DataFrame) -> DataFrame:
        seq_num = F.col("sequence_number")
        source_cols = {
            f"{name}_source": F.when(F.isnotnull(name), seq_num) for name in _MILESTONES
        }
        return batch_df.withColumns(source_cols)

    snapshots = valid_events(bus, ORDER).select(
        "order_id", "sequence_number", *_MILESTONES
    )
    return start_upsert_sink(snapshots, store, ORDER_MILESTONES, transform, every)


def order_timelines(store: Store) -> DataFrame:
    """Return each order's current milestones and the delivery measures derived from them."""
    milestones = store.read(ORDER_MILESTONES).select("order_id", *_MILESTONES)
    return milestones.withColumns(delivery_measures())


def start_order_balances(
    bus: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain billed and paid totals in ``ORDER_BALANCES``. Events may arrive out of order."""
    amount_cols = ["price", "freight_value", "payment_value"]
    events = deduplicate_keep_first(valid_events(bus), EVENT_KEY, amount_cols)

    def transform(batch_df: DataFrame) -> DataFrame:
        price, freight, payment = (
            total_or_zero(to_amount(name)) for name in amount_cols
        )
        return batch_df.select(
            "order_id",
            is_kind(ORDER).alias("has_snapshot"),
            is_kind(ITEM).cast("long").alias("n_items"),
            is_kind(PAYMENT).cast("long").alias("n_payments"),
            F.when(is_kind(ITEM), price + freight).alias("billed"),
            F.when(is_kind(PAYMENT), payment).alias("paid"),
        )

    return start_upsert_sink(events, store, ORDER_BALANCES, transform, every)


def start_payment_matches(
    bus: DataFrame, store: Store, every: str | None = None, within_minutes: int = 30
) -> StreamingQuery:
    """Append order-payment pairs arriving at most ``within_minutes`` apart to ``PAYMENT_MATCHES``.

    An unmatched order is flagged immediately, and a later match clears the flag, so the table is
    correct after every batch. A stream-stream outer join would instead drop late events and
    withhold the most recent orders until more data advanced the watermark.
    """
    events = valid_events(bus, ORDER, PAYMENT)
    deduplicated = deduplicate_keep_first(
        events, EVENT_KEY, ["arrival_ts", "payment_value"]
    )
    max_gap = minutes(within_minutes)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        history_df = txn.read(_ARRIVALS)
        arrival_second = F.unix_seconds(to_instant("arrival_ts"))
        new_df = txn.append(
            _ARRIVALS, evenly(batch_df).withColumn("arrival_second", arrival_second)
        )
        # Filter on epoch seconds to skip old row groups; Parquet pushdown ignores TIMESTAMP_NTZ.
        cutoff = new_df.select(F.min("arrival_second") - 60 * within_minutes).scalar()
        recent_df = history_df.where(F.col("arrival_second") >= cutoff)

        def match_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
            pairs = lookup(
                _select_payment_arrivals(payments),
                _select_order_arrivals(orders),
                "order_id",
                "inner",
            )
            arrival_gap = F.abs(F.col("payment_arrival_ts") - F.col("order_arrival_ts"))
            return pairs.where(arrival_gap <= max_gap).withColumn(
                "is_matched", F.lit(True)
            )

        matches = match_payments(new_df.unionByName(recent_df), new_df).unionByName(
            match_payments(new_df, recent_df)
        )
        paid_orders = txn.append(PAYMENT_MATCHES, matches).select("order_id").distinct()
        unmatched = _select_order_arrivals(new_df).join(paid_orders, "order_id", "anti")
        flagged_orders = unmatched.withColumn("is_matched", F.lit(False)).to(
            PAYMENT_MATCHES.schema
        )
        txn.append(PAYMENT_MATCHES, flagged_orders)

    return start_transactional_sink(deduplicated, store, process_batch, every)


def _parse_order_snapshots(bus: DataFrame) -> DataFrame:
    columns = ["order_id", "order_status", "sequence_number", "arrival_ts"]
    return valid_events(bus, ORDER).select(*columns)


def _to_status_rows(snapshots: DataFrame) -> DataFrame:
    return snapshots.selectExpr(
        "order_id",
        "order_status AS first_status",
        "order_status AS latest_status",
        "sequence_number AS first_sequence_number",
        "sequence_number AS last_sequence_number",
        "arrival_ts AS last_arrival_ts",
        "1 AS n_snapshots",
    )


def _get_status_transitions(snapshots: DataFrame) -> DataFrame:
    lagged = with_previous(
        snapshots, ["order_status"], ["sequence_number"], ["order_id"]
    )
    from_status = F.col("previous.order_status")
    to_status = F.col("order_status")
    transitions = lagged.where(
        F.col("previous").isNotNull() & ~from_status.eqNullSafe(to_status)
    )
    return transitions.withColumns({"from_status": from_status, "to_status": to_status})


def _select_order_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.where(is_kind(ORDER)).selectExpr(
        "order_id", "arrival_ts AS order_arrival_ts"
    )


def _select_payment_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.where(is_kind(PAYMENT)).selectExpr(
        "order_id",
        "line_no AS payment_sequential",
        "arrival_ts AS payment_arrival_ts",
        "payment_value",
    )
