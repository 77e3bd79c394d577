"""Registry of live tables by name. Each table is stored in ``Lake.live(name)``."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.sources.store import Store, Table
from orderlake.streaming import monitors, order_tracking, recent


class LiveTable(NamedTuple):
    """A table maintained by ``start(bus, store, every)`` and read with ``read(store)``."""

    start: Callable[[DataFrame, Store, str | None], StreamingQuery]
    read: Callable[[Store], DataFrame]


def get_live_tables(data_dir: str) -> dict[str, LiveTable]:
    """Return all live tables by name. Product lookups use the staging data in ``data_dir``."""

    def make_live_table(start: Callable, table: Table) -> LiveTable:
        return LiveTable(start, lambda store: store.read(table))

    orders = order_tracking
    start_category_sales = partial(monitors.start_category_sales, data_dir=data_dir)
    return {
        "bad_events": make_live_table(monitors.start_bad_events, monitors.BAD_EVENTS),
        "recent_events": make_live_table(
            recent.start_recent_dedup, recent.RECENT_EVENTS
        ),
        "event_counts": make_live_table(
            monitors.start_event_counts, monitors.EVENT_COUNTS
        ),
        "key_sessions": LiveTable(monitors.start_key_activity, monitors.key_sessions),
        "sliding_payments": make_live_table(
            monitors.start_sliding_payments, monitors.SLIDING_PAYMENTS
        ),
        "category_sales": make_live_table(
            start_category_sales, monitors.CATEGORY_SALES
        ),
        "order_statuses": make_live_table(
            orders.start_order_status, orders.ORDER_STATUS
        ),
        "status_transitions": make_live_table(
            orders.start_status_transitions, orders.STATUS_TRANSITIONS
        ),
        "order_milestones": LiveTable(
            orders.start_order_milestones, orders.order_timelines
        ),
        "order_balances": make_live_table(
            orders.start_order_balances, orders.ORDER_BALANCES
        ),
        "payment_matches": make_live_table(
            orders.start_payment_matches, orders.PAYMENT_MATCHES
        ),
    }
