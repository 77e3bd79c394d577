"""Warehouse table definitions: schemas, constraints and file layout."""

from dataclasses import dataclass

from orderlake.operators.dedup import last_per_key
from orderlake.schemas import (
    AMOUNT,
    BIGINT,
    BOOLEAN,
    CUSTOMER_FILE,
    DATE,
    INT,
    ITEM_KEY,
    LOADED_FACT,
    PRODUCT_MEASURES,
    STRING,
    TIME,
    TOTAL,
    schema,
)
from orderlake.sources.store import Table, Transform

# Maximum text column widths, in UTF-8 bytes, for serving from a SQL warehouse.
TEXT_BYTES = 256
NARROW_TEXT_BYTES = {"order_status": 50}

# The dimension corrects the misspelled column names in the product export.
PRODUCT_RENAMES = {name: name.replace("lenght", "length") for name in PRODUCT_MEASURES}


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A table with a unique surrogate ``key`` and non-nullable ``required`` columns."""

    key: str
    required: tuple[str, ...] = ()


def _cluster_by(partition_col: str, *sort_cols: str) -> Transform:
    """Return a layout that hash-partitions rows, splits skewed partitions and sorts within each."""
    return lambda df: df.hint("rebalance", partition_col).sortWithinPartitions(
        *sort_cols
    )


def _keep_latest_revision(*key_cols: str) -> Transform:
    """Return a merge that keeps the highest ``revision`` per key, since updates are appended."""
    return lambda df: last_per_key(df, key_cols, "revision")


# Columns that hold write metadata rather than business attributes.
AUDIT_COLUMNS = ("created_at", "revision")
VALIDITY = schema(
    effective_date=DATE, expiration_date=DATE, is_current=BOOLEAN, created_at=TIME
)

DIM_CUSTOMER = KeyedTable(
    "dim_customer",
    schema(schema(customer_key=BIGINT), CUSTOMER_FILE, VALIDITY, revision=INT),
    merge=_keep_latest_revision("customer_key", "customer_id"),
    layout=_cluster_by("customer_id", "customer_id"),
    key="customer_key",
    required=("customer_id", "effective_date"),
)
DIM_CUSTOMER_HISTORY = KeyedTable(
    "dim_customer_history",
    schema(
        schema(customer_key=BIGINT, customer_id=STRING, version_no=INT),
        CUSTOMER_FILE[1:],
        VALIDITY,
    ),
    layout=_cluster_by("customer_id", "customer_id", "version_no"),
    key="customer_key",
    required=("customer_id", "effective_date"),
)
DIM_PRODUCT = KeyedTable(
    "dim_product",
    schema(
        schema(product_key=BIGINT, product_id=STRING, product_category_name=STRING),
        schema(**dict.fromkeys(PRODUCT_RENAMES.values(), BIGINT)),
        VALIDITY,
        revision=INT,
    ),
    merge=_keep_latest_revision("product_key", "product_id"),
    layout=_cluster_by("product_id", "product_id"),
    key="product_key",
    required=("product_id", "effective_date"),
)
DIM_PAYMENTS = KeyedTable(
    "dim_payments",
    schema(
        payment_key=BIGINT,
        payment_type=STRING,
        payment_installments=INT,
        load_no=INT,
        first_seen_at=TIME,
        created_at=TIME,
    ),
    key="payment_key",
)
DIM_DATE = Table(
    "dim_date",
    schema(
        date_key=INT,
        calendar_date=DATE,
        calendar_year=INT,
        quarter_no=INT,
        month_no=INT,
        day_no=INT,
        weekday_no=INT,
        iso_week=INT,
        is_weekend=BOOLEAN,
    ),
)
FACT_TRANSACTIONS = KeyedTable(
    "fact_order_transactions",
    schema(LOADED_FACT, loaded_on=DATE, created_at=TIME),
    layout=_cluster_by("customer_key", "purchase_date_key", "order_id"),
    key="transaction_key",
    required=("order_id", "customer_key", "product_key"),
)
FACT_ORDERS = Table(
    "fact_orders",
    schema(
        order_id=STRING,
        customer_id=STRING,
        order_status=STRING,
        purchase_date_key=INT,
        n_items=BIGINT,
        n_sellers=BIGINT,
        n_payments=BIGINT,
        items_total=TOTAL,
        freight_total=TOTAL,
        paid_total=TOTAL,
        delivery_days=INT,
        delivery_delay_days=INT,
        payment_key=BIGINT,
        revision=INT,
    ),
    merge=_keep_latest_revision("order_id"),
)
# An item is written at most twice, first unpaid and then paid; the merge keeps the paid row.
FACT_ITEM_PAYMENTS = Table(
    "fact_item_payments",
    schema(
        order_id=STRING,
        order_item_id=INT,
        item_price=AMOUNT,
        payment_type=STRING,
        payment_value=AMOUNT,
        loaded_on=DATE,
        payment_attached_on=DATE,
        is_paid=BOOLEAN,
    ),
    merge=lambda df: last_per_key(df, ITEM_KEY, "is_paid"),
)
ITEM_KEYS = KeyedTable(
    "item_keys",
    schema(order_id=STRING, order_item_id=INT, load_no=INT, transaction_key=BIGINT),
    key="transaction_key",
    required=ITEM_KEY,
)
REFRESH_LOG = Table(
    "refresh_log",
    schema(
        run_date=DATE,
        table_name=STRING,
        rows_inserted=BIGINT,
        rows_expired=BIGINT,
        rows_total=BIGINT,
    ),
)

# Each entry is (dimension table, key column, fact columns that reference it).
FOREIGN_KEYS = (
    (DIM_CUSTOMER, "customer_key", ("customer_key",)),
    (DIM_PRODUCT, "product_key", ("product_key",)),
    (DIM_PAYMENTS, "payment_key", ("payment_key",)),
    (
        DIM_DATE,
        "date_key",
        ("purchase_date_key", "approved_date_key", "delivered_date_key"),
    ),
)
