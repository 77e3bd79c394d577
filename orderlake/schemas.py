"""Explicit schemas for every layer. The library never infers a schema from data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
# Timestamps are UTC, stored without a zone, so results do not depend on the session time zone.
TIME = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by the named ``columns``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def pick(source_schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([source_schema[name] for name in names])


def _string_schema(*names: str) -> StructType:
    return schema(**dict.fromkeys(names, STRING))


# Business keys.
ORDER_KEY = ("order_id",)
ITEM_KEY = ("order_id", "order_item_id")
PAYMENT_KEY = ("order_id", "payment_sequential")
PAYMENT_TERMS = ("payment_type", "payment_installments")
# Key for all event types. Highest-cardinality column first, since sorts compare its prefix.
EVENT_KEY = ("order_id", "line_no", "event_type")

# The shop's CSV exports. Values remain strings until the consumer parses them.
FEED_ORDERS = _string_schema(
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_at",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
FEED_ITEMS = _string_schema(
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
)
FEED_PAYMENTS = _string_schema(
    "order_id",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
)

# Event bus records, their JSON payloads and the raw archive.
BUS_RECORDS = schema(
    sequence_number=BIGINT, arrival_ts=TIME, partition_key=STRING, data=BINARY
)
ENVELOPE_HEADER = _string_schema(
    "event_type",
    "event_time",
    "order_id",
    "customer_id",
    "product_id",
    "seller_id",
    "order_status",
)
ENVELOPE = schema(ENVELOPE_HEADER, data=MapType(STRING, STRING))
RAW_ARCHIVE = _string_schema("json_str")

# Customer and product files. The "lenght" misspelling comes from the product export.
CUSTOMER_FILE = schema(
    customer_id=STRING,
    customer_unique_id=STRING,
    customer_zip_code_prefix=BIGINT,
    customer_city=STRING,
    customer_state=STRING,
)
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
PRODUCT_FILE = schema(
    product_id=STRING,
    product_category_name=STRING,
    **dict.fromkeys(PRODUCT_MEASURES, BIGINT)
)
CSV_LINES = schema(
    line_id=BIGINT, file_name=STRING, landed_at=TIME, line_no=INT, line=STRING
)

# Append-only staging.
ORDERS = schema(
    order_id=STRING,
    customer_id=STRING,
    order_status=STRING,
    purchase_ts=TIME,
    approved_ts=TIME,
    carrier_ts=TIME,
    delivered_ts=TIME,
    estimated_ts=TIME,
    ingested_at=TIME,
)
ITEMS = schema(
    order_id=STRING,
    product_id=STRING,
    seller_id=STRING,
    order_item_id=INT,
    shipping_limit_ts=TIME,
    price=DOUBLE,
    freight_value=DOUBLE,
    ingested_at=TIME,
)
PAYMENTS = schema(
    order_id=STRING,
    payment_sequential=INT,
    payment_type=STRING,
    payment_installments=INT,
    payment_value=DOUBLE,
    ingested_at=TIME,
)
LOAD_METADATA = schema(load_seq=BIGINT, load_date=DATE)
CUSTOMERS = schema(LOAD_METADATA, CUSTOMER_FILE)
PRODUCTS = schema(LOAD_METADATA, PRODUCT_FILE)

# Processed order files add the delivery measures; the date is stored in the partition path.
ORDER_FILES = schema(ORDERS, delivery_days=INT, delivery_delay_days=INT)

# Export schema of the item fact table.
LOADED_FACT = schema(
    transaction_key=BIGINT,
    order_id=STRING,
    order_item_id=INT,
    customer_key=BIGINT,
    product_key=BIGINT,
    purchase_date_key=INT,
    approved_date_key=INT,
    delivered_date_key=INT,
    order_status=STRING,
    seller_id=STRING,
    payment_type=STRING,
    payment_sequential=INT,
    payment_installments=INT,
    item_price=AMOUNT,
    freight_value=AMOUNT,
    payment_value=AMOUNT,
    delivery_days=INT,
    delivery_delay_days=INT,
)

# Tables in a data directory, each stored as <name>.parquet.
TABLES = {
    "feed_orders": FEED_ORDERS,
    "feed_items": FEED_ITEMS,
    "feed_payments": FEED_PAYMENTS,
    "bus_records": BUS_RECORDS,
    "customer_csv": CSV_LINES,
    "product_csv": CSV_LINES,
    "stg_orders": ORDERS,
    "stg_items": ITEMS,
    "stg_payments": PAYMENTS,
    "stg_customers": CUSTOMERS,
    "stg_products": PRODUCTS,
    "raw_archive": schema(schema(line_id=BIGINT), RAW_ARCHIVE),
    "loaded_fact": LOADED_FACT,
}
STAGING_TABLES = tuple(name for name in TABLES if name.startswith("stg_"))
