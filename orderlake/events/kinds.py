"""Definitions of the three event kinds and their table names in each layer."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake import schemas


@dataclass(frozen=True, eq=False)
class EventKind:
    """Metadata for an event type. ``header`` maps top-level envelope fields to feed columns."""

    event_type: str
    table: str
    key: tuple[str, ...]
    header: Mapping[str, str]
    file_schema: StructType
    partitioned_by_date: bool = False

    @property
    def feed(self) -> str:
        return f"feed_{self.table}"

    @property
    def staging_table(self) -> str:
        return f"stg_{self.table}"

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return ("purchase_date",) if self.partitioned_by_date else ()

    @property
    def schema(self) -> StructType:
        """The processed table's schema: data columns followed by partition columns."""
        partition_fields = dict.fromkeys(self.partition_columns, schemas.DATE)
        return schemas.schema(self.file_schema, **partition_fields)

    def line_no(self) -> Column:
        """Return a processed row's line number within its order, or null for order rows."""
        return F.coalesce(*self.key[1:], F.lit(None).cast("int"))

    def event_key(self) -> list[Column]:
        """Return a processed row's business key in the ``EVENT_KEY`` form shared by all kinds."""
        event_type = F.lit(self.event_type).alias("event_type")
        return [event_type, F.col("order_id"), self.line_no().alias("line_no")]


ORDER = EventKind(
    event_type="ORDER_SNAPSHOT",
    table="orders",
    key=schemas.ORDER_KEY,
    header={
        "event_time": "order_purchase_timestamp",
        "order_id": "order_id",
        "customer_id": "customer_id",
        "order_status": "order_status",
    },
    file_schema=schemas.ORDER_FILES,
    partitioned_by_date=True,
)
ITEM = EventKind(
    event_type="ITEM_ADDED",
    table="items",
    key=schemas.ITEM_KEY,
    header={
        "event_time": "shipping_limit_date",
        "order_id": "order_id",
        "product_id": "product_id",
        "seller_id": "seller_id",
    },
    file_schema=schemas.ITEMS,
)
PAYMENT = EventKind(
    event_type="PAYMENT_RECEIVED",
    table="payments",
    key=schemas.PAYMENT_KEY,
    header={"order_id": "order_id"},
    file_schema=schemas.PAYMENTS,
)
KINDS = (ORDER, ITEM, PAYMENT)
EVENT_TYPES = tuple(kind.event_type for kind in KINDS)
