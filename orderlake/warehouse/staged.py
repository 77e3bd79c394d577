"""Raw, deduplicated and enriched views of the five staging tables, used as job inputs."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import or_unknown
from orderlake.operators.dedup import first_per_key, last_per_key
from orderlake.operators.joins import lookup
from orderlake.schemas import ITEM_KEY, ORDER_KEY, PAYMENT_KEY
from orderlake.sources.tables import read_table

# The arrival time column of each staging table.
ARRIVAL_COLUMNS = {
    **dict.fromkeys(("orders", "items", "payments"), "ingested_at"),
    **dict.fromkeys(("customers", "products"), "load_date"),
}


@dataclass(frozen=True)
class Staged:
    """Staging tables in a data directory, optionally limited to rows ingested ``before`` a date.

    Staging is append-only, so it contains duplicate keys. The first ingested row is authoritative
    for orders, items and payments; the last loaded row for customers and products. Each table's
    files are listed once, so rows that arrive later are not visible to a running job.
    """

    spark: SparkSession
    data_dir: str
    before: date | None = None

    @cached_property
    def orders(self) -> DataFrame:
        return self._read("orders")

    @cached_property
    def items(self) -> DataFrame:
        return self._read("items")

    @cached_property
    def payments(self) -> DataFrame:
        return self._read("payments")

    @cached_property
    def customers(self) -> DataFrame:
        """Customer rows with a non-null ID."""
        return self._read("customers").where("customer_id IS NOT NULL")

    @cached_property
    def products(self) -> DataFrame:
        """Product rows with a non-null ID."""
        return self._read("products").where("product_id IS NOT NULL")

    def first_orders(self) -> DataFrame:
        return first_per_key(self.orders, ORDER_KEY, "ingested_at")

    def first_items(self) -> DataFrame:
        return first_per_key(self.items, ITEM_KEY, "ingested_at")

    def first_payments(self) -> DataFrame:
        return first_per_key(self.payments, PAYMENT_KEY, "ingested_at")

    def latest_customers(self) -> DataFrame:
        return last_per_key(self.customers, ["customer_id"], "load_seq")

    def latest_products(self) -> DataFrame:
        return last_per_key(self.products, ["product_id"], "load_seq")

    def daily_customers(self) -> DataFrame:
        """Return the latest row per customer and load date."""
        return last_per_key(self.customers, ["customer_id", "load_date"], "load_seq")

    def daily_products(self) -> DataFrame:
        """Return the latest row per product and load date."""
        return last_per_key(self.products, ["product_id", "load_date"], "load_seq")

    def sold_items(self) -> DataFrame:
        """Return deduplicated items inner-joined to their orders."""
        return self.with_order(self.first_items())

    def described_items(self) -> DataFrame:
        """Enrich sold items with products and customers, joining customers before the fan-out."""
        orders = self.with_customer(self.first_orders().drop("ingested_at"))
        return lookup(
            self.with_product(self.first_items()), orders, "order_id", "inner"
        )

    def with_order(self, df: DataFrame) -> DataFrame:
        """Add order columns to ``df``, dropping rows with no matching order."""
        return lookup(df, self.first_orders().drop("ingested_at"), "order_id", "inner")

    def with_customer(self, df: DataFrame) -> DataFrame:
        """Add the customer's latest attributes and ``state``, which defaults to 'unknown'."""
        customers = self.latest_customers().drop("load_seq", "load_date")
        return lookup(df, customers, "customer_id").withColumn(
            "state", or_unknown("customer_state")
        )

    def with_product(self, df: DataFrame) -> DataFrame:
        """Add the product's latest attributes and ``category``, which defaults to 'unknown'."""
        products = self.latest_products().drop("load_seq", "load_date")
        return lookup(df, products, "product_id").withColumn(
            "category", or_unknown("product_category_name")
        )

    def _read(self, table: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, f"stg_{table}")
        return (
            df.where(F.col(ARRIVAL_COLUMNS[table]) < self.before) if self.before else df
        )
