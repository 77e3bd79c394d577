"""Builders for small test tables. All ids, payloads and corrupted text are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderlake.schemas import (
    CUSTOMER_FILE,
    PRODUCT_FILE,
    PRODUCT_MEASURES,
    STRING,
    TABLES,
)
from orderlake.sources.tables import table_path

NAN, INFINITY = float("nan"), float("inf")
BUS_START = datetime(2025, 4, 1)


def write_rows(path: Path | str, table: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file with the schema of ``table``. Missing columns default to null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table])), path
    )


def write_tables(folder: Path | str, **tables: Iterable[Mapping]) -> str:
    """Write all tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in TABLES:
        write_rows(table_path(str(folder), name), name, tables.get(name, ()))
    return str(folder)


def order_event(
    order_id, status="created", purchased="2025-01-02 10:00:00", customer="c1", **data
):
    return {
        "event_type": "ORDER_SNAPSHOT",
        "order_id": order_id,
        "customer_id": customer,
        "order_status": status,
        "data": {"order_purchase_timestamp": purchased, **data},
    }


def item_event(order_id, line_number=1, price=10.0, product="p1", **data):
    return {
        "event_type": "ITEM_ADDED",
        "order_id": order_id,
        "product_id": product,
        "seller_id": "s1",
        "data": {"order_item_id": line_number, "price": price, **data},
    }


def payment_event(order_id, number=1, value=10.0, **data):
    return {
        "event_type": "PAYMENT_RECEIVED",
        "order_id": order_id,
        "data": {"payment_sequential": number, "payment_value": value, **data},
    }


def bus_record(number: int, event: Mapping | str, minute: float | None = None) -> dict:
    """Build a bus record arriving ``minute`` minutes (default: ``number``) after ``BUS_START``."""
    is_text = isinstance(event, str)
    return {
        "sequence_number": number,
        "arrival_ts": BUS_START
        + timedelta(minutes=number if minute is None else minute),
        "partition_key": (
            "unknown" if is_text else str(event.get("order_id") or "unknown")
        ),
        "data": (event if is_text else json.dumps(event)).encode(),
    }


class EdgeCaseGenerator:
    """Generate all tables from a few edge-case values, so ties, nulls and duplicates are common.

    Ids are skewed: the first id of each kind is a hot key used by about a third of the rows.
    """

    # The last two ids sort differently in UTF-8 and UTF-16.
    ODD_IDS = ("hot", "", " ", "A", "a", "a ", "é", "～", "\U0001f600")
    WORDS = (None, "", "x", "X", "x ", "unknown", "é" * 129)
    STATUSES = (
        None,
        "",
        "delivered",
        "delivered",
        "canceled",
        " Shipped ",
        "shipped\t",
        "É" * 26,
    )
    AMOUNTS = (
        None,
        NAN,
        INFINITY,
        1e16,
        0.0,
        -0.0,
        -7.005,
        0.005,
        1.005,
        2.675,
        10.0,
        10.0,
        99.9,
    )
    MEASURES = (None, -1, 0, 499, 500, 2000, 10_000)
    # Load dates, month ends, and a time in a São Paulo daylight saving time gap.
    MOMENTS = tuple(
        map(
            datetime.fromisoformat,
            (
                "2018-11-04 00:30",
                "2024-02-29",
                "2024-05-01",
                "2024-09-01",
                "2024-10-07",
                "2024-10-14",
                "2024-11-01",
                "2024-12-01",
                "2025-05-01",
            ),
        )
    )
    OFFSETS = (
        0,
        0,
        -1e-6,
        1e-6,
        0.5,
        -1.5,
        600,
        600.000001,
        86_400,
        -86_400,
        7 * 86_400,
    )
    TIME_TEXTS = (
        "2025-01-02 23:59:59",
        "2025-01-03T00:00:01",
        "2025-01-03 01:00:01",
        "2025-02-20",
        "2018-11-04 00:30:00",
        "2025-02-30 10:00:00",
        "02/01/2025",
        "",
        None,
    )
    LINE_TEXTS = (
        1,
        1,
        2,
        2.9,
        "3",
        " 1 ",
        "1.0",
        -1,
        0,
        "abc",
        "",
        None,
        3_000_000_000,
    )
    NUMBER_TEXTS = (
        10,
        10.005,
        20.5,
        " 7.5 ",
        "NaN",
        "Infinity",
        1e16,
        0,
        -5,
        "12,50",
        "",
        None,
    )
    BROKEN_PAYLOADS = (
        "",
        "ping",
        "null",
        "[]",
        "{}",
        '{"event_type": "ITEM_ADDED", "order_',
    )
    CELLS = (
        None,
        "",
        " ",
        "plain",
        'a, "b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "#",
        "ü",
    )

    def __init__(self, seed: int = 0, size: int = 240):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._size = size

    def tables(self) -> dict[str, list[dict]]:
        return {
            **{name: self._feed(name) for name in TABLES if name.startswith("feed_")},
            "bus_records": self.bus(),
            "customer_csv": self._lines(CUSTOMER_FILE),
            "product_csv": self._lines(PRODUCT_FILE),
            "stg_orders": self._staged(self._order),
            "stg_items": self._staged(self._item, "order_item_id"),
            "stg_payments": self._staged(self._payment, "payment_sequential"),
            "stg_customers": self._loaded(self._customer),
            "stg_products": self._loaded(self._product),
            "raw_archive": [self._archived(record) for record in self.bus()],
            "loaded_fact": [self._fact(key) for key in range(self._size)],
        }

    def bus(self) -> list[dict]:
        """Generate unordered bus records with arrival times independent of sequence numbers."""
        sequence_numbers = self._random.sample(range(10**6), 2 * self._size)
        minutes = (0, 1, 5, 15, 30, 30.001, 60, 90, 120.5, 1440, 1470, 3000)
        return [
            bus_record(seq, self._event(), self._pick(minutes))
            for seq in sequence_numbers
        ]

    def _archived(self, record: dict) -> dict:
        payload = record["data"].decode().replace("2025-01", "2023-10")
        return {"line_id": record["sequence_number"], "json_str": payload}

    def _fact(self, key: int) -> dict:
        return {
            **dict.fromkeys(["transaction_key", "customer_key", "product_key"], key),
            "order_id": self._id(12),
            "order_item_id": self._pick([None, 1, 1, 2, 3]),
            "purchase_date_key": self._pick(
                [None, 20231001, 20231002, 20231130, 20231201]
            ),
            "order_status": self._pick(self.STATUSES),
        }

    def _id(self, n_numeric_ids: int = 4) -> str:
        if self._random.random() < 1 / 3:
            return self.ODD_IDS[0]
        return self._pick([*self.ODD_IDS, *map(str, range(n_numeric_ids))])

    def _id_or_null(self) -> str | None:
        return None if self._random.random() < 0.08 else self._id()

    def _near(self, base_ts: datetime | None = None) -> datetime:
        return (base_ts or self._pick(self.MOMENTS)) + timedelta(
            seconds=self._pick(self.OFFSETS)
        )

    def _staged(self, make_row, *extra_key_cols: str) -> list[dict]:
        """Generate staging rows. Rows sharing a business key and ingestion time are identical."""
        rows_by_key = {}
        rows = (
            {
                "order_id": self._id(self._size // 4),
                "ingested_at": self._near(),
                **make_row(),
            }
            for _ in range(self._size)
        )
        key_cols = ("order_id", "ingested_at", *extra_key_cols)
        return [
            rows_by_key.setdefault(tuple(row[name] for name in key_cols), row)
            for row in rows
        ]

    def _order(self) -> dict:
        purchase_ts = self._near()
        milestones = ("approved_ts", "carrier_ts", "delivered_ts", "estimated_ts")
        return {
            "customer_id": self._id_or_null(),
            "order_status": self._pick(self.STATUSES),
            "purchase_ts": purchase_ts,
            **{
                name: self._pick([None, *[self._near(purchase_ts)] * 4])
                for name in milestones
            },
        }

    def _item(self) -> dict:
        return {
            "product_id": self._id_or_null(),
            "seller_id": self._id_or_null(),
            "order_item_id": self._pick([1, 1, 1, 2, 2, 3, 6, 0, -1, 2**31 - 1]),
            "shipping_limit_ts": self._pick([None, self._near(), self._near()]),
            "price": self._pick(self.AMOUNTS),
            "freight_value": self._pick([a for a in self.AMOUNTS if a != 1e16]),
        }

    def _payment(self) -> dict:
        return {
            "payment_sequential": self._pick([None, 1, 1, 2, 3, 4]),
            "payment_type": self._pick(self.WORDS),
            "payment_installments": self._pick([None, -1, 0, 1, 3, 7, 120, 121]),
            "payment_value": self._pick([*self.AMOUNTS, 9.9e15]),
        }

    def _loaded(self, make_row) -> list[dict]:
        """Generate rows with load dates independent of their load sequence numbers."""
        dates = (
            date(2018, 1, 1),
            date(2024, 4, 30),
            *[ts.date() for ts in self.MOMENTS],
        )
        load_seqs = self._random.sample(range(10**6), self._size // 6)
        return [
            {"load_seq": n, "load_date": self._pick(dates), **make_row()}
            for n in load_seqs
        ]

    def _customer(self) -> dict:
        return {
            "customer_id": self._id_or_null(),
            "customer_unique_id": self._pick([None, "", *map(str, range(25))]),
            "customer_zip_code_prefix": self._pick([None, 0, -1, 2**62]),
            "customer_city": self._pick(self.WORDS[:3]),
            "customer_state": self._pick(self.WORDS),
        }

    def _product(self) -> dict:
        return {
            "product_id": self._id_or_null(),
            "product_category_name": self._pick(self.WORDS),
            **{name: self._pick(self.MEASURES) for name in PRODUCT_MEASURES},
        }

    def _event(self) -> dict | str:
        pick = self._pick
        order_id = self._pick([None, 7, *[self._id(12)] * 20])
        event = pick(
            [
                order_event(
                    order_id,
                    pick(self.STATUSES),
                    pick(self.TIME_TEXTS),
                    self._id_or_null(),
                    order_approved_at=pick(self.TIME_TEXTS),
                    order_delivered_customer_date=pick(self.TIME_TEXTS),
                    order_estimated_delivery_date=pick(self.TIME_TEXTS),
                    price=1,
                ),
                item_event(
                    order_id,
                    pick(self.LINE_TEXTS),
                    pick(self.NUMBER_TEXTS),
                    self._id_or_null(),
                    freight_value=pick(self.NUMBER_TEXTS),
                    shipping_limit_date=pick(self.TIME_TEXTS),
                    payment_value=1,
                ),
                payment_event(
                    order_id,
                    pick(self.LINE_TEXTS),
                    pick(self.NUMBER_TEXTS),
                    payment_type=pick(self.STATUSES),
                    payment_installments=pick(self.LINE_TEXTS),
                ),
            ]
        )
        if self._random.random() < 0.85:
            return event
        payload = json.dumps(event)
        return pick(
            [
                pick(self.BROKEN_PAYLOADS),
                payload[:-1],
                payload + " trailing",
                payload.replace("_", "\\u005f"),
                event | {"data": pick([[1], {}, None, ""])},
                event | {"event_type": pick([None, "item_added", "REFUND"])},
            ]
        )

    def _feed(self, table: str) -> list[dict]:
        columns = TABLES[table].names
        rows = [
            {column: self._pick(self.CELLS) for column in columns} for _ in range(40)
        ]
        return [{}, *rows, *rows[:5]]

    def _lines(self, schema) -> list[dict]:
        """Generate interleaved CSV lines from several files, with ids independent of file names."""
        texts = ("", '""', " x ", "x", '"a, ""b"""', "back\\slash", "#", "ü")
        numbers = ("", '""', "007", "+5", "-5", '"12"', "9223372036854775807") * 8
        invalid_numbers = (" 5", "350.5", "none", "9223372036854775808")
        line_counts = dict.fromkeys(["z.csv", "a b+c%20.csv", "_día=1.csv", ""], 0)
        rows = []
        for line_id in range(self._size // 2):
            name = self._pick(list(line_counts))
            line_counts[name] += 1
            cells = [self._id()] + [
                self._pick(
                    texts if field.dataType == STRING else numbers + invalid_numbers
                )
                for field in schema[1:]
            ]
            cells = self._pick(
                [[], schema.names, cells[:-1], [*cells, ""], *[cells] * 16]
            )
            line = {"line_no": line_counts[name], "line": ",".join(cells)}
            rows.append(
                {"line_id": line_id, "file_name": name, "landed_at": BUS_START, **line}
            )
        return rows
