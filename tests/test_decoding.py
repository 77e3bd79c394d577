"""Tests for value parsing and payload decoding. The corrupted payloads are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.events.decoding import (
    validate_events,
    to_processed_rows,
    valid_events,
    with_envelope,
)
from orderlake.events.kinds import ITEM, ORDER
from orderlake.functions.money import to_amount
from orderlake.functions.parsing import read_int, read_number, read_time
from orderlake.functions.times import to_instant, to_utc, utc_now
from orderlake.sources.bus import bus_path, read_bus
from tests.comparing import Result, assert_same_rows
from tests.conftest import configured
from tests.made_up import INFINITY, NAN, item_event, order_event, payment_event

PARSER_CASES = {
    read_time: {
        "2025-01-02 03:04:05": datetime(2025, 1, 2, 3, 4, 5),
        "2025-01-02T03:04:05.25": datetime(2025, 1, 2, 3, 4, 5, 250_000),
        " 2025-01-02 ": datetime(2025, 1, 2),
        "2018-11-04 00:30": datetime(2018, 11, 4, 0, 30),
        "2025-01-02T03:04:05Z": datetime(2025, 1, 2, 3, 4, 5),
        "2025-01-02T03:04:05+02:00": datetime(2025, 1, 2, 1, 4, 5),
        **dict.fromkeys(
            ["2025-02-30", "2025-01-02 25:00", "02/01/2025", "10:00", "n/a", "", None]
        ),
    },
    read_int: {
        **{"7": 7, " 7 ": 7, "+7": 7, "1.0": 1, "1.9": 1, "-1.9": -1},
        **{"2147483647.9": 2**31 - 1, "-2147483648": -(2**31)},
        **{
            "0.99999999999999999999": 0,
            "2147483647.99999999999": 2**31 - 1,
            "-.5": 0,
            "5.": 5,
        },
        **dict.fromkeys(
            ["2147483648", "1.0E7", "1e2", "NaN", "1,0", "abc", ".", "", None]
        ),
    },
    read_number: {
        **{
            "58.9": 58.9,
            " -5 ": -5.0,
            ".5": 0.5,
            "1e2": 100.0,
            "NaN": NAN,
            "-Infinity": -INFINITY,
        },
        **dict.fromkeys(["12,50", "1d", "0x1p3", "tbd", "", None]),
    },
}


def make_payloads_df(spark, events):
    payloads = [
        event if isinstance(event, str) else json.dumps(event) for event in events
    ]
    return spark.range(1).select(F.explode(F.lit(payloads)).alias("payload"))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", PARSER_CASES)
def test_parses_feed_values_leniently(spark, scattered, read, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        df = spark.range(1).select(
            F.explode(F.lit(list(PARSER_CASES[read]))).alias("text")
        )
        assert_same_rows(
            df.select("text", read(F.col("text"))), PARSER_CASES[read].items()
        )


def test_to_amount_rounds_half_up_and_nulls_invalid_values(spark):
    valid_cases = {
        2.675: "2.68",
        1.005: "1.01",
        -0.125: "-0.13",
        9.9e15: "9900000000000000",
    }
    expected = {value: Decimal(text) for value, text in valid_cases.items()}
    expected |= dict.fromkeys([NAN, INFINITY, 1e16])
    df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("value"))
    assert_same_rows(df.select("value", to_amount("value")), expected.items())


def test_time_functions_ignore_session_time_zone(spark, scattered):
    timestamp = F.expr("TIMESTAMP_NTZ '2018-11-04 00:30:00.000001'")
    micros, round_tripped, now = (
        spark.range(1).select(
            F.unix_micros(to_instant(timestamp)),
            to_utc(to_instant(timestamp)),
            utc_now(),
        )
    ).first()
    assert micros == 1_541_291_400_000_001
    assert round_tripped == datetime(2018, 11, 4, 0, 30, 0, 1)
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_validation_reports_first_matching_rejection_reason(spark):
    cases = [
        (order_event("o1"), None),
        (order_event(""), None),
        (order_event(None, purchased=""), "no_order_id"),
        (order_event("o1", purchased="2025-02-30 10:00:00"), "bad_purchase_time"),
        (item_event("o1", "1.0", 0), None),
        (item_event("o1", 12_345_678.0, NAN), None),
        (item_event("o1", 0.00015), None),
        *[
            (item_event("o1", n), "bad_item_number")
            for n in ("1.5E-3", "1.0E7", "1.0E2", 3e9)
        ],
        (item_event("o1", "abc", ""), "bad_item_number"),
        (item_event("o1", 1, "12,50"), "bad_price"),
        (item_event("o1") | {"data": [1]}, "bad_item_number"),
        (payment_event("o1", "", "NaN"), None),
        (payment_event("o1", 1, 0), "bad_payment_value"),
        (payment_event("o1", 1, -INFINITY), "bad_payment_value"),
        (payment_event(None) | {"event_type": "payment_received"}, "unknown_type"),
        ({}, "unknown_type"),
        ([order_event("o1")], "malformed"),
    ]
    validated_df = validate_events(
        make_payloads_df(spark, [event for event, _ in cases])
    )
    expected = [(json.dumps(event), reason) for event, reason in cases]
    assert_same_rows(validated_df.select("payload", "reason"), expected)


def test_is_well_formed_matches_strict_json_parser(spark):
    payload = json.dumps(item_event("o1", note='say "hi"', tags=[1, {"a": None}]))
    rng = random.Random(0)
    variants = {
        payload * 2,
        f"{payload},{payload}",
        f" {payload}\n",
        payload + "}",
        payload.replace('"', "'"),
    }
    # Injection attempts that try to extend the JSON wrapper around the payload.
    variants |= {
        f'{payload},"x":1',
        f'{payload},"complete":true}} junk',
        f'{{}},"envelope":{payload}',
    }
    variants |= {
        f"{payload},{{}}]}} junk",
        f'{{}}],"frame":[{{}},{payload}',
        f'{payload}],"x":[0',
        "null",
    }
    for offset in range(len(payload) + 1):
        head, tail = payload[:offset], payload[offset:]
        variants |= {
            head,
            tail,
            head + tail[1:],
            head + rng.choice('{}[]",:\\x') + tail,
        }

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    decoded = with_envelope(make_payloads_df(spark, sorted(variants))).collect()
    assert [
        row.payload
        for row in decoded
        if row.is_well_formed != is_json_object(row.payload)
    ] == []
    assert {row.event_type for row in decoded if not row.is_well_formed} == {None}


def test_normalizes_orders_and_computes_durations_in_calendar_days(spark):
    delivered = order_event(
        "o1",
        " Delivered ",
        "2018-01-01 23:59:59",
        order_delivered_customer_date="2018-01-05 00:00:01",
        order_estimated_delivery_date="2018-01-04",
    )
    in_transit = order_event(
        "o2", "SHIPPED\t", "2018-01-02", order_delivered_customer_date=""
    )
    events_df = valid_events(
        make_payloads_df(spark, [delivered, in_transit, item_event("o1")]), ORDER
    )
    orders_df = to_processed_rows(events_df.withColumn("ingested_at", utc_now()), ORDER)
    assert_same_rows(
        orders_df.select(
            "order_status", "purchase_date", "delivery_days", "delivery_delay_days"
        ),
        [
            ("delivered", date(2018, 1, 1), 4, 1),
            ("shipped\t", date(2018, 1, 2), None, None),
        ],
    )


def test_payload_is_parsed_once_for_all_validation_rules(spark, data_dirs):
    items_df = valid_events(read_bus(spark, bus_path(data_dirs["sf0.001"])), ITEM)
    plan = Result.of(items_df.select("order_id", "price")).plan
    assert plan.count("from_json(StructField(frame") == 1
