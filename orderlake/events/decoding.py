"""Decode JSON payloads into typed, validated events, for both streaming and batch DataFrames."""

import json
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orderlake import schemas
from orderlake.events.kinds import EVENT_TYPES, ITEM, KINDS, ORDER, PAYMENT, EventKind
from orderlake.functions.parsing import read_int, read_number, read_time
from orderlake.functions.text import normalised_word
from orderlake.functions.times import day_of, delivery_measures

# Per kind: maps each typed column to its parser and source field in the envelope's data object.
_DATA_COLUMNS = {
    ORDER: {
        "purchase_ts": (read_time, "order_purchase_timestamp"),
        "approved_ts": (read_time, "order_approved_at"),
        "carrier_ts": (read_time, "order_delivered_carrier_at"),
        "delivered_ts": (read_time, "order_delivered_customer_date"),
        "estimated_ts": (read_time, "order_estimated_delivery_date"),
    },
    ITEM: {
        "order_item_id": (read_int, "order_item_id"),
        "shipping_limit_ts": (read_time, "shipping_limit_date"),
        "price": (read_number, "price"),
        "freight_value": (read_number, "freight_value"),
    },
    PAYMENT: {
        "payment_sequential": (read_int, "payment_sequential"),
        "payment_type": (normalised_word, "payment_type"),
        "payment_installments": (read_int, "payment_installments"),
        "payment_value": (read_number, "payment_value"),
    },
}

# Per kind: rejection reasons in evaluation order, each with the condition a valid row must meet.
# Spark treats NaN as greater than any number, so a NaN payment passes.
_VALIDATION_RULES = {
    ORDER: {"bad_purchase_time": "purchase_ts IS NOT NULL"},
    ITEM: {
        "bad_item_number": "order_item_id IS NOT NULL",
        "bad_price": "price IS NOT NULL",
    },
    PAYMENT: {"bad_payment_value": "payment_value > 0"},
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"


def with_envelope(records: DataFrame, *fields: str) -> DataFrame:
    """Add envelope ``fields`` (default: all) from ``payload``, null unless ``is_well_formed``.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array between two sentinels it cannot forge: they parse as the first and third
    elements only if the payload is exactly one value. The parser also skips over both type
    mismatches and syntax errors in declared fields. The few payloads flagged as corrupt are
    reparsed without a schema to distinguish the two cases.
    """
    envelope_schema = (
        schemas.pick(schemas.ENVELOPE, *fields) if fields else schemas.ENVELOPE
    )
    element_schema = schemas.schema(
        envelope_schema, **{_SENTINEL_FIELD: schemas.BOOLEAN}
    )
    frame_schema = schemas.schema(
        frame=ArrayType(element_schema), flawed=schemas.STRING
    )
    sentinel = json.dumps({_SENTINEL_FIELD: True})
    framed_json = F.concat(
        F.lit(f'{{"frame":[{sentinel},'), "payload", F.lit(f",{sentinel}]}}")
    )

    def extract_envelope(parsed: Column) -> Column:
        def has_sentinel(index: int) -> Column:
            parsed_flag = F.get(parsed["frame"], index)[_SENTINEL_FIELD]
            path = f"$.frame[{index}].{_SENTINEL_FIELD}"
            reparsed_flag = F.try_variant_get(
                F.try_parse_json(framed_json), path, "boolean"
            )
            return F.when(parsed["flawed"].isNull(), parsed_flag).otherwise(
                reparsed_flag
            )

        return F.when(has_sentinel(2) & has_sentinel(0), F.get(parsed["frame"], 1))

    # Exploding a one-element array blocks predicate pushdown, so filters do not reparse the JSON.
    singleton = F.transform(
        F.array(F.from_json(framed_json, frame_schema, _STRICT_JSON_OPTIONS)),
        extract_envelope,
    )
    return records.withColumn("envelope", F.explode(singleton)).select(
        *records.columns,
        *[f"envelope.{name}" for name in envelope_schema.names],
        F.isnotnull("envelope").alias("is_well_formed"),
    )


def validate_events(records: DataFrame, *kinds: EventKind) -> DataFrame:
    """Add the typed columns of ``kinds`` (default: all) and a validation result to every record.

    ``reason`` is the first rule the record fails, or null if it is valid. ``line_no`` is
    the item's or payment's sequence number within its order.
    """
    kinds = kinds or KINDS
    typed_columns = {
        name: parse(_integer_text(field) if parse is read_int else F.col("data")[field])
        for kind in kinds
        for name, (parse, field) in _DATA_COLUMNS[kind].items()
    }
    return (
        with_envelope(records)
        .withColumns({**typed_columns, "order_status": normalised_word("order_status")})
        .withColumns(
            {"line_no": _line_number(kinds), "reason": _rejection_reason(kinds)}
        )
    )


def valid_events(records: DataFrame, *kinds: EventKind) -> DataFrame:
    """Return the valid events of ``kinds`` (default: all) with their typed columns."""
    kinds = kinds or KINDS
    event_types = [kind.event_type for kind in kinds]
    if len(kinds) < len(KINDS):
        # Prefilter to skip parsing: a match must contain the literal type or an ASCII escape.
        prefilters = [
            F.col("payload").contains(text) for text in (*event_types, "\\u00")
        ]
        records = records.where(F.greatest(*prefilters))
    events = validate_events(records, *kinds)
    return events.where(
        F.col("event_type").isin(event_types) & F.col("reason").isNull()
    )


def invalid_events(records: DataFrame) -> DataFrame:
    """Return the records that ``valid_events`` drops, each with its rejection ``reason``."""
    return (
        validate_events(records)
        .where("reason IS NOT NULL")
        .select(*records.columns, "reason")
    )


def to_processed_rows(
    events: DataFrame, kind: EventKind, *extra_columns: str
) -> DataFrame:
    """Project events to the kind's processed table schema, adding its derived columns."""
    if kind is ORDER:
        events = events.withColumns(
            {**delivery_measures(), "purchase_date": day_of("purchase_ts")}
        )
    return events.select(*kind.schema.names, *extra_columns)


def target_table() -> Column:
    """Return the target table name for the event type, or null if the type is unknown."""
    return F.coalesce(*[F.when(is_kind(kind), kind.table) for kind in KINDS])


def is_kind(kind: EventKind) -> Column:
    return F.col("event_type") == kind.event_type


def _integer_text(field: str) -> Column:
    """Return a data field as text, without scientific notation if it is a JSON number.

    The parser renders very large and very small floats in scientific notation, but a JSON string
    in that form is not a plain decimal. The rare field with an exponent is reparsed as a double
    to distinguish the two.
    """
    text = F.col("data")[field]
    number = F.from_json("payload", f"data struct<{field}: double>")["data"][field]
    return F.when(text.contains("E"), number.try_cast("int").cast("string")).otherwise(
        text
    )


def _line_number(kinds: tuple[EventKind, ...]) -> Column:
    return F.coalesce(*[F.when(is_kind(kind), kind.line_no()) for kind in kinds])


def _rejection_reason(kinds: tuple[EventKind, ...]) -> Column:
    event_type = F.col("event_type")
    reason = (
        F.when(~F.col("is_well_formed"), "malformed")
        .when(event_type.isNull() | ~event_type.isin(*EVENT_TYPES), "unknown_type")
        .when(F.col("order_id").isNull(), "no_order_id")
    )
    for kind in kinds:
        for name, condition in _VALIDATION_RULES[kind].items():
            reason = reason.when(
                is_kind(kind) & F.expr(f"({condition}) IS NOT TRUE"), name
            )
    return reason
