"""Encode and decode packets as JSON messages for the `src` and `dst` topics."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_trunc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    to_json,
    when,
)

from wiretally.functions.json_fields import is_plain_object, parse_string_fields
from wiretally.functions.nulls import all_not_null
from wiretally.functions.numbers import parse_decimal
from wiretally.schemas import PACKET_FIELDS


def decode_packets(messages: DataFrame, side: str) -> DataFrame:
    """Decode `value` into packet columns and add `side`, for one topic's batch or streaming data.

    `ip`, `port`, `protocol` and `length` are the raw strings; `octets` is the parsed length, if
    numeric. If `value` is not a JSON object they are null and `is_json` is false. Messages in the
    capture's standard format take a string-splitting fast path; only the rest are parsed as JSON.
    """
    parsed, tokens, fields = _build_decoder(side)
    return (
        messages.withColumn("_parsed", parsed)
        # Spark would inline the decoder into every downstream filter on a field. It cannot push
        # those filters below a generator, so the explode ensures each message is decoded once.
        .withColumn("_pieces", explode(array(tokens)))
        .withColumns(fields)
        .drop("_parsed", "_pieces")
    )


def is_publishable() -> Column:
    """Return whether a captured packet is IPv4 and has a transport protocol and both endpoints."""
    has_endpoints = all_not_null("src_ip", "src_port", "dst_ip", "dst_port", "protocol")
    return col("ip_version").eqNullSafe(4) & has_endpoints


def encode_packets(packets: DataFrame, side: str) -> DataFrame:
    """Encode publishable packets for one topic as `sent_at` (millisecond precision) and `value`.

    All fields are JSON strings, except that a missing length is null.
    """
    fields = (col(name).cast("string").alias(name) for name in PACKET_FIELDS[side])
    return packets.filter(is_publishable()).select(
        date_trunc("millisecond", "sent_at").alias("sent_at"),
        to_json(struct(*fields), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("value"),
    )


@cache
def _build_decoder(side: str) -> tuple[Column, Column, dict[str, Column]]:
    """Build expressions for the fallback JSON parse, the fast-path split and the output columns."""
    names = PACKET_FIELDS[side]
    payload = col("value").cast("string")
    packet = struct(parse_string_fields(payload, names).alias("packet"))
    parsed = when(~is_plain_object(payload, names), packet)
    tokens = when(isnull("_parsed"), split(payload, '"'))
    fields = {"side": lit(side)}
    for position, name in enumerate(names):
        field = coalesce(get("_pieces", 4 * position + 3), f"_parsed.packet.{name}")
        fields[name.removeprefix(f"{side}_")] = field
    fields["octets"] = parse_decimal(fields["length"])
    fields["is_json"] = isnotnull("_pieces") | isnotnull("_parsed.packet")
    return parsed, tokens, fields
