"""Validate packets and route them by type, using only built-in Spark expressions.

A valid packet is a strict base64 payload that contains a complete header and, for telemetry and
lap state, a complete first car record.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, octet_length, when

from laplake.packets.layouts import HEADER, LAP_STATE, TELEMETRY
from laplake.sources.capture import CORRUPT_RECORD_COLUMN

_TYPE_OFFSET = HEADER["packet_id"].offset
_TYPE_BYTE_SQL = f"substring(packet, {_TYPE_OFFSET + 1}, 1)"

# Exploding a one-element array keeps the optimizer from inlining the base64 decoding into every
# filter on `packet`.
_PACKET_SQL = "explode(array(try_to_binary(payload, 'base64'))) AS packet"

# Spark's decoder tolerates whitespace and missing padding. Either makes the decoded length
# inconsistent with the encoded length, which is cheaper to check than a regex.
_PADDING_SQL = "CASE WHEN endswith(payload, '==') THEN 2 WHEN endswith(payload, '=') THEN 1 ELSE 0 END"
_IS_STRICT_BASE64_SQL = (
    f"(octet_length(packet) + {_PADDING_SQL}) * 4L <=> octet_length(payload) * 3L"
)

_REJECT_REASON_SQL = f"""
    CASE
        WHEN payload IS NULL OR payload = '' THEN 'missing'
        WHEN NOT ({_IS_STRICT_BASE64_SQL}) THEN 'not_base64'
        WHEN octet_length(packet) < {HEADER.size} THEN 'short_header'
        WHEN octet_length(packet) < CASE {_TYPE_BYTE_SQL}
            WHEN X'{TELEMETRY.packet_id:02X}' THEN {TELEMETRY.size}
            WHEN X'{LAP_STATE.packet_id:02X}' THEN {LAP_STATE.size}
        END THEN 'short_body'
    END
"""


def validate_packets(capture: DataFrame) -> DataFrame:
    """Add `packet`, the decoded payload bytes, and the rejection `reason`.

    `reason` is null for a valid packet, otherwise `missing`, `not_base64`, `short_header` or
    `short_body`.
    """
    return capture.selectExpr("*", _PACKET_SQL).selectExpr(
        "*", f"{_REJECT_REASON_SQL} AS reason"
    )


def good_packets(
    capture: DataFrame, packet_ids: Iterable[int] | None = None
) -> DataFrame:
    """Return the valid packets, optionally filtered by type, with their bytes in `packet`."""
    if packet_ids is not None:
        capture = prefilter_by_type(capture, packet_ids)
    return capture.selectExpr("*", _PACKET_SQL).where(f"{_REJECT_REASON_SQL} IS NULL")


def invalid_packets(capture: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their `reason` and, if truncated, `byte_count`.

    A malformed JSON line in a capture file has the reason `not_json`.
    """
    byte_count = when(col("reason").startswith("short"), octet_length("packet"))
    rejected = validate_packets(capture).where("reason IS NOT NULL")
    if CORRUPT_RECORD_COLUMN in capture.columns:
        rejected = rejected.withColumn(
            "reason", expr(f"nvl2({CORRUPT_RECORD_COLUMN}, 'not_json', reason)")
        )
    return rejected.select(*capture.columns, "reason", byte_count.alias("byte_count"))


def prefilter_by_type(capture: DataFrame, packet_ids: Iterable[int]) -> DataFrame:
    """Keep the rows whose type byte is in `packet_ids`, decoding only four characters of each."""
    group_index, byte_index = divmod(_TYPE_OFFSET, 3)
    group_bytes_sql = (
        f"try_to_binary(substring(payload, {4 * group_index + 1}, 4), 'base64')"
    )
    type_literals = ", ".join(f"X'{packet_id:02X}'" for packet_id in packet_ids)
    return capture.where(
        f"substring({group_bytes_sql}, {byte_index + 1}, 1) IN ({type_literals})"
    )


def has_type(packet_id: int) -> Column:
    """Check whether a validated row's packet is of the given type."""
    return expr(f"{_TYPE_BYTE_SQL} = X'{packet_id:02X}'")


def header_byte(field_name: str) -> Column:
    """Extract a one-byte header field from a valid packet."""
    return expr(
        f"int(conv(hex(substring(packet, {HEADER[field_name].offset + 1}, 1)), 16, 10))"
    )
