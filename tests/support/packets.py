"""Build synthetic packets with `struct`, independently of the library's layouts."""

import base64
import datetime
import json
import struct
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BASE_TIME = datetime.datetime(2025, 3, 4, 12)

CAPTURE_SCHEMA = pa.schema(
    {
        "capture_id": pa.int64(),
        "rig_id": pa.int64(),
        "captured_at": pa.timestamp("us"),
        "landed_at": pa.timestamp("us"),
        "payload": pa.string(),
    }
)


def header(
    packet_id, session=1, frame=0, overall=None, time=0.0, player=0, version=1
) -> bytes:
    """Build a packet header. The overall frame ID defaults to `frame`."""
    overall = frame if overall is None else overall
    values = (
        2023,
        23,
        1,
        18,
        version,
        packet_id,
        session,
        time,
        frame,
        overall,
        player,
        255,
    )
    return struct.pack("<H5BQf2L2B", *values)


def build_telemetry_record(
    speed=200,
    throttle=1.0,
    steer=0.0,
    brake=0.0,
    gear=5,
    rpm=11000,
    drs=0,
    rev_lights=70,
    tyre_temps=(91, 92, 93, 94),
    engine_temp=105,
    pressures=(21.0, 21.5, 22.0, 22.5),
    surface=0,
    contiguous=False,
) -> bytes:
    """Build the telemetry record for one car.

    The padding byte follows the third tyre temperature, or comes last if `contiguous` is set.
    """
    controls = (speed, throttle, steer, brake, 3, gear, rpm, drs, rev_lights, 0x1234)
    prefix = struct.pack(
        "<H3fBbH2B5H3B", *controls, 401, 402, 403, 405, *tyre_temps[:3]
    )
    temperatures = (tyre_temps[3], 101, 102, 103, 104, engine_temp)
    suffix = struct.pack("<5BH4f4B", *temperatures, *pressures, *[surface] * 4)
    return prefix + suffix + b"\xee" if contiguous else prefix + b"\xee" + suffix


def build_lap_record(
    lap=1,
    lap_ms=0,
    distance=0.0,
    last_lap_ms=0,
    sectors=(0, 0),
    safety_car=0.0,
    position=1,
    pit=0,
    stops=0,
    invalid=0,
) -> bytes:
    """Build the lap state record for one car."""
    sector_parts = [part for ms in sectors for part in (ms % 60_000, ms // 60_000)]
    flags = (position, lap, pit, stops, 1, invalid, *range(11, 20))
    values = (
        last_lap_ms,
        lap_ms,
        *sector_parts,
        250,
        900,
        distance,
        7.5,
        safety_car,
        *flags,
        20,
        21,
        22,
    )
    return struct.pack("<2LHBHB2H3f15B2HB", *values)


def telemetry(session=1, frame=0, overall=None, time=0.0, **record) -> bytes:
    """Build a single-car telemetry packet."""
    return header(6, session, frame, overall, time) + build_telemetry_record(**record)


def lap_state(session=1, frame=0, overall=None, time=0.0, **record) -> bytes:
    """Build a single-car lap state packet."""
    return header(2, session, frame, overall, time) + build_lap_record(**record)


def build_session_packet(session=1, track_m=5793) -> bytes:
    """Build a session packet containing the weather and track length."""
    return header(1, session) + struct.pack("<BbbBH", 2, -3, 17, 50, track_m)


def encode_payload(packet: bytes | str | None) -> str | None:
    """Base64-encode packet bytes. Return strings and None unchanged."""
    return base64.b64encode(packet).decode() if isinstance(packet, bytes) else packet


def build_capture_row(
    capture_id, packet, captured_at=BASE_TIME, landed_at=None, rig_id=1
) -> dict:
    """Build one row of the packet capture table."""
    values = (
        capture_id,
        rig_id,
        captured_at,
        landed_at or captured_at,
        encode_payload(packet),
    )
    return dict(zip(CAPTURE_SCHEMA.names, values))


def create_capture_df(
    spark: SparkSession, items: Iterable[dict | bytes | str | None]
) -> DataFrame:
    """Create a capture DataFrame from rows or packets. A packet's index is its capture ID."""
    rows = [
        item if isinstance(item, dict) else build_capture_row(i, item)
        for i, item in enumerate(items)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, CAPTURE_SCHEMA),
        "capture_id long, rig_id long, captured_at timestamp_ntz, landed_at timestamp_ntz, "
        "payload string",
    )


def write_json_lines(path: Path, rows: Iterable[dict]) -> None:
    """Write capture rows to a JSON Lines file."""
    records = (
        {"string" if k == "payload" else k: v for k, v in row.items()} for row in rows
    )
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join(json.dumps(r, default=datetime.datetime.isoformat) for r in records)
    )
