"""Generate small fuzzed tables, mostly edge cases. All data, even corrupted text, is synthetic."""

import datetime
import math
import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from laplake.plans.queries import STUDY_SESSION
from tests.support import packets

STUDY_SESSION_ID = int(STUDY_SESSION)
SESSION_IDS = (
    0,
    9,
    10,
    15,
    77,
    2**63,
    2**64 - 2,
    2**64 - 1,
    STUDY_SESSION_ID,
    STUDY_SESSION_ID + 1,
)
EDGE_CASE_FLOATS = (math.nan, math.inf, -math.inf, -0.0, 1e-45, -1.5, 3e38)
EDGE_CASE_TIMES = (math.nan, math.inf, -1.0, -0.0, 1e9, 9.9e8, 400_000.5)
EDGE_CASE_DISTANCES = (*EDGE_CASE_FLOATS, 1e30, 10_000.0, 10_000.5, 0.0)

# Just before midnight on a Sunday, and inside New York's spring-forward DST gap.
START_TIMES = (
    datetime.datetime(2025, 3, 9, 23, 58),
    datetime.datetime(2025, 3, 9, 2, 55),
)
CAPTURE_INTERVALS_US = (0, 1, 500_000, 9_999_999, 10_000_000, 10_000_000, 10_000_001)
ARRIVAL_DELAYS_US = (0, 0, 1, 600_000_000, 600_000_001, 8 * 86_400_000_000)

EDGE_CASE_NUMBERS = (
    *(None, "", " ", "\\N", " \\N ", "n/a", "1,5", "+1", "1e3", "1.", ".5", "-", "٣"),
    *(
        "07",
        " 3 ",
        "3\n",
        "\t3",
        "-0",
        "-2",
        "0",
        "2.50",
        "10.00",
        "0.000000001",
        "0.0000000001",
    ),
    *(
        "999999999",
        "-999999999",
        "1000000000",
        "123456789012345678901234",
        "50.000000001",
    ),
)
EDGE_CASE_DATES = (
    *("2024-02-29", "2023-02-29", " 2001-05-06"),
    *("1899-12-31", "2100-01-01", "2001-5-6", "\\N"),
)
EDGE_CASE_STRINGS = (
    *(
        None,
        "",
        " ",
        "\\N",
        "Ann",
        "ANN",
        " ann ",
        "Zoë",
        "Zoe\u0308",
        "ZOË",
        "😀",
        "\uffee",
    ),
    *(
        'say "hi"',
        '"',
        '""',
        '"quoted"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\rhere",
        "both\r\nends",
    ),
    *("a,b", "#hash", "\ttab", "end\n", "null", "\u00a0", "nul,\0", "x" * 5000),
)

HISTORY_COLUMNS = {
    "circuits": "circuit_id circuit_ref circuit_name locality country lat lng alt url",
    "constructors": "constructor_id constructor_ref constructor_name nationality url",
    "finish_statuses": "status_id status_text",
    "drivers": "driver_id driver_ref car_number code forename surname dob nationality url",
    "seasons": "season_id season_year series_name url",
    "races": "race_id season_id circuit_id round_no race_name race_date start_time url",
    "race_results": "result_id race_id driver_id constructor_id status_id grid finish_position "
    "position_text points laps race_ms",
    "lap_times": "race_id driver_id lap track_position lap_time lap_ms",
    "pit_stops": "race_id driver_id stop_no lap time_of_day duration stop_ms",
    "driver_standings": "standing_id race_id driver_id points standing wins",
}
SMALL_NUMERIC_COLUMNS = (
    "lat lng round_no grid finish_position points laps lap track_position stop_no wins"
)


def write_fuzzed_tables(data_dir: Path, seed: int = 1, empty: bool = False) -> str:
    """Write the packet capture and all history tables to `data_dir` as Parquet files."""
    rng = random.Random(seed)
    tables = {"packet_capture": _generate_capture_table(rng)}
    tables |= {name: _generate_history_table(rng, name) for name in HISTORY_COLUMNS}
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _generate_capture_table(rng: random.Random) -> pa.Table:
    payloads = [
        packet
        for session in SESSION_IDS
        for packet in _generate_session_packets(rng, session)
    ]
    payloads += [*_build_malformed_payloads(), *rng.sample(payloads, 60)]
    for i in range(90):
        payloads.append(
            packets.header(rng.choice([2, 6]), 3, i // 3) + rng.randbytes(61)
        )
    capture_ids = rng.sample(range(-len(payloads), len(payloads)), len(payloads))
    rig_times = dict(enumerate(START_TIMES * 2))
    rows = []
    for capture_id, packet in zip(capture_ids, payloads):
        rig_id = rng.randrange(len(rig_times))
        rig_times[rig_id] += datetime.timedelta(
            microseconds=rng.choice(CAPTURE_INTERVALS_US)
        )
        landed_at = rig_times[rig_id] + datetime.timedelta(
            microseconds=rng.choice(ARRIVAL_DELAYS_US)
        )
        rows.append(
            packets.build_capture_row(
                capture_id, packet, rig_times[rig_id], landed_at, rig_id
            )
        )
    rows += [*rng.sample(rows, 60), *[rows[40]] * 200]
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, packets.CAPTURE_SCHEMA)


def _generate_session_packets(rng: random.Random, session: int) -> Iterator[bytes]:
    """Yield packets with large frame ID gaps, rewinds, packet loss, conflicts and outliers."""

    def fuzz(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.03 else value

    for track_m in rng.choices([0, 3000, 3000, 5793], k=rng.choice([0, 2, 4, 4])):
        yield packets.build_session_packet(session, track_m)
    yield packets.build_session_packet(session, 999)[:34]

    overall_frame_id = rng.choice([0, 2**31 - 200_000, 4_200_000_000])
    frame_id = 0
    time = 0.0
    for lap in rng.choice([(0, 1, 2, 3, 4), (7, 8, 9, 11, 12), (252, 253, 254, 255)]):
        lap_ms = 0
        distance = rng.choice([-50.0, 0.0, 12.5])
        lap_fields = {
            "last_lap_ms": rng.choice([0, 90_000, 90_000, 91_234, 150_000, 2**32 - 1]),
            "sectors": rng.choice(
                [(30_000, 31_000), (29_000, 61_000), (0, 500), (100, 200)]
            ),
            "stops": lap // 3,
        }
        for _ in range(rng.choice([1, 25, 40, 40])):
            overall_frame_id += rng.choice([1, 1, 7, 30_000, 70_000, 200_000])
            frame_id = max(frame_id + fuzz(1, [0, -1, -8, -30]), 0)
            time = max(time + fuzz(rng.choice([0, 0.125, 1, 5, 5.125]), [-20, 2000]), 0)
            lap_ms = max(
                lap_ms + fuzz(rng.choice([0, 1, 999, 1000, 4000, 5000]), [-9000]), 0
            )
            distance += fuzz(rng.choice([0, 12.5, 50, 50, 175]), [-300])
            header_args = (
                session,
                frame_id,
                overall_frame_id,
                fuzz(time, EDGE_CASE_TIMES),
                fuzz(0, [1, 2, 21, 255]),
            )
            for _ in range(fuzz(1, [0, 2])):
                record = packets.build_telemetry_record(
                    speed=(
                        0 if session == 77 else fuzz(rng.randrange(340), [511, 65535])
                    ),
                    throttle=fuzz(rng.choice([0, 0.1, 1]), EDGE_CASE_FLOATS),
                    steer=fuzz(rng.uniform(-1, 1), EDGE_CASE_FLOATS),
                    brake=fuzz(rng.choice([0, 0.3, 1]), EDGE_CASE_FLOATS),
                    gear=fuzz(rng.choice([3, 4]), [-128, -1, 0, 127]),
                    rpm=fuzz(rng.randrange(15_002), [65535]),
                    drs=rng.choice([0, 1, 200]),
                    tyre_temps=rng.choices(range(256), k=4),
                    pressures=(10, 40, fuzz(22, EDGE_CASE_FLOATS), 22),
                    contiguous=session == 9,
                )
                trailing_bytes = fuzz(
                    b"", [b"\1", record + bytes(61), bytes(61 * 20) + record + b"\7"]
                )
                yield packets.header(
                    6, *header_args, version=1 + (session == 9)
                ) + record + trailing_bytes
            for _ in range(fuzz(1, [0, 0, 2])):
                record = packets.build_lap_record(
                    lap,
                    fuzz(lap_ms, [2**32 - 1, 90_000_000]),
                    fuzz(distance, EDGE_CASE_DISTANCES),
                    safety_car=fuzz(0, EDGE_CASE_FLOATS),
                    position=rng.randrange(1, 21),
                    pit=rng.random() < 0.004,
                    invalid=rng.random() < 0.004,
                    **lap_fields,
                )
                trailing_bytes = fuzz(
                    b"", [record[:49], bytes(50) + record, record * 23]
                )
                yield packets.header(2, *header_args) + record + trailing_bytes


def _build_malformed_payloads() -> list[bytes | str | None]:
    valid = packets.encode_payload(packets.lap_state())
    return [
        *(None, "", " ", "A", "====", "QQ==", "Q===", "é" * 120, "-_" * 60, "A" * 6001),
        *(
            valid + "\n",
            " " + valid,
            valid[:-2],
            valid[:-2] + "  ",
            valid[:40] + "\r\n\r\n" + valid[40:],
        ),
        *(valid + valid, valid[:8] + "====" + valid[12:], valid + "===="),
        *(packets.header(0)[:28], packets.telemetry()[:89], packets.lap_state()[:78]),
        *(packets.header(255, session=4), packets.header(2, session=5) + bytes(50)),
    ]


def _generate_history_table(rng: random.Random, table_name: str) -> pa.Table:
    columns = HISTORY_COLUMNS[table_name].split()
    has_surrogate_key = table_name not in ("lap_times", "pit_stops")
    fact_table_sizes = {
        "race_results": 300,
        "lap_times": 1500,
        "pit_stops": 400,
        "driver_standings": 200,
    }
    num_rows = fact_table_sizes.get(table_name, 40)

    def generate_value(column: str, row_index: int):
        if column == columns[0]:
            return (
                row_index + 1
                if has_surrogate_key
                else rng.choice([1, 1, 1, *range(2, 9), 99])
            )
        if column.endswith("_id"):
            return rng.choice(
                [None, 99, 1, 1, *range(2, 4 if column == "season_id" else 12)]
            )
        if column in ("dob", "race_date"):
            return rng.choice(EDGE_CASE_DATES)
        if column.endswith("_ms") or column in SMALL_NUMERIC_COLUMNS.split():
            typical_value = rng.choice(
                range(64_000, 67_000) if column.endswith("_ms") else range(7)
            )
            return (
                rng.choice(EDGE_CASE_NUMBERS)
                if rng.random() < 0.25
                else str(typical_value)
            )
        return None if column == "alt" else rng.choice(EDGE_CASE_STRINGS)

    records = [
        {column: generate_value(column, i) for column in columns}
        for i in range(num_rows)
    ]
    if table_name in fact_table_sizes:
        records += rng.sample(records, 20)
    column_types = {
        column: pa.int64() if column.endswith("_id") else pa.string()
        for column in columns
    }
    return pa.Table.from_pylist(records, pa.schema(column_types))
