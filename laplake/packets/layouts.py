"""The binary layouts of the game's packets, as data."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql.types import DataType, FloatType, IntegerType, LongType, StringType

# Each field kind's little-endian storage and its column type. A u64 can exceed BIGINT, and
# neighbouring values are equal as doubles, so it becomes decimal text.
FIELD_TYPES: dict[str, tuple[np.dtype, DataType]] = {
    "u8": (np.dtype("<u1"), IntegerType()),
    "i8": (np.dtype("<i1"), IntegerType()),
    "u16": (np.dtype("<u2"), IntegerType()),
    "u32": (np.dtype("<u4"), LongType()),
    "u64": (np.dtype("<u8"), StringType()),
    "f32": (np.dtype("<f4"), FloatType()),
}

WHEELS = (1, 2, 3, 4)
# A track's length in metres is sent in 16 bits.
LONGEST_TRACK_M = 65_535
MAX_CARS = 22


@dataclass(frozen=True)
class Field:
    """A value of a given kind at a byte offset, counted from 0 at the start of the packet."""

    name: str
    kind: str
    offset: int

    def __post_init__(self):
        if self.kind not in FIELD_TYPES:
            raise ValueError(
                f"field {self.name}: kind must be one of {', '.join(FIELD_TYPES)}"
            )
        if self.offset < 0:
            raise ValueError(f"field {self.name}: offset must not be negative")

    @property
    def storage(self) -> np.dtype:
        return FIELD_TYPES[self.kind][0]

    @property
    def data_type(self) -> DataType:
        return FIELD_TYPES[self.kind][1]

    @property
    def end(self) -> int:
        return self.offset + self.storage.itemsize


@dataclass(frozen=True)
class Layout:
    """The fields of one packet type, or of every packet if `packet_id` is None."""

    packet_id: int | None
    fields: tuple[Field, ...]

    @classmethod
    def of(
        cls, packet_id: int | None, fields: Iterable[tuple[str, str, int]]
    ) -> "Layout":
        """Build a layout from (name, kind, offset) entries."""
        return cls(packet_id, tuple(Field(*entry) for entry in fields))

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def float_names(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields if field.kind == "f32")

    @property
    def size(self) -> int:
        """The fewest bytes that a packet needs to hold every field."""
        return max(field.end for field in self.fields)

    def shifted(self, by: int, start: int = 0) -> "Layout":
        """The layout with the fields from offset `start` on moved by some bytes."""
        moved = (
            replace(f, offset=f.offset + by) if f.offset >= start else f
            for f in self.fields
        )
        return Layout(self.packet_id, tuple(moved))

    def prefixed(self, prefix: str) -> "Layout":
        """The layout with other names, so that it can be decoded beside the original."""
        return Layout(
            self.packet_id, tuple(replace(f, name=prefix + f.name) for f in self.fields)
        )


def wheel_columns(channel: str) -> list[str]:
    """The four column names of a per-wheel channel."""
    return [f"{channel}_{wheel}" for wheel in WHEELS]


# The wire format: name, kind and byte offset of each field, in packet order.
HEADER = Layout.of(
    None,
    [
        ("packet_format", "u16", 0),
        ("game_year", "u8", 2),
        ("game_major", "u8", 3),
        ("game_minor", "u8", 4),
        ("packet_version", "u8", 5),
        ("packet_id", "u8", 6),
        ("session_uid", "u64", 7),
        ("session_time_s", "f32", 15),
        ("frame_id", "u32", 19),
        ("overall_frame_id", "u32", 23),
        ("player_car_index", "u8", 27),
        ("secondary_player_index", "u8", 28),
    ],
)

SESSION_SETTING = Layout.of(
    1,
    [
        ("weather", "u8", 29),
        ("track_temp", "i8", 30),
        ("air_temp", "i8", 31),
        ("total_laps", "u8", 32),
        ("track_length_m", "u16", 33),
    ],
)

LAP_STATE = Layout.of(
    2,
    [
        ("last_lap_ms", "u32", 29),
        ("lap_ms", "u32", 33),
        ("sector1_ms", "u16", 37),
        ("sector1_sc", "u8", 39),
        ("sector2_ms", "u16", 40),
        ("sector2_sc", "u8", 42),
        ("gap_ahead_ms", "u16", 43),
        ("gap_leader_ms", "u16", 45),
        ("lap_distance_m", "f32", 47),
        ("total_distance", "f32", 51),
        ("safety_car_delta", "f32", 55),
        ("car_position", "u8", 59),
        ("lap_num", "u8", 60),
        ("pit_status", "u8", 61),
        ("pit_stops", "u8", 62),
        ("sector", "u8", 63),
        ("lap_invalid", "u8", 64),
        ("penalties", "u8", 65),
        ("warnings", "u8", 66),
        ("corner_cut_warnings", "u8", 67),
        ("drive_through_penalties", "u8", 68),
        ("stop_go_penalties", "u8", 69),
        ("grid_position", "u8", 70),
        ("driver_status", "u8", 71),
        ("result_status", "u8", 72),
        ("pit_timer_active", "u8", 73),
        ("pit_lane_ms", "u16", 74),
        ("pit_stop_ms", "u16", 76),
        ("pit_serve_penalty", "u8", 78),
    ],
)

TELEMETRY = Layout.of(
    6,
    [
        ("speed", "u16", 29),
        ("throttle", "f32", 31),
        ("steer", "f32", 35),
        ("brake", "f32", 39),
        ("clutch", "u8", 43),
        ("gear", "i8", 44),
        ("rpm", "u16", 45),
        ("drs", "u8", 47),
        ("rev_lights_pct", "u8", 48),
        ("rev_lights_bits", "u16", 49),
        ("brake_temp_1", "u16", 51),
        ("brake_temp_2", "u16", 53),
        ("brake_temp_3", "u16", 55),
        ("brake_temp_4", "u16", 57),
        ("tyre_surface_temp_1", "u8", 59),
        ("tyre_surface_temp_2", "u8", 60),
        ("tyre_surface_temp_3", "u8", 61),
        ("tyre_surface_temp_4", "u8", 63),
        ("tyre_inner_temp_1", "u8", 64),
        ("tyre_inner_temp_2", "u8", 65),
        ("tyre_inner_temp_3", "u8", 66),
        ("tyre_inner_temp_4", "u8", 67),
        ("engine_temp", "u16", 68),
        ("tyre_pressure_1", "f32", 70),
        ("tyre_pressure_2", "f32", 74),
        ("tyre_pressure_3", "f32", 78),
        ("tyre_pressure_4", "f32", 82),
        ("wheel_surface_1", "u8", 86),
        ("wheel_surface_2", "u8", 87),
        ("wheel_surface_3", "u8", 88),
        ("wheel_surface_4", "u8", 89),
    ],
)

# TELEMETRY leaves byte 62 unread. Some packet versions have no such gap.
TELEMETRY_CONTIGUOUS = TELEMETRY.shifted(-1, start=63)
