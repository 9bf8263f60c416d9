"""Update silver and gold incrementally, without reprocessing the full capture."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    greatest,
    lit,
    unix_date,
    weekday,
)

from laplake.frames.gold import (
    DEFAULT_TRACK_M,
    build_gold_features,
    get_silver_input_columns,
)
from laplake.frames.matching import PAIR_ID_COLUMNS, FrameMatcher, build_storage_schema
from laplake.frames.silver import (
    LAP_KEYS,
    SILVER_COLUMNS,
    find_skewed_frames,
    get_required_packet_fields,
    build_silver_frames,
)
from laplake.functions.numbers import ms_to_seconds
from laplake.operators.lookup import with_group_aggregates
from laplake.packets.decoding import car_telemetry, lap_states
from laplake.sources.loads import LOAD_COLUMN, AppendTable, UpsertTable, split_by_load
from laplake.sources.scratch import scratch_scope

_GOLD_SCHEMA = """
    session_uid string, lap_num int, speed int, throttle_pct double, steer float, brake_pct double,
    gear int, rpm int, drs int, rev_lights_pct int, engine_temp int, lap_s double,
    lap_distance_m float, lap_progress_pct double, lap_clock string, target_lap_s double, load long
"""


class IncrementalSilver:
    """An incrementally loaded silver table under `root`, with one row per pair of capture IDs."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Sequence[str] = SILVER_COLUMNS,
        fmt: str = "parquet",
    ):
        columns = [*PAIR_ID_COLUMNS, *columns]
        self._matcher = FrameMatcher(spark, root, columns, once_per_line=True, fmt=fmt)
        self._table = AppendTable(
            spark, f"{root}/rows", build_storage_schema(self._matcher.columns), fmt
        )

    def apply(self, capture: DataFrame, load_id: int) -> None:
        """Idempotently append the packet pairs completed by a load of capture rows."""
        with scratch_scope():
            self._table.append(self._matcher.match(capture, load_id), load_id)

    def read(self) -> DataFrame:
        """Return the stored pairs, each with the ID of the `load` that completed it."""
        return self._table.read()


class IncrementalGold:
    """A gold table under `root` whose laps are relabelled as later frames arrive."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        track_m: float = DEFAULT_TRACK_M,
        fmt: str = "parquet",
    ):
        self.track_m = track_m
        self._table = UpsertTable(spark, root, _GOLD_SCHEMA, LAP_KEYS, fmt)

    def apply(self, silver: DataFrame, load_id: int) -> None:
        """Idempotently upsert the gold features for a load of stored silver rows."""
        # Initialize each new row's label to its own elapsed lap time.
        labelled = silver.withColumn("target_lap_s", ms_to_seconds("lap_ms"))
        rows = build_gold_features(labelled, track_m=self.track_m)
        self._table.merge(
            rows.withColumn(LOAD_COLUMN, lit(load_id).cast("long")),
            load_id,
            _propagate_max_label,
        )

    def read(self) -> DataFrame:
        """Return the stored gold rows, each with the ID of the `load` that inserted it."""
        return self._table.read()


def weekly_load_id(timestamp_column: str = "landed_at") -> Column:
    """Return the weekly load ID: the Monday of the timestamp's week, in days since the Unix epoch."""
    day = col(timestamp_column).cast("date")
    return unix_date(day) - weekday(day)


def load_week_start(load_id: Column) -> Column:
    """Convert a `weekly_load_id` value to the date of that week's Monday."""
    return date_from_unix_date(load_id.cast("int"))


def weekly_loads(capture: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Split a stored capture into ordered loads by calendar week of `landed_at`, for backfills."""
    return split_by_load(capture.withColumn(LOAD_COLUMN, weekly_load_id()))


def silver_by_week(capture: DataFrame) -> DataFrame:
    """Return the silver columns that gold needs and the weekly `load` of each pair's later packet."""
    columns = get_silver_input_columns()
    telemetry_fields, lap_fields = get_required_packet_fields(columns)
    with_load_ids = capture.withColumns(
        {"telemetry_load": weekly_load_id(), "lap_load": weekly_load_id()}
    )
    pairs = build_silver_frames(
        car_telemetry(with_load_ids, [*telemetry_fields, "telemetry_load"]),
        lap_states(with_load_ids, [*lap_fields, "lap_load"]),
        [*columns, "telemetry_load", "lap_load"],
        find_skewed_frames(capture),
    )
    return pairs.select(
        *columns, greatest("telemetry_load", "lap_load").alias(LOAD_COLUMN)
    )


def _propagate_max_label(rows: DataFrame) -> DataFrame:
    """Set each row's label to the maximum label of its lap."""
    with_max_label = with_group_aggregates(
        rows, LAP_KEYS, F.max("target_lap_s").alias("highest")
    )
    return with_max_label.withColumn("target_lap_s", col("highest")).drop("highest")
