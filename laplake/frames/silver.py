"""Silver rows: each telemetry packet joined to the lap state of the same frame.

The join is on the frame number, which repeats when a packet is captured twice or a player
rewinds. Duplicate keys fan out here; `laplake.frames.clean` has the deduplicated alternative.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from laplake.functions.clocks import session_clock
from laplake.operators.salting import (
    LEFT_SALTS,
    RIGHT_SALTS,
    ROWS_PER_TASK,
    TASK,
    Partitioner,
    merge_join,
    salted_join,
    get_shuffle_partitions,
    tasks_for,
)
from laplake.packets.decoding import (
    car_telemetry,
    frame_packets,
    lap_states,
    pack_records,
    unpack_records,
)
from laplake.packets.kinds import filter_lines_for_layouts
from laplake.packets.layouts import HEADER, LAP_STATE, TELEMETRY
from laplake.sources.scratch import scratch_scope, store_and_measure
from laplake.sources.tables import literal_table

# The frame number comes first because sorting is much faster when the leading key varies.
FRAME_KEYS = ("frame_id", "session_uid")
LAP_KEYS = ("session_uid", "lap_num")

SILVER_COLUMNS = (
    *HEADER.names,
    *TELEMETRY.names,
    "session_clock",
    "last_lap_ms",
    "lap_ms",
    "sector1_ms",
    "sector1_sc",
    "sector2_ms",
    "sector2_sc",
    "lap_distance_m",
    "total_distance",
    "lap_num",
    "sector",
)

# A frame gets one more salt bucket for about every 5,000 packets of one type.
SAMPLE_FRACTION = 0.001
_SAMPLED_ROWS_PER_SALT = 5
_MAX_SKEWED_FRAMES = 10_000
_MAX_SKEWED_RANGES = 10_000
_FRAME_RANGE_BITS = 16
_FRAME_RANGE_KEYS = ("session_uid", "_stretch")
_STORAGE_SORT_KEYS = ("session_uid", "frame_id")


def is_on_lap() -> Column:
    """Return whether the car has crossed the start line. True for 0.0, -0.0 and NaN as well.

    The bound is -0.0 because Parquet, unlike Spark, sorts it below 0.0 when it skips row groups.
    """
    return col("lap_distance_m") >= -0.0


def join_frames(
    telemetry: DataFrame,
    laps: DataFrame,
    keys: Sequence[str] = FRAME_KEYS,
    skewed_frames: DataFrame | None = None,
    deal: Partitioner | None = None,
) -> DataFrame:
    """Inner-join the two packet types. Columns present on both sides are taken from telemetry.

    Both sides grow with the capture, so neither is broadcast. The join keys distribute even the
    largest session across all partitions; `skewed_frames`, from `find_skewed_frames`, also salts
    individual frames. `deal` is an optional custom partitioner for the join.
    """
    laps = laps.select(
        [c for c in laps.columns if c in keys or c not in telemetry.columns]
    )
    if skewed_frames is None:
        return merge_join(telemetry, laps, keys, deal=deal)
    return salted_join(telemetry, laps, keys, skewed_frames, deal=deal)


def find_skewed_frames(rows: DataFrame) -> DataFrame | None:
    """Return salt counts for the skewed frames in a capture or its `frame_packets`, or None.

    Adaptive query execution misses this skew, because it measures bytes and duplicates compress to
    almost nothing. Sampling only affects how the join is partitioned, never its result, and frames
    beyond the top `_MAX_SKEWED_FRAMES` hold too small a fraction of the rows to matter.
    """
    return find_skewed_frames_in_sample(rows.sample(SAMPLE_FRACTION, seed=0))


def find_skewed_frames_in_sample(sample: DataFrame) -> DataFrame | None:
    """Like `find_skewed_frames`, but use an existing `SAMPLE_FRACTION` sample of the rows."""
    if "is_telemetry" not in sample.columns:
        sample = frame_packets(sample, FRAME_KEYS)
    max_salts = 4 * get_shuffle_partitions(sample.sparkSession)

    def count_salts(side_predicate: str) -> Column:
        return expr(
            f"least(count_if({side_predicate}) div {_SAMPLED_ROWS_PER_SALT} + 1, {max_salts})"
        )

    num_buckets = col(LEFT_SALTS) * col(RIGHT_SALTS)
    salt_counts = sample.groupBy(*FRAME_KEYS).agg(
        count_salts("is_telemetry").alias(LEFT_SALTS),
        count_salts("NOT is_telemetry").alias(RIGHT_SALTS),
    )
    most_skewed = (
        salt_counts.where(num_buckets > 1)
        .orderBy(num_buckets.desc())
        .take(_MAX_SKEWED_FRAMES)
    )
    return (
        literal_table(sample.sparkSession, most_skewed, salt_counts.schema)
        if most_skewed
        else None
    )


def apply_partitioned_by_frame(
    packets: DataFrame, transform: Callable[[DataFrame, DataFrame | None], DataFrame]
) -> DataFrame:
    """Apply a per-frame aggregation or join to materialized `frame_packets`.

    Packets are repartitioned by frame into partitions of bounded size, so `transform` needs no
    shuffle of its own. Skewed frames don't fit in one partition, so they are passed in a second
    call, with their salt counts as the second argument instead of None.
    """
    num_partitions = max(
        get_shuffle_partitions(packets.sparkSession), tasks_for(packets.count())
    )
    skewed_frames = find_skewed_frames(packets)
    if skewed_frames is None:
        return transform(packets.repartition(num_partitions, *FRAME_KEYS), None)
    unskewed = packets.join(broadcast(skewed_frames), list(FRAME_KEYS), "left_anti")
    skewed = packets.join(broadcast(skewed_frames), list(FRAME_KEYS), "left_semi")
    return transform(
        unskewed.repartition(num_partitions, *FRAME_KEYS), None
    ).unionByName(transform(skewed, skewed_frames))


def build_silver_frames(
    telemetry: DataFrame,
    laps: DataFrame,
    columns: Sequence[str] = SILVER_COLUMNS,
    skewed_frames: DataFrame | None = None,
    keys: Sequence[str] = FRAME_KEYS,
    deal: Partitioner | None = None,
) -> DataFrame:
    """Join telemetry to the decoded lap states that are past the start line."""
    joined = join_frames(telemetry, laps.where(is_on_lap()), keys, skewed_frames, deal)
    if "session_clock" in columns:
        joined = joined.withColumn("session_clock", session_clock())
    return joined.select(*columns)


def build_weighted_silver_frames(
    telemetry: DataFrame, laps: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Like `build_silver_frames`, but `copies` counts the silver rows that each row represents.

    Duplicate packets are pre-aggregated before the shuffle to avoid join fan-out, which suits
    summaries.
    """
    telemetry_fields, lap_fields = get_required_packet_fields(columns)
    joined = build_silver_frames(
        telemetry.groupBy(*telemetry_fields).agg(count("*").alias("_telemetry_copies")),
        laps.groupBy(*lap_fields).agg(count("*").alias("_lap_copies")),
        [*columns, "_telemetry_copies", "_lap_copies"],
    )
    return joined.selectExpr(*columns, "_telemetry_copies * _lap_copies AS copies")


def build_silver_from_capture(
    capture: DataFrame, columns: Sequence[str] = SILVER_COLUMNS
) -> DataFrame:
    """Build silver rows directly from a capture."""
    return build_silver_frames(
        *decode_join_inputs(capture, columns), columns, find_skewed_frames(capture)
    )


def build_clustered_silver(
    capture: DataFrame, sample: DataFrame | None = None, marked_by: str | None = None
) -> DataFrame:
    """Build a capture's silver rows, clustered for writing, with a single shuffle.

    Packets are clustered before the join, so its output is already partitioned for writing.
    `sample` is an existing `SAMPLE_FRACTION` sample of the capture, if available. `marked_by` names
    a boolean column of the capture; only joined rows where it is true for at least one packet are
    kept. If the capture is partitioned by packet kind, each side of the join prunes the other
    kinds' files.
    """
    if sample is None:
        sample = capture.sample(SAMPLE_FRACTION, seed=0)
    with scratch_scope():
        sampled_packets, sample_size = store_and_measure(
            frame_packets(sample, FRAME_KEYS), count("*")
        )
        skewed_frames = find_skewed_frames_in_sample(sampled_packets)
        partitioner = partial(
            clustered_by_session,
            deal=plan_frame_range_partitions(sampled_packets, sample_size),
        )

    telemetry_fields, lap_fields = get_required_packet_fields(SILVER_COLUMNS)
    flag_aliases = {marked_by: "_lap_is_marked"} if marked_by else {}
    telemetry = pack_records(
        filter_lines_for_layouts(capture, TELEMETRY),
        TELEMETRY,
        [*FRAME_KEYS, *flag_aliases],
    )
    laps = lap_states(
        filter_lines_for_layouts(capture, LAP_STATE), [*lap_fields, *flag_aliases]
    )
    laps = laps.withColumnsRenamed(flag_aliases)
    columns = ["packet", *lap_fields, *flag_aliases, *flag_aliases.values()]
    joined = build_silver_frames(
        telemetry, laps, columns, skewed_frames, _STORAGE_SORT_KEYS, partitioner
    )
    if marked_by:
        joined = joined.where(col(marked_by) | col(flag_aliases[marked_by]))
    joined = joined.sortWithinPartitions(*_STORAGE_SORT_KEYS)
    decoded = unpack_records(joined, TELEMETRY, [*telemetry_fields, *lap_fields])
    return decoded.withColumn("session_clock", session_clock()).select(*SILVER_COLUMNS)


def clustered_by_session(rows: DataFrame, deal: Partitioner | None = None) -> DataFrame:
    """Cluster rows for writing, so that reading one session skips the others' files and pages.

    Large sessions are split into frame ranges. Tables that share a partitioner from
    `plan_frame_range_partitions` are co-partitioned and can be joined without another shuffle.
    If `deal` is not given, Spark rebalances the partitions.
    """
    rows = _with_frame_range(rows)
    partitioned = deal(rows) if deal else rows.hint("rebalance", *_FRAME_RANGE_KEYS)
    return partitioned.drop("_stretch").sortWithinPartitions(*_STORAGE_SORT_KEYS)


def plan_frame_range_partitions(sample: DataFrame, sample_size: int) -> Partitioner:
    """Return a partitioner that assigns frame ranges to partitions of bounded size.

    Sizes are estimated from `sample`, a `SAMPLE_FRACTION` sample of the `frame_packets` with
    `sample_size` rows. A range with too many packets or joined rows for one partition is split by
    frame, and a salted frame by salt. The sample only affects partitioning, never the join result.
    """
    spark = sample.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, tasks_for(sample_size / SAMPLE_FRACTION)
    )
    telemetry_count = count_if("is_telemetry") / SAMPLE_FRACTION
    lap_count = count_if(~col("is_telemetry")) / SAMPLE_FRACTION
    frame_sizes = sample.groupBy(*FRAME_KEYS).agg(
        (telemetry_count + lap_count + telemetry_count * lap_count).alias("rows")
    )
    num_splits = ceil(F.sum("rows") / ROWS_PER_TASK).alias("_pieces")
    range_splits = (
        _with_frame_range(frame_sizes).groupBy(*_FRAME_RANGE_KEYS).agg(num_splits)
    )
    most_skewed = (
        range_splits.where("_pieces > 1")
        .orderBy(desc("_pieces"))
        .take(_MAX_SKEWED_RANGES)
    )
    skewed_ranges = literal_table(spark, most_skewed, range_splits.schema)

    def repartition_by_frame_range(rows: DataFrame) -> DataFrame:
        salt_columns = [
            name for name in (LEFT_SALTS, RIGHT_SALTS) if name in rows.columns
        ]
        split_id = pmod(xxhash64("frame_id"), coalesce("_pieces", lit(1)))
        partition_id = pmod(
            F.hash(
                *_FRAME_RANGE_KEYS,
                split_id,
                *(rows[s].cast("long") for s in salt_columns),
            ),
            num_partitions,
        )
        with_splits = rows.join(
            broadcast(skewed_ranges), list(_FRAME_RANGE_KEYS), "left"
        )
        return with_splits.select(
            *rows.columns, partition_id.alias(TASK)
        ).repartitionById(num_partitions, TASK)

    return repartition_by_frame_range


def decode_join_inputs(
    capture: DataFrame, columns: Iterable[str]
) -> tuple[DataFrame, DataFrame]:
    """Decode only the telemetry and lap state fields needed for the given silver columns."""
    telemetry_fields, lap_fields = get_required_packet_fields(columns)
    return car_telemetry(capture, telemetry_fields), lap_states(capture, lap_fields)


def get_required_packet_fields(columns: Iterable[str]) -> tuple[list[str], list[str]]:
    """Return the telemetry fields and lap fields needed to build the given silver columns."""
    fields = ["session_time_s" if name == "session_clock" else name for name in columns]
    fields = dict.fromkeys([*FRAME_KEYS, *fields, "lap_distance_m"])
    return (
        [name for name in fields if name not in LAP_STATE.names],
        [*FRAME_KEYS, *(name for name in fields if name in LAP_STATE.names)],
    )


def split_by_type(packets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `frame_packets` into telemetry rows and lap rows, each without the other's fields."""
    is_telemetry = col("is_telemetry")
    return (
        packets.where(is_telemetry).drop("is_telemetry", *LAP_STATE.names),
        packets.where(~is_telemetry).drop("is_telemetry", *TELEMETRY.names),
    )


def _with_frame_range(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_stretch", shiftright("frame_id", _FRAME_RANGE_BITS))
