"""Migrate a lake to new locations and a new storage format, and append further loads to it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    isnull,
    length,
    lit,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from laplake.frames import silver
from laplake.frames.explore import sort_by_lap_order
from laplake.frames.gold import DEFAULT_TRACK_M
from laplake.operators.lookup import join_lookup
from laplake.packets.decoding import frame_packets
from laplake.packets.kinds import (
    KIND_COLUMN,
    is_sampled,
    filter_lines_for_layouts,
    with_kind,
)
from laplake.packets.layouts import HEADER, LAP_STATE, TELEMETRY
from laplake.packets.screening import invalid_packets, validate_packets
from laplake.plans.telemetry import (
    BRONZE,
    FOLDERS,
    GOLD,
    QUARANTINE,
    SILVER,
    build_gold,
)
from laplake.sources import files
from laplake.sources.lake import Lake
from laplake.sources.scratch import materialize, scratch_scope, store_and_measure
from laplake.sources.tables import union_all

LAYERS = ("bronze", "silver", "gold")

_FRAME_BLOCK_BITS = 16


class CopyMismatchError(RuntimeError):
    """Raised when a copied table doesn't match its source."""


def migrate(old_lake: Lake, locations: Mapping[str, str], fmt: str) -> Lake:
    """Copy the telemetry tables to one location per layer and return the new lake.

    Each copy is read back and verified against its source's schema and rows. Verified tables are
    skipped on reruns, so the migration is safe to retry after an interruption, and even after later
    loads. The old lake is never modified and must not receive any further loads.
    """
    if set(LAYERS) - set(locations):
        raise ValueError(f"give a location for each of {', '.join(LAYERS)}")
    new_lake = Lake(old_lake.spark, locations["gold"], fmt, locations=locations)
    names = [name for name in FOLDERS if old_lake.has(name)]
    sources = [f"{old_lake.location(name, FOLDERS[name])}/" for name in names]
    for target in (f"{new_lake.location(name, FOLDERS[name])}/" for name in names):
        if any(
            target.startswith(source) or source.startswith(target) for source in sources
        ):
            raise ValueError(f"{target} overlaps a table of the old lake")
    for name, source in zip(names, sources, strict=True):
        # Keep the marker file outside the table folder, since later loads overwrite all of gold's.
        marker_path = f"{new_lake.location(name, FOLDERS[name])}.copied_from"
        marker_text = f"{source} as {fmt}"
        if files.read_text(old_lake.spark, marker_path) != marker_text:
            _copy_and_verify(old_lake, new_lake, name)
            files.write_text(old_lake.spark, marker_path, marker_text)
        elif name != GOLD or files.exists(
            old_lake.spark, f"{new_lake.location(GOLD)}/_SUCCESS"
        ):
            new_lake.attach(name, FOLDERS[name])
    return new_lake


def append_load(
    lake: Lake, capture: DataFrame, load_id: str, track_m: float = DEFAULT_TRACK_M
) -> None:
    """Add a load of capture rows to every layer. If interrupted, retry it before any other load.

    Bronze, quarantine and silver are append-only. Silver receives the pairs that this load
    completes, including matches with packets from any earlier load. Gold is fully rebuilt, which
    relabels laps and preserves its sort order. The load is staged first, partitioned by kind, so
    each step reads only the partitions it needs.
    """
    bronze = lake.table(BRONZE)
    capture = bronze.limit(0).unionByName(capture, allowMissingColumns=True)
    staged = lake.stage(
        with_kind(capture, silver.SAMPLE_FRACTION),
        BRONZE,
        FOLDERS[BRONZE],
        load_id,
        KIND_COLUMN,
    )
    with scratch_scope():
        # Write silver first, while bronze still contains only the earlier loads.
        is_silver_staged = lake.has_load(SILVER, FOLDERS[SILVER], load_id)
        pairs = (
            lake.table(SILVER) if is_silver_staged else _completed_pairs(bronze, staged)
        )
        with lake.split_reads():
            lake.append(pairs, SILVER, FOLDERS[SILVER], load_id)
    if lake.has(QUARANTINE):
        # The quarantine still needs columns that bronze lacks, such as `torn_line`.
        rows_to_validate = (
            filter_lines_for_layouts(staged)
            if capture.columns == bronze.columns
            else capture
        )
        lake.append(
            invalid_packets(rows_to_validate), QUARANTINE, FOLDERS[QUARANTINE], load_id
        )
    lake.append(staged, BRONZE, FOLDERS[BRONZE], load_id, KIND_COLUMN)
    build_gold(lake, track_m)


def compare_lakes(old_lake: Lake, new_lake: Lake) -> DataFrame:
    """Compare the row counts and control totals of two lakes per layer and session.

    The totals sum payload lengths in bronze, elapsed lap times in silver and labels in gold, the
    latter two in milliseconds. Invalid bronze rows are grouped under the session `unreadable`.
    """
    join_keys = ["layer", "session_uid"]
    joined = _layer_totals(old_lake, "old").join(
        _layer_totals(new_lake, "new"), join_keys, "full"
    )
    return joined.select(
        *join_keys, "old_rows", "new_rows", "old_total", "new_total"
    ).fillna(0)


def _copy_and_verify(old_lake: Lake, new_lake: Lake, name: str) -> None:
    """Copy a table, checksumming the source during the write, and verify the written files."""
    source = old_lake.table(name)
    target, expected_checksum = store_and_measure(
        sort_by_lap_order(source) if name == GOLD else source,
        _checksum(source),
        lambda df: new_lake.replace(df, name, FOLDERS[name]),
    )
    if (
        target.dtypes != source.dtypes
        or target.agg(_checksum(target)).first()[0] != expected_checksum
    ):
        new_lake.drop([name])
        raise CopyMismatchError(
            f"the copy of {name} in {new_lake.fmt} differs from its source"
        )


def _checksum(table: DataFrame) -> Column:
    """Return an order-independent aggregate of the row count and the sum of row hashes."""
    row_hash = xxhash64(*table.columns, *map(isnull, table.columns))
    return struct(count("*"), F.sum(row_hash.cast("decimal(38,0)")))


def _completed_pairs(bronze: DataFrame, capture: DataFrame) -> DataFrame:
    """Return the silver rows with at least one packet in `capture`, which is partitioned by kind.

    Existing bronze packets are joined only if they fall in a frame ID block that `capture` touches.
    The blocks are derived from headers alone, so each record is decoded only once.
    """
    frame_block = shiftright("frame_id", _FRAME_BLOCK_BITS).alias("stretch")
    new_packets = frame_packets(
        filter_lines_for_layouts(capture, TELEMETRY, LAP_STATE), silver.FRAME_KEYS
    )
    affected_blocks = new_packets.select("session_uid", frame_block).distinct()
    existing_packets = frame_packets(bronze, [*silver.FRAME_KEYS, "payload"]).select(
        "*", frame_block
    )
    candidates = join_lookup(
        existing_packets, affected_blocks, affected_blocks.columns, "left_semi"
    )
    candidates = materialize(candidates.selectExpr("payload", "false AS is_new"))
    lines = capture.selectExpr("payload", "true AS is_new", KIND_COLUMN)
    lines = lines.union(candidates.withColumn(KIND_COLUMN, lit("mixed")))
    sample = filter_lines_for_layouts(lines).where(
        is_sampled(lines, silver.SAMPLE_FRACTION)
    )
    return silver.build_clustered_silver(lines, sample, marked_by="is_new")


def _layer_totals(lake: Lake, prefix: str) -> DataFrame:
    def aggregate_by_session(
        df: DataFrame, session_uid: Column, value: Column
    ) -> DataFrame:
        return df.groupBy(session_uid.alias("session_uid")).agg(
            count("*").alias(f"{prefix}_rows"), F.sum(value).alias(f"{prefix}_total")
        )

    # Group bronze by the raw ID bytes so that the decimal conversion runs only once per session.
    uid_field = HEADER["session_uid"]
    session_uid = col("session_uid")
    uid_size = uid_field.end - uid_field.offset
    uid_bytes = when(
        col("reason").isNull(), substring("packet", uid_field.offset + 1, uid_size)
    )
    bronze_totals = aggregate_by_session(
        validate_packets(lake.table(BRONZE).select("payload")),
        uid_bytes,
        length("payload"),
    )
    big_endian = concat(
        *(substring(session_uid, pos, 1) for pos in range(uid_size, 0, -1))
    )
    decimal_uid = coalesce(conv(F.hex(big_endian), 16, 10), lit("unreadable"))
    label_ms = F.round(col("target_lap_s") * 1000).cast("long")
    totals_by_layer = {
        "bronze": bronze_totals.withColumn("session_uid", decimal_uid),
        "silver": aggregate_by_session(lake.table(SILVER), session_uid, col("lap_ms")),
        "gold": aggregate_by_session(lake.table(GOLD), session_uid, label_ms),
    }
    return union_all(
        totals.withColumn("layer", lit(layer))
        for layer, totals in totals_by_layer.items()
    )
