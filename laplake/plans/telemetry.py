"""Jobs that load a JSON Lines packet capture into the bronze, silver and gold layers."""

import logging
import re
from collections.abc import Callable, Mapping
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    unix_millis,
    xxhash64,
)

from laplake.frames import gold, silver
from laplake.frames.explore import sort_by_lap_order
from laplake.frames.gold import DEFAULT_TRACK_M
from laplake.packets.decoding import packet_headers
from laplake.packets.kinds import (
    KIND_COLUMN,
    is_sampled,
    filter_lines_for_layouts,
    with_kind,
)
from laplake.packets.layouts import LAP_STATE, TELEMETRY
from laplake.packets.screening import invalid_packets, good_packets, validate_packets
from laplake.sources import files
from laplake.sources.capture import read_capture
from laplake.sources.lake import Lake, publish_view
from laplake.sources.scratch import checkpoint, scratch_scope

logger = logging.getLogger(__name__)

BRONZE = "bronze_capture"
QUARANTINE = "quarantine_capture"
SILVER = "silver_frames"
GOLD = "gold_features"

# Table folders, in build order. Gold has none because it is a managed table.
FOLDERS = {
    BRONZE: "bronze/capture",
    QUARANTINE: "quarantine/capture",
    SILVER: "silver/frames",
    GOLD: None,
}


class BadPacketsError(ValueError):
    """Raised when a strict load encounters invalid packets."""


def load_bronze(lake: Lake, capture_path: str, by_kind: bool = False) -> DataFrame:
    """Write every line of the capture files to bronze unchanged.

    `by_kind` validates the lines on ingest and partitions them by kind, which is worthwhile if
    silver is built next.
    """
    lines = read_capture(lake.spark, capture_path)
    if not by_kind:
        return lake.replace(lines, BRONZE, FOLDERS[BRONZE])
    return lake.replace_split(
        with_kind(lines, silver.SAMPLE_FRACTION), BRONZE, FOLDERS[BRONZE], KIND_COLUMN
    )


def daily_landings(bronze: DataFrame) -> DataFrame:
    """Return daily ingestion statistics for reconciling a load against its source."""
    return bronze.groupBy(col("landed_at").cast("date").alias("landed_day")).agg(
        count("*").alias("packets"),
        count_if(col("payload").isNull()).alias("null_payloads"),
        coalesce(F.sum(length("payload")), lit(0)).alias("payload_chars"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
    )


def quarantine_bad_rows(
    lake: Lake, capture: DataFrame, strict: bool = False
) -> DataFrame:
    """Quarantine invalid rows with their rejection reasons and return the valid rows unchanged.

    In strict mode any invalid row fails the load, after the quarantine is written for inspection.
    """
    _store_bad_rows(lake, capture, strict)
    return good_packets(capture).select(*capture.columns)


def quarantine_and_sample(
    lake: Lake, capture: DataFrame, strict: bool = False
) -> DataFrame:
    """Like `quarantine_bad_rows`, but return a sample for `build_silver`, taken in the same pass.

    If the capture is partitioned by kind, only the lines set aside for validation and sampling
    are read.
    """
    in_sample = is_sampled(capture, silver.SAMPLE_FRACTION)
    validated = (
        validate_packets(filter_lines_for_layouts(capture))
        .withColumn("_drawn", in_sample)
        .drop(KIND_COLUMN)
    )
    sampled_or_invalid = checkpoint(
        validated.where("_drawn OR reason IS NOT NULL").drop("packet", "reason")
    )
    _store_bad_rows(lake, sampled_or_invalid.drop("_drawn"), strict)
    return sampled_or_invalid.where("_drawn").drop("_drawn")


def build_silver(
    lake: Lake, capture: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Decode and join the valid packets, then write the pairs to silver, clustered by session."""
    pairs = silver.build_clustered_silver(capture, sample)
    with lake.split_reads() if KIND_COLUMN in capture.columns else nullcontext():
        return lake.replace(pairs, SILVER, FOLDERS[SILVER])


def load_silver(lake: Lake, capture_path: str, strict: bool = False) -> DataFrame:
    """Load capture files into silver, going through bronze so that the JSON is parsed only once."""
    load_bronze(lake, capture_path, by_kind=True)
    bronze = lake.split_table(BRONZE, KIND_COLUMN)
    with scratch_scope():
        return build_silver(lake, bronze, quarantine_and_sample(lake, bronze, strict))


def build_gold(lake: Lake, track_m: float = DEFAULT_TRACK_M) -> DataFrame:
    """Build the gold table from the silver table.

    The sort order enables data skipping: session filters skip most files and lap filters most pages.
    """
    with scratch_scope():
        frames = gold.prepare_frames_for_sort(
            lake.table(SILVER).select(*gold.get_silver_input_columns())
        )
        return lake.replace(
            gold.build_gold_features(sort_by_lap_order(frames), track_m=track_m), GOLD
        )


def publish_session(
    lake: Lake, session_uid: str | int, track_m: float = DEFAULT_TRACK_M
) -> DataFrame:
    """Publish one session's features as the view `session_features` over the silver table."""
    features = gold.build_session_features(lake.table(SILVER), session_uid, track_m)
    return publish_view(features, "session_features")


def refresh(
    spark: SparkSession,
    capture_path: str,
    root: str,
    fmt: str = "parquet",
    database: str | None = None,
    track_m: float = DEFAULT_TRACK_M,
    strict: bool = False,
    stop_after: str = GOLD,
    locations: Mapping[str, str] | None = None,
) -> Lake:
    """Refresh bronze, quarantine, silver and gold, building each from its stored upstream layer.

    Each completed table records a fingerprint of its capture files and settings. Later runs skip
    the table if that is unchanged, so an interrupted run resumes at the first incomplete table. If
    files have only been added, bronze loads them incrementally. Bronze is partitioned by kind, so
    the quarantine and silver steps together scan it roughly once.
    """
    if stop_after not in FOLDERS:
        raise ValueError(f"stop_after must be one of {', '.join(FOLDERS)}")
    lake = Lake(spark, root, fmt, database, locations)
    source_fingerprint, sample = _fingerprint(spark, capture_path), None

    def validate_bronze(_previous_fingerprint: str) -> None:
        nonlocal sample
        sample = quarantine_and_sample(
            lake, lake.split_table(BRONZE, KIND_COLUMN), strict
        )

    steps = [
        (
            BRONZE,
            source_fingerprint,
            lambda previous: _update_bronze(
                lake, capture_path, previous, source_fingerprint
            ),
        ),
        (QUARANTINE, f"{source_fingerprint} {strict=}", validate_bronze),
        (
            SILVER,
            source_fingerprint,
            lambda _: build_silver(lake, lake.split_table(BRONZE, KIND_COLUMN), sample),
        ),
        (
            GOLD,
            f"{source_fingerprint} track_m={float(track_m)}",
            lambda _: build_gold(lake, track_m),
        ),
    ]
    with scratch_scope():
        for name, fingerprint, build in steps:
            _build_if_stale(lake, name, fingerprint, build)
            if name == stop_after:
                break
    return lake


def reconcile(lake: Lake) -> DataFrame:
    """Return each layer's row counts per session. The gold and silver counts must match."""
    packet_id = col("packet_id")
    bronze_stats = (
        packet_headers(lake.table(BRONZE), ["session_uid", "packet_id"])
        .groupBy("session_uid")
        .agg(
            count("*").alias("bronze_packets"),
            count_if(packet_id == TELEMETRY.packet_id).alias("telemetry_packets"),
            count_if(packet_id == LAP_STATE.packet_id).alias("lap_packets"),
        )
    )
    silver_stats = (
        lake.table(SILVER).groupBy("session_uid").agg(count("*").alias("silver_rows"))
    )
    gold_stats = (
        lake.table(GOLD)
        .groupBy("session_uid")
        .agg(
            count("*").alias("gold_rows"),
            count_distinct("lap_num").alias("gold_laps"),
            F.max("target_lap_s").alias("longest_lap_s"),
        )
    )
    joined = bronze_stats.join(silver_stats, "session_uid", "left").join(
        gold_stats, "session_uid", "left"
    )
    return joined.fillna(0, ["silver_rows", "gold_rows", "gold_laps"])


def _build_if_stale(
    lake: Lake, name: str, fingerprint: str, build: Callable[[str], object]
) -> None:
    """Call `build` with the table's previous fingerprint, unless the table is up to date."""
    marker_path = f"{lake.location(name, FOLDERS[name])}/_built_from"
    format_suffix = f" format={lake.fmt}"
    marker_text = files.read_text(lake.spark, marker_path) or ""
    if marker_text == fingerprint + format_suffix:
        logger.info("%s is up to date", name)
        lake.attach(name, FOLDERS[name])
        return
    logger.info("building %s", name)
    if marker_text:
        files.write_text(lake.spark, marker_path, "")
    build(marker_text.removesuffix(format_suffix))
    files.write_text(lake.spark, marker_path, fingerprint + format_suffix)


def _store_bad_rows(lake: Lake, capture: DataFrame, strict: bool) -> None:
    rejected = lake.replace(invalid_packets(capture), QUARANTINE, FOLDERS[QUARANTINE])
    if strict and not rejected.isEmpty():
        reason_counts = dict(
            rejected.groupBy("reason").count().orderBy("reason").collect()
        )
        raise BadPacketsError(
            f"the capture has bad rows, see table {QUARANTINE}: {reason_counts}"
        )


def _update_bronze(
    lake: Lake, path: str, previous_fingerprint: str, current_fingerprint: str
) -> None:
    """Append new files to bronze if the loaded ones are unchanged; otherwise do a full reload."""
    since = _newest(previous_fingerprint)
    until = _newest(current_fingerprint)
    if (
        previous_fingerprint
        and _fingerprint(lake.spark, path, since) == previous_fingerprint
    ):
        lake.attach(BRONZE, FOLDERS[BRONZE])
        new_lines = read_capture(lake.spark, path, changed_in=(since, until))
        lines = with_kind(new_lines, silver.SAMPLE_FRACTION)
        lake.append(lines, BRONZE, FOLDERS[BRONZE], f"until-{until}", KIND_COLUMN)
    else:
        all_lines = read_capture(lake.spark, path, changed_in=(-1, until))
        lake.replace_split(
            with_kind(all_lines, silver.SAMPLE_FRACTION),
            BRONZE,
            FOLDERS[BRONZE],
            KIND_COLUMN,
        )


def _fingerprint(spark: SparkSession, path: str, until: int = 2**62) -> str:
    """Hash the path, size and mtime of files modified up to `until`, without reading their content."""
    modified_ms = unix_millis("modificationTime")
    listing = spark.read.format("binaryFile").load(path).where(modified_ms <= until)
    digest = bit_xor(xxhash64("path", "length", modified_ms))
    return "files={} digest={} newest={}".format(
        *listing.agg(count("*"), digest, F.max(modified_ms)).first()
    )


def _newest(fingerprint: str) -> int:
    match = re.search(r"newest=(\d+)", fingerprint)
    return int(match[1]) if match else -1
