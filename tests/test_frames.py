"""Test the silver, gold and clean frame transformations on synthetic packets."""

import math

import pytest
from pyspark.sql.functions import col

from laplake.frames import clean, explore, gold, queries
from laplake.frames.matching import FRAMES_PER_SEGMENT, FrameMatcher
from laplake.frames.silver import (
    is_on_lap,
    join_frames,
    build_silver_from_capture,
    split_by_type,
)
from laplake.packets.decoding import car_telemetry, frame_packets, lap_states
from laplake.sources.scratch import materialize
from tests.support.packets import create_capture_df, lap_state, telemetry


def build_frame_packets(frame_id, session=1, overall=None, time=0.0, speed=200, **lap):
    """Build the telemetry and lap state packets for one frame."""
    header_args = (session, frame_id, overall, time)
    return [telemetry(*header_args, speed=speed), lap_state(*header_args, **lap)]


def test_silver_join_fans_out_duplicates_and_drops_unmatched_packets(spark):
    packets = (
        [telemetry()] * 2
        + [lap_state()] * 3
        + [telemetry(frame=1), lap_state(session=2)]
    )
    silver_df = build_silver_from_capture(create_capture_df(spark, packets))
    assert (silver_df.count(), len(silver_df.columns)) == (6, 54)


def test_only_negative_distances_are_dropped(spark):
    distances = [-0.5, -0.0, 0.0, math.nan]
    packets = [
        packet
        for i, distance in enumerate(distances)
        for packet in build_frame_packets(i, distance=distance)
    ]
    silver_df = build_silver_from_capture(
        create_capture_df(spark, packets), ["frame_id"]
    )
    assert sorted(silver_df.collect()) == [(1,), (2,), (3,)]


@pytest.mark.parametrize("distance", [-0.0, math.nan])
def test_parquet_filter_pushdown_keeps_negative_zero_and_nan_distances(spark, distance):
    packets = [lap_state(distance=distance), lap_state(distance=-1)] * 99
    lap_states_df = lap_states(create_capture_df(spark, packets))
    assert materialize(lap_states_df.coalesce(1)).where(is_on_lap()).count() == 99


def test_join_keys_are_configurable(spark):
    capture_df = create_capture_df(
        spark, [*build_frame_packets(5, overall=5), *build_frame_packets(5, overall=9)]
    )
    join_inputs = car_telemetry(capture_df), lap_states(capture_df)
    assert join_frames(*join_inputs).count() == 4
    assert join_frames(*join_inputs, clean.CLEAN_KEYS).count() == 2


def test_label_is_max_elapsed_time_per_lap(spark):
    packets = [
        *build_frame_packets(1, lap_ms=1001),
        *build_frame_packets(2, lap_ms=83_456),
        *build_frame_packets(3, lap=2, lap_ms=40),
    ]
    gold_df = gold.build_gold_from_capture(
        create_capture_df(spark, packets), ["lap_clock", "target_lap_s"]
    )
    assert sorted(gold_df.collect()) == [
        ("00:00:00.040", 0.04),
        ("00:00:01.001", 83.456),
        ("00:01:23.456", 83.456),
    ]


def test_track_length_accepts_column_expression(spark):
    silver_df = build_silver_from_capture(
        create_capture_df(spark, build_frame_packets(1, distance=500, speed=250))
    )
    assert (
        gold.compact_features(silver_df, col("speed") * 4).first().lap_progress_pct
        == 50
    )


def test_session_filter_distinguishes_adjacent_uint64_ids(spark):
    packets = [
        *build_frame_packets(1, 2**64 - 1, time=0.5),
        *build_frame_packets(1, 2**64 - 2),
    ]
    features_df = gold.build_session_features(
        build_silver_from_capture(create_capture_df(spark, packets)), 2**64 - 1
    )
    assert features_df.select("session_uid", "session_clock").collect() == [
        ("18446744073709551615", "00:00:00.500")
    ]


def test_wheel_means(spark):
    means = gold.with_wheel_means(
        car_telemetry(create_capture_df(spark, [telemetry()]))
    ).first()
    assert (means.avg_brake_temp, means.avg_tyre_pressure) == (402.75, 21.75)


def test_downsampling_keeps_earliest_frame_per_interval(spark):
    packets = [
        packet
        for ms in (999, 0, 1000, 1500)
        for packet in build_frame_packets(ms, lap_ms=ms)
    ]
    silver_df = build_silver_from_capture(create_capture_df(spark, packets))
    assert sorted(
        row.lap_ms for row in explore.downsample_laps(silver_df).collect()
    ) == [0, 1000]
    assert explore.downsample_laps(silver_df, every_ms=500).count() == 4


def test_sorts_sessions_lexicographically_and_laps_and_seconds_numerically(spark):
    expected_order = [
        (10, 2, 0),
        (10, 10, 356_400_000),
        (10, 10, 360_000_000),
        (9, 1, 0),
    ]
    packets = []
    for session, lap, ms in reversed(expected_order):
        packets += build_frame_packets(ms + lap, session, lap=lap, lap_ms=ms)
    silver_df = build_silver_from_capture(create_capture_df(spark, packets))
    assert [
        row[:3] for row in explore.count_samples_per_second(silver_df).collect()
    ] == [
        ("10", 2, "00:00:00"),
        ("10", 10, "99:00:00"),
        ("10", 10, "100:00:00"),
        ("9", 1, "00:00:00"),
    ]
    rows = explore.sort_by_lap_order(
        gold.build_gold_features(silver_df, explore.LAP_ORDER)
    ).collect()
    assert rows == [
        (str(session), lap, ms / 1000) for session, lap, ms in expected_order
    ]


def test_ranked_queries_return_sorted_rows(spark, rough_dir):
    ranks = [
        row.sort_rank for row in queries.gold_in_lap_order(spark, rough_dir).collect()
    ]
    assert ranks == sorted(ranks) and ranks[0] == 1
    timeline_keys = [
        row[:2] for row in queries.session_timeline(spark, rough_dir).collect()
    ]
    assert timeline_keys == sorted(timeline_keys)


def test_later_duplicate_does_not_replace_invalid_first_packet(spark):
    packets = [
        telemetry(frame=1, steer=math.nan),
        *build_frame_packets(1),
        *build_frame_packets(2, speed=7),
        *build_frame_packets(2, speed=8),
    ]
    assert clean.build_clean_frames_from_capture(
        create_capture_df(spark, packets), ["speed"]
    ).collect() == [("1", 2, 7)]


def test_rewind_drops_frames_across_multiple_blocks(spark):
    frame_ids = [1, 2, 3, 4, 2, 3]
    packets = [
        packet
        for i, frame_id in enumerate(frame_ids)
        for packet in build_frame_packets(frame_id, overall=i * 100_000)
    ]
    remaining_df = clean.drop_rewound_frames(
        clean.build_clean_frames_from_capture(
            create_capture_df(spark, packets), ["frame_id"]
        )
    )
    assert sorted(row.overall_frame_id for row in remaining_df.collect()) == [
        0,
        400_000,
        500_000,
    ]


def test_detects_rewinds_despite_frame_gaps_negative_distances_and_packet_loss(spark):
    packets = build_frame_packets(100, time=10, distance=500)
    packets += build_frame_packets(150, overall=200, time=15, distance=700)
    packets += build_frame_packets(10, overall=210, time=1, distance=-30)
    packets += build_frame_packets(100, overall=300, time=10, distance=500)
    packets += [
        telemetry(1, 60, 310, 6, speed=90),
        *build_frame_packets(70, overall=320),
        *build_frame_packets(5, session=2),
    ]
    rewinds_df = clean.detect_rewinds(
        frame_packets(create_capture_df(spark, packets + packets), clean.REWIND_INPUTS)
    )
    columns = ["overall_frame_id", "undone_frames", "undone_ms", "from_lap_distance_m"]
    assert sorted(rewinds_df.select(*columns, "lap_distance_m", "speed").collect()) == [
        (200, 50, -5000, 500, 700, 200),
        (210, 150, 14_000, 700, -30, 200),
        (310, 50, 4000, 500, None, 90),
    ]


def test_lap_state_as_of_join_has_unbounded_lookback(spark):
    packets = [lap_state(frame=5, lap=1), lap_state(frame=5, lap=2)]
    packets += [telemetry(frame=frame_id) for frame_id in (4, 5, 3_000_000_005)]
    packets_df = frame_packets(
        create_capture_df(spark, packets), ["capture_id", *clean.CLEAN_KEYS, "lap_num"]
    )
    joined_df = clean.with_latest_lap_state(*split_by_type(packets_df)).orderBy(
        "overall_frame_id"
    )
    assert [row[-2:] for row in joined_df.collect()] == [
        (None, None),
        (0, 1),
        (3_000_000_000, 1),
    ]


def test_incremental_batch_reads_only_stored_packets_in_matching_segments(
    spark, tmp_path
):
    matcher = FrameMatcher(spark, str(tmp_path), ["frame_id"])
    long_session_packets = [
        telemetry(frame=segment * FRAMES_PER_SEGMENT) for segment in range(50)
    ]
    matcher.take_in(
        create_capture_df(spark, [*long_session_packets, telemetry(session=2)]), 0
    )
    late_batch_df = create_capture_df(spark, [lap_state()])
    assert matcher.take_in(late_batch_df, 1).count() == 2
    assert matcher.match(late_batch_df, 1).collect() == [(0,)]
