"""Test the physical plan properties needed at scale: scans, shuffles, pushdown and skew handling."""

import re

import pytest
from pyspark.sql.functions import col, input_file_name, lit

from laplake.cli import discover_queries
from laplake.frames.clean import with_latest_lap_state
from laplake.frames.coverage import find_duplicate_keys
from laplake.frames.gold import get_silver_input_columns
from laplake.frames.matching import FrameMatcher
from laplake.frames.silver import (
    clustered_by_session,
    build_clustered_silver,
    build_silver_from_capture,
)
from laplake.models.features import rolling_features
from laplake.operators import salting
from laplake.operators.lookup import join_lookup
from laplake.operators.ranking import sort_and_rank
from laplake.plans import stored
from laplake.plans import telemetry as jobs
from laplake.sources.loads import split_by_load
from laplake.sources.scratch import materialize
from laplake.sources.tables import packet_capture
from tests.support.compare import (
    assert_same_rows,
    get_final_plan,
    largest_partition_fraction,
    collect_stage_metrics,
)
from tests.support.packets import (
    create_capture_df,
    encode_payload,
    lap_state,
    telemetry,
)

QUERIES = discover_queries()


@pytest.mark.parametrize(
    "name, scans, python_steps",
    [
        ("packet_type_histogram", 1, 0),
        ("decode_car_telemetry", 1, 1),
        ("clean_frames", 1, 1),
        ("lap_summary", 1, 1),
        ("capture_dropouts", 1, 1),
        ("frame_join_coverage", 1, 1),
        ("compact_features", 2, 2),
    ],
)
def test_no_packet_is_decoded_twice(spark, rough_dir, name, scans, python_steps):
    plan = get_final_plan(QUERIES[name](spark, rough_dir))
    assert plan.count("FileScan") == plan.count("unbase64(payload") == scans
    assert plan.count("MapInArrow") == python_steps
    assert not re.search("BatchEvalPython|Cartesian|NestedLoop|SinglePartition", plan)


def test_unused_columns_are_pruned_from_scan_and_decoding(spark, rough_dir):
    plan = get_final_plan(QUERIES["laps_per_session"](spark, rough_dir))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {"struct<payload:string>"}
    assert "speed" not in plan and "Broadcast" not in plan


def test_clean_frames_use_single_shuffle_with_partial_aggregation(spark, rough_dir):
    plan = get_final_plan(QUERIES["clean_frames"](spark, rough_dir))
    assert (
        plan.count("Exchange") == 1 and "partial_min_by" in plan and "Sort" not in plan
    )


@pytest.mark.parametrize("name", ["fastest_laps", "history_frequent_values"])
def test_top_n_limit_is_applied_before_shuffle(spark, rough_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial", get_final_plan(QUERIES[name](spark, rough_dir))
    )


def test_lap_filter_is_pushed_down_to_file_scan(spark, rough_dir):
    assert "EqualTo(lap_num,9)" in get_final_plan(
        QUERIES["gold_lap_slice"](spark, rough_dir)
    )


@pytest.mark.parametrize("build", [telemetry, lap_state])
def test_heavily_duplicated_frame_does_not_skew_partitions(spark, settings, build):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    packets = [
        build_packet(frame=frame_id)
        for frame_id in range(50)
        for build_packet in (telemetry, lap_state)
    ]
    duplicates_df = spark.range(0, 200_000, 1, 40).select(
        lit(encode_payload(build())).alias("payload")
    )
    silver_df = build_silver_from_capture(
        create_capture_df(spark, packets).select("payload").union(duplicates_df),
        ["speed"],
    )
    assert silver_df.count() == 200_050
    assert largest_partition_fraction(silver_df) < 0.3


@pytest.mark.parametrize("name", ["lap_progress_by_track", "track_progress_profile"])
def test_non_broadcast_lookup_adds_no_extra_scans(spark, settings, rough_dir, name):
    capture_count = packet_capture(spark, rough_dir).count()
    scan_counts = []
    for threshold in ("10MB", "-1"):
        settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
        stages = collect_stage_metrics(
            spark, lambda: QUERIES[name](spark, rough_dir).collect()
        )
        scan_counts.append(sum(rows_read == capture_count for rows_read, _ in stages))
    assert 0 < scan_counts[1] <= scan_counts[0]


def test_chained_lookups_compute_input_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    df = spark.range(0, 100, 1, 2).mapInArrow(count_rows, "id long")
    for name in "abc":
        df = join_lookup(df, spark.range(100).withColumn(name, lit(1)), ["id"])
    assert df.count() == rows_computed.value == 100


def test_skewed_frame_id_and_lap_ms_keys_are_salted(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(20_000).selectExpr("id", "'1'", "if(id % 2 = 0, 0, id)")
    packets_df = skewed_df.toDF("capture_id", "session_uid", "overall_frame_id")
    assert (
        largest_partition_fraction(
            with_latest_lap_state(packets_df, packets_df.withColumn("lap_num", lit(1)))
        )
        < 0.3
    )

    channels = dict.fromkeys(["lap_num", "speed", "throttle", "brake"], lit(1))
    frames_df = skewed_df.toDF("overall_frame_id", "session_uid", "lap_ms").withColumns(
        channels
    )
    assert re.search(
        r"hashpartitioning\(lap_ms.*_left_salts",
        get_final_plan(rolling_features(frames_df)),
    )


def test_ranking_shuffles_rows_once(spark):
    df = materialize(
        spark.range(50_000).selectExpr("id % 3 AS key", "hash(id) AS value")
    )
    stages = collect_stage_metrics(
        spark, lambda: sort_and_rank(df, ["key"], ["value"], "rank").toArrow()
    )
    assert 50_000 <= sum(rows_shuffled for _, rows_shuffled in stages) < 52_000


def test_quarantine_scan_also_samples_for_hot_frames(spark, lake, rough_dir):
    capture_df = packet_capture(spark, rough_dir)
    stages = collect_stage_metrics(
        spark,
        lambda: jobs.build_silver(
            lake, capture_df, jobs.quarantine_and_sample(lake, capture_df)
        ),
    )
    assert [rows_read for rows_read, _ in stages].count(capture_df.count()) == 3


def test_session_and_lap_filters_benefit_from_data_skipping(spark, lake):
    df = spark.range(400_000).selectExpr(
        "string(id % 10) AS session_uid",
        "id div 10 AS frame_id",
        "int(id div 40000) AS lap_num",
    )
    filler_columns = {
        name: col("frame_id")
        for name in get_silver_input_columns()
        if name not in df.columns
    }
    lake.replace(
        clustered_by_session(df.withColumns(filler_columns)),
        jobs.SILVER,
        "silver/frames",
    )
    jobs.build_gold(lake)
    for result_df in (stored.laps_per_session(lake, "7"), stored.lap_slice(lake, 7)):
        assert (
            40_000
            <= sum(
                rows_read
                for rows_read, _ in collect_stage_metrics(spark, result_df.toArrow)
            )
            < 60_000
        )


def test_large_load_is_split_into_files_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(salting, "ROWS_PER_TASK", 20_000)
    df = spark.range(0, 200_000, 1, 1).selectExpr("id", "id % 2 AS load")
    loads = list(split_by_load(df))
    assert [load_id for _, load_id in loads] == [0, 1]
    for load_df, load_id in loads:
        assert sorted(load_df.toArrow()["id"].to_pylist()) == list(
            range(load_id, 200_000, 2)
        )
        assert (
            max(n for _, n in load_df.groupBy(input_file_name()).count().collect())
            < 40_000
        )


def test_frame_matcher_partition_count_scales_with_packet_count(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(salting, "ROWS_PER_TASK", 20)
    packets = [
        build_packet(frame=frame_id)
        for frame_id in range(200)
        for build_packet in (telemetry, lap_state)
    ]
    matcher = FrameMatcher(spark, str(tmp_path), ["frame_id"], once_per_line=True)
    matched_df = matcher.match(create_capture_df(spark, packets), 1)
    assert sorted(row.frame_id for row in matched_df.collect()) == list(range(200))
    assert matched_df.rdd.getNumPartitions() == 20


def test_duplicate_detection_bounds_task_size_with_hot_frame(spark, monkeypatch):
    monkeypatch.setattr(salting, "ROWS_PER_TASK", 5000)
    packets_df = spark.range(100_000).selectExpr(
        "least(id, 4000) AS capture_id",
        "capture_id div 2 AS frame_id",
        "frame_id AS overall_frame_id",
        "'1' AS session_uid",
        "6 AS packet_id",
        "true AS is_telemetry",
    )
    duplicates_df = find_duplicate_keys(materialize(packets_df))
    actual = []
    stages = collect_stage_metrics(
        spark, lambda: actual.extend(duplicates_df.collect())
    )
    expected = [("1", 6, frame_id, 2, 2, 1, "heard_twice") for frame_id in range(2000)]
    assert sorted(actual) == [*expected, ("1", 6, 2000, 96_000, 1, 1, "stored_twice")]
    assert (
        sum(rows_shuffled for _, rows_shuffled in stages) < 5000
        and largest_partition_fraction(duplicates_df) < 0.1
    )


def count_rows_per_file(df):
    return [
        row_count for _, row_count in df.groupBy(input_file_name()).count().collect()
    ]


def test_silver_table_is_clustered_with_single_shuffle(spark, lake):
    frame_keys = [
        (session_uid, frame_id)
        for frame_id in range(250, 270)
        for session_uid in range(50)
    ]
    packets = [
        build_packet(*key)
        for key in reversed(frame_keys)
        for build_packet in (telemetry, lap_state)
    ]
    capture_df = create_capture_df(spark, packets)
    stages = collect_stage_metrics(spark, lambda: jobs.build_silver(lake, capture_df))
    assert 2000 <= sum(rows_shuffled for _, rows_shuffled in stages) < 2100

    silver_df = lake.table(jobs.SILVER)
    assert_same_rows(silver_df, build_silver_from_capture(capture_df))
    row_locations = silver_df.select(
        input_file_name(), "session_uid", "frame_id"
    ).collect()
    assert len({location[:2] for location in row_locations}) == 50
    assert sorted(row_locations, key=lambda location: location[0]) == sorted(
        row_locations
    )


def test_telemetry_is_shuffled_and_sorted_once_before_decoding(spark, rough_dir):
    plan = get_final_plan(build_clustered_silver(packet_capture(spark, rough_dir)))
    assert plan.count("Exchange") == plan.count("Sort [") == 2
    assert not re.search("speed|game_year", plan[plan.index("SortMergeJoin") :])


def test_silver_partition_count_scales_with_packet_count(spark, lake, monkeypatch):
    monkeypatch.setattr(salting, "ROWS_PER_TASK", 1000)
    packets = [
        build_packet(session_uid)
        for session_uid in range(20_000)
        for build_packet in (telemetry, lap_state)
    ]
    silver_df = jobs.build_silver(
        lake,
        create_capture_df(spark, packets),
        create_capture_df(spark, packets[::1000]),
    )
    rows_per_file = count_rows_per_file(silver_df)
    assert sum(rows_per_file) == 20_000 and max(rows_per_file) < 700


@pytest.mark.parametrize("frames, copies", [(60, 2), (1, 60)])
def test_skewed_frame_range_or_hot_frame_is_split_across_files(
    spark, lake, monkeypatch, frames, copies
):
    monkeypatch.setattr(salting, "ROWS_PER_TASK", 2500)
    packets = [
        build_packet(frame=frame_id)
        for frame_id in range(frames)
        for build_packet in (telemetry, lap_state)
    ]
    capture_df = create_capture_df(spark, packets * copies).repartition(12)
    silver_df = jobs.build_silver(
        lake, capture_df, create_capture_df(spark, (packets * copies)[:40])
    )
    assert_same_rows(silver_df, build_silver_from_capture(capture_df))
    assert max(count_rows_per_file(silver_df)) < 0.3 * frames * copies**2


def test_sample_count_adds_no_extra_shuffle(spark):
    capture_df = create_capture_df(spark, [telemetry(), lap_state(), None])
    stages = collect_stage_metrics(
        spark, lambda: build_clustered_silver(capture_df, capture_df)
    )
    # One shuffle detects hot frames, and two detect skewed frame ranges.
    assert sum(rows_shuffled > 0 for _, rows_shuffled in stages) == 3
