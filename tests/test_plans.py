"""Tests for the telemetry jobs: full refreshes, restarts and weekly loads."""

import datetime
import os

import pytest

from laplake.frames.gold import GOLD_COLUMNS, build_gold_from_capture
from laplake.frames.silver import SILVER_COLUMNS, build_silver_from_capture
from laplake.packets.screening import invalid_packets
from laplake.plans import incremental, migration, queries, stored, telemetry
from laplake.plans.telemetry import BRONZE, FOLDERS, GOLD, QUARANTINE, SILVER
from laplake.sources import files
from laplake.sources.lake import Lake
from tests.support import packets
from tests.support.compare import (
    assert_same_rows,
    get_final_plan,
    collect_stage_metrics,
)
from tests.support.packets import (
    create_capture_df,
    lap_state,
    build_capture_row,
    write_json_lines,
)

# The invalid payload is synthetic test data.
PACKETS = [
    packets.telemetry(frame=1),
    lap_state(frame=1, lap_ms=500, distance=100),
    packets.telemetry(frame=2),
    lap_state(frame=2, lap_ms=900, distance=200),
    packets.header(0, session=2),
    "junk!",
]
CAPTURE_ROWS = [
    build_capture_row(capture_id, packet) for capture_id, packet in enumerate(PACKETS)
]
# The truncated and whitespace-padded payloads are synthetic. Every dirty row is duplicated.
MALFORMED_PAYLOADS = [
    None,
    "",
    PACKETS[0][:20],
    PACKETS[0][:60],
    PACKETS[1][:60],
    f" {packets.encode_payload(PACKETS[0])}",
]
DIRTY_CAPTURE_ROWS = [
    *CAPTURE_ROWS,
    *(
        build_capture_row(None, packet, None, rig_id=None)
        for packet in [*MALFORMED_PAYLOADS, PACKETS[1]]
    ),
] * 2
LARGE_CAPTURE_ROWS = [
    build_capture_row(frame, build_packet(frame=frame))
    for frame in range(1500)
    for build_packet in (packets.telemetry, lap_state)
]


@pytest.fixture
def refresh(spark, lake, tmp_path):
    write_json_lines(tmp_path / "a.json", CAPTURE_ROWS[:3])
    write_json_lines(tmp_path / "b.json", CAPTURE_ROWS[3:])

    def run_refresh(database=lake.database, **options):
        input_glob = f"{tmp_path}/*.json"
        return telemetry.refresh(
            spark, input_glob, lake.root, database=database, **options
        )

    return run_refresh


def list_table_files(lake, table_names=FOLDERS):
    return {name: sorted(lake.table(name).inputFiles()) for name in table_names}


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_refresh_builds_all_layers(spark, refresh, fmt):
    lake = refresh(fmt=fmt)
    assert_same_rows(
        lake.table(BRONZE).drop("torn_line"), create_capture_df(spark, CAPTURE_ROWS)
    )
    assert_same_rows(
        lake.table(GOLD),
        build_gold_from_capture(create_capture_df(spark, CAPTURE_ROWS)),
    )
    assert lake.table(QUARANTINE).select("payload", "reason").collect() == [
        ("junk!", "not_base64")
    ]
    assert sorted(telemetry.reconcile(lake).collect()) == [
        ("1", 4, 2, 2, 2, 2, 1, 0.9),
        ("2", 1, 0, 0, 0, 0, 0, None),
    ]


def test_partial_refresh_resumes_with_new_catalog(refresh):
    partial_lake = refresh(stop_after=SILVER)
    assert not partial_lake.has(GOLD)
    completed_files = list_table_files(partial_lake, [BRONZE, QUARANTINE, SILVER])
    resumed_lake = refresh(f"{partial_lake.database}_again")
    assert list_table_files(resumed_lake, completed_files) == completed_files
    assert resumed_lake.table(GOLD).count() == 2
    assert list_table_files(resumed_lake) == list_table_files(refresh())


def test_refresh_detects_new_files_and_config_changes(refresh, tmp_path):
    silver_files = list_table_files(refresh(), [SILVER])
    lake = refresh(track_m=400)
    assert list_table_files(lake, [SILVER]) == silver_files
    assert [row.lap_progress_pct for row in lake.table(GOLD).collect()] == [25, 50]
    write_json_lines(tmp_path / "c.json", CAPTURE_ROWS[:1])
    assert refresh().table(GOLD).count() == 3


def test_gold_remains_managed_table_across_rebuilds_after_restart(spark, refresh):
    new_database = f"{refresh().database}_again"
    for track_m in (5793, 400, 800):
        lake = refresh(new_database, track_m=track_m)
        assert spark.catalog.getTable(f"{new_database}.{GOLD}").tableType == "MANAGED"
        assert lake.table(GOLD).first().lap_progress_pct == pytest.approx(
            100 * 100 / track_m
        )


def test_gold_tables_are_isolated_per_lake_root(spark, tmp_path):
    lakes = []
    for name, rows in (("a", CAPTURE_ROWS[:2]), ("b", CAPTURE_ROWS)):
        write_json_lines(tmp_path / f"{name}.json", rows)
        lakes.append(
            telemetry.refresh(spark, f"{tmp_path}/{name}.json", f"{tmp_path}/{name}")
        )
    assert [lake.table(GOLD).count() for lake in lakes] == [1, 2]


def test_bronze_appends_new_files_and_reloads_modified_files(refresh, tmp_path):
    initial_files = list_table_files(refresh(stop_after=BRONZE), [BRONZE])[BRONZE]
    write_json_lines(tmp_path / "c.json", CAPTURE_ROWS[:2])
    lake = refresh(stop_after=BRONZE)
    assert (
        set(initial_files) < set(lake.table(BRONZE).inputFiles())
        and lake.table(BRONZE).count() == 8
    )

    write_json_lines(tmp_path / "a.json", CAPTURE_ROWS[:1])
    assert refresh(stop_after=BRONZE).table(BRONZE).count() == 6
    write_json_lines(tmp_path / "backdated.json", CAPTURE_ROWS[:1])
    os.utime(tmp_path / "backdated.json", (1000, 1000))
    assert refresh(stop_after=BRONZE).table(BRONZE).count() == 7


def test_corrupt_record_is_quarantined_verbatim(refresh, tmp_path):
    # The truncated JSON line is synthetic test data.
    (tmp_path / "c.json").write_text('{"capture_id": 9, "str')
    lake = refresh()
    corrupt_df = lake.table(QUARANTINE).where("reason = 'not_json'").select("torn_line")
    assert (
        corrupt_df.collect() == [('{"capture_id": 9, "str',)]
        and lake.table(GOLD).count() == 2
    )
    with pytest.raises(telemetry.BadPacketsError, match="not_json"):
        refresh(strict=True)


def test_predefined_queries_persist_and_reuse_full_tables(
    spark, lake, rough_dir, monkeypatch
):
    monkeypatch.setattr(Lake, "scratch", lambda _: lake)
    queries.capture_quarantine(spark, rough_dir)
    queries.silver_to_gold(spark, rough_dir)
    assert (
        lake.table(SILVER).columns == list(SILVER_COLUMNS) and len(SILVER_COLUMNS) == 54
    )
    assert "landed_at" in lake.table(QUARANTINE).columns

    initial_files = list_table_files(lake, [SILVER, GOLD])
    reopened_lake = stored.open_lake(
        spark, lake.root, database=f"{lake.database}_again"
    )
    for query in (queries.gold_lap_slice, queries.session_features):
        query(spark, "/no/such/capture", lake=reopened_lake).collect()
    laps_df = stored.lap_overview(reopened_lake)
    session_uid = laps_df.first().session_uid
    assert_same_rows(
        stored.lap_overview(reopened_lake, session_uid),
        laps_df.where(laps_df.session_uid == session_uid),
    )
    assert stored.timeline(reopened_lake, "unknown").collect() == []
    assert list_table_files(reopened_lake, initial_files) == initial_files


def test_retried_migration_and_append_match_full_build(
    spark, lake, tmp_path, monkeypatch
):
    write_json_lines(tmp_path / "a.json", CAPTURE_ROWS[:3])
    source_lake = telemetry.refresh(spark, f"{tmp_path}/a.json", lake.root)
    source_files = list_table_files(source_lake)
    locations = {layer: str(tmp_path / layer) for layer in migration.LAYERS}
    original_move_data_files = files.move_data_files

    def migrate_and_append():
        target_lake = migration.migrate(source_lake, locations, "orc")
        migration.append_load(
            target_lake, create_capture_df(spark, CAPTURE_ROWS[3:]), "rest"
        )
        return target_lake

    def fail_after_bronze_move(session, source, target):
        original_move_data_files(session, source, target)
        if target.endswith("bronze/capture"):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_data_files", fail_after_bronze_move)
        migrate_and_append()
    target_lake = migrate_and_append()

    capture_df = create_capture_df(spark, CAPTURE_ROWS)
    assert_same_rows(target_lake.table(BRONZE).drop("torn_line"), capture_df)
    assert_same_rows(target_lake.table(SILVER), build_silver_from_capture(capture_df))
    assert_same_rows(target_lake.table(GOLD), build_gold_from_capture(capture_df))
    assert (
        target_lake.table(QUARANTINE).count() == 1
        and list_table_files(source_lake) == source_files
    )
    for name, layer in zip(FOLDERS, ["bronze", "bronze", "silver", "gold"]):
        assert all(
            locations[layer] in path and path.endswith(".orc")
            for path in list_table_files(target_lake)[name]
        )


def test_migration_fails_on_incomplete_copy_or_overlapping_location(
    refresh, tmp_path, monkeypatch
):
    source_lake = refresh(stop_after=BRONZE)
    original_replace = Lake.replace
    locations = {layer: str(tmp_path / layer) for layer in migration.LAYERS}
    with pytest.raises(ValueError, match="overlaps"):
        migration.migrate(
            source_lake, {**locations, "bronze": f"{source_lake.root}/bronze"}, "orc"
        )
    monkeypatch.setattr(
        Lake,
        "replace",
        lambda self, df, *args: original_replace(self, df.limit(5), *args),
    )
    with pytest.raises(migration.CopyMismatchError):
        migration.migrate(source_lake, locations, "orc")


def test_strict_mode_fails_on_any_invalid_row(spark, lake, refresh):
    with pytest.raises(telemetry.BadPacketsError, match="not_base64"):
        refresh(strict=True)
    assert lake.table(QUARANTINE).count() == 1 and not lake.has(SILVER)
    valid_df = create_capture_df(spark, CAPTURE_ROWS[:-1])
    assert_same_rows(
        telemetry.quarantine_bad_rows(lake, valid_df, strict=True), valid_df
    )
    assert_same_rows(
        telemetry.quarantine_bad_rows(lake, create_capture_df(spark, CAPTURE_ROWS)),
        valid_df,
    )


def test_late_packets_join_with_packets_from_any_earlier_load(spark, tmp_path):
    loads = [
        CAPTURE_ROWS[:1] * 2,
        CAPTURE_ROWS[4:],
        [*CAPTURE_ROWS[:3], build_capture_row(9, PACKETS[2])],
        CAPTURE_ROWS[3:4],
    ]
    pairs_after_load = []
    for load_id, rows in enumerate(loads):
        silver = incremental.IncrementalSilver(spark, str(tmp_path))
        silver.apply(create_capture_df(spark, rows), load_id)
        pairs_after_load.append(
            sorted(silver.read().select(*incremental.PAIR_ID_COLUMNS, "load").collect())
        )
    assert pairs_after_load == [[], [], [(0, 1, 2)], [(0, 1, 2), (2, 3, 3), (9, 3, 3)]]
    silver.apply(create_capture_df(spark, loads[2]), 2)
    assert silver.read().count() == 3
    with pytest.raises(ValueError, match="later loads"):
        silver.apply(create_capture_df(spark, loads[2]), -1)


def test_later_frames_update_target_for_entire_lap(spark, tmp_path):
    def apply_load(load_id, *lap_times):
        payloads = [
            lap_state(frame=i, lap=lap, lap_ms=ms)
            for i, (lap, ms) in enumerate(lap_times)
        ]
        payloads += [packets.telemetry(frame=i) for i in range(len(lap_times))]
        gold = incremental.IncrementalGold(spark, str(tmp_path))
        gold.apply(
            build_silver_from_capture(create_capture_df(spark, payloads)), load_id
        )
        assert gold.read().columns == [*GOLD_COLUMNS, "load"]
        return sorted(gold.read().select("lap_num", "target_lap_s").collect())

    assert apply_load(1, (1, 1000), (2, 1000)) == [(1, 1), (2, 1)]
    assert apply_load(2, (1, 5000)) == [(1, 5), (1, 5), (2, 1)]
    expected = [(1, 5), (1, 5), (2, 3), (2, 3)]
    assert apply_load(3, (2, 3000)) == expected
    assert apply_load(2, (1, 5000)) == expected
    assert spark.read.parquet(f"{tmp_path}/rows").where("version = 3").count() == 2


def test_weekly_loads_span_monday_to_sunday(spark):
    monday = datetime.datetime(2025, 3, 10)
    timestamps = [
        monday - datetime.timedelta(microseconds=1),
        monday,
        monday + datetime.timedelta(6.9),
    ]
    capture_df = create_capture_df(
        spark,
        [build_capture_row(i, None, landed_at=ts) for i, ts in enumerate(timestamps)],
    )
    ids_by_week = [
        df.select("capture_id").collect()
        for df, _ in incremental.weekly_loads(capture_df)
    ]
    assert list(map(sorted, ids_by_week)) == [[(0,)], [(1,), (2,)]]


def test_refresh_compresses_all_layers_with_zstd(lake, refresh):
    refresh()
    for name in FOLDERS:
        paths = lake.table(name).inputFiles()
        assert paths and all(path.endswith(".zstd.parquet") for path in paths)


def test_compare_lakes_scans_each_table_once_without_python_udfs(spark, lake):
    session_uid = 2**64 - 2
    payloads = [
        packets.telemetry(session_uid),
        lap_state(session_uid, lap_ms=500, distance=100),
        None,
    ]
    telemetry.build_silver(
        lake, lake.replace(create_capture_df(spark, payloads), BRONZE, FOLDERS[BRONZE])
    )
    telemetry.build_gold(lake)
    comparison_df = migration.compare_lakes(lake, lake)
    assert sorted(comparison_df.collect()) == [
        ("bronze", str(session_uid), 2, 2, 228, 228),
        ("bronze", "unreadable", 1, 1, 0, 0),
        ("gold", str(session_uid), 1, 1, 500, 500),
        ("silver", str(session_uid), 1, 1, 500, 500),
    ]
    plan = get_final_plan(comparison_df)
    assert plan.count("FileScan") <= 6 and "MapInArrow" not in plan


def count_rows_read(spark, job):
    return sum(rows_read for rows_read, _ in collect_stage_metrics(spark, job))


def build_layers(lake, capture_df):
    bronze_df = lake.replace(capture_df, BRONZE, FOLDERS[BRONZE])
    telemetry.quarantine_bad_rows(lake, bronze_df)
    telemetry.build_silver(lake, bronze_df)
    telemetry.build_gold(lake)


def assert_layers_match_capture(lake, capture_df):
    assert_same_rows(lake.table(BRONZE).drop("torn_line"), capture_df)
    assert_same_rows(
        lake.table(QUARANTINE).drop("torn_line"), invalid_packets(capture_df)
    )
    assert_same_rows(lake.table(SILVER), build_silver_from_capture(capture_df))


def test_migration_scans_source_and_target_once_each(spark, lake, tmp_path):
    lake.replace(create_capture_df(spark, DIRTY_CAPTURE_ROWS), BRONZE, FOLDERS[BRONZE])
    locations = {layer: str(tmp_path / layer) for layer in migration.LAYERS}
    assert count_rows_read(
        spark, lambda: migration.migrate(lake, locations, "orc")
    ) == 2 * len(DIRTY_CAPTURE_ROWS)


def test_migration_fails_on_value_mismatch(spark, lake, tmp_path, monkeypatch):
    original_replace = Lake.replace
    lake.replace(create_capture_df(spark, DIRTY_CAPTURE_ROWS), BRONZE, FOLDERS[BRONZE])
    monkeypatch.setattr(
        Lake,
        "replace",
        lambda self, df, *args: original_replace(self, df.fillna(""), *args),
    )
    with pytest.raises(migration.CopyMismatchError):
        migration.migrate(
            lake, {layer: str(tmp_path / layer) for layer in migration.LAYERS}, "orc"
        )


def test_append_load_evaluates_input_once_and_limits_rows_read(spark, lake):
    build_layers(lake, create_capture_df(spark, CAPTURE_ROWS))
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_batch_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    load_df = create_capture_df(spark, LARGE_CAPTURE_ROWS)
    load_df = load_df.mapInArrow(count_batch_rows, load_df.schema)
    rows_read = count_rows_read(
        spark, lambda: migration.append_load(lake, load_df, "more")
    )
    assert rows_evaluated.value == len(LARGE_CAPTURE_ROWS)
    rows_read_for_gold = count_rows_read(spark, lambda: telemetry.build_gold(lake))
    assert rows_read < 2.1 * len(LARGE_CAPTURE_ROWS) + rows_read_for_gold
    assert_layers_match_capture(
        lake, create_capture_df(spark, CAPTURE_ROWS + LARGE_CAPTURE_ROWS)
    )


def test_migrated_empty_lake_accepts_special_load_ids_and_empty_or_replayed_loads(
    spark, lake, tmp_path
):
    build_layers(lake, create_capture_df(spark, []))
    locations = {layer: str(tmp_path / layer) for layer in migration.LAYERS}
    target_lake = migration.migrate(lake, locations, "orc")
    for load_id, rows in [
        ("_odd", DIRTY_CAPTURE_ROWS),
        ("none", []),
        ("_odd", DIRTY_CAPTURE_ROWS),
        ("day=2", CAPTURE_ROWS),
    ]:
        migration.append_load(target_lake, create_capture_df(spark, rows), load_id)
    assert_layers_match_capture(
        target_lake, create_capture_df(spark, DIRTY_CAPTURE_ROWS + CAPTURE_ROWS)
    )


def test_append_load_keeps_quarantine_reason_when_bronze_lacks_corrupt_record_column(
    spark, lake
):
    build_layers(lake, create_capture_df(spark, CAPTURE_ROWS[:2]))
    # The truncated JSON line is synthetic test data.
    migration.append_load(
        lake,
        create_capture_df(spark, [None]).selectExpr("*", "'{' AS torn_line"),
        "torn",
    )
    assert lake.table(QUARANTINE).select("reason").collect() == [("not_json",)]


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_refresh_scans_bronze_once_for_quarantine_and_silver(
    spark, refresh, tmp_path, fmt
):
    for name in ("first", "added"):
        write_json_lines(
            tmp_path / f"{name}.json", LARGE_CAPTURE_ROWS + DIRTY_CAPTURE_ROWS
        )
        lake = refresh(fmt=fmt, stop_after=BRONZE)
    all_rows = CAPTURE_ROWS + 2 * (LARGE_CAPTURE_ROWS + DIRTY_CAPTURE_ROWS)
    assert count_rows_read(
        spark, lambda: refresh(fmt=fmt, stop_after=SILVER)
    ) < 1.1 * len(all_rows)
    assert_layers_match_capture(lake, create_capture_df(spark, all_rows))


def test_bronze_files_with_mixed_row_types_are_read_by_every_step(
    spark, refresh, tmp_path
):
    lake = refresh(stop_after=BRONZE)
    mixed_df = create_capture_df(spark, DIRTY_CAPTURE_ROWS).selectExpr(
        "*", "string(null) AS torn_line"
    )
    lake.append(mixed_df, BRONZE, FOLDERS[BRONZE], "mixed")
    assert_layers_match_capture(
        refresh(stop_after=SILVER),
        create_capture_df(spark, CAPTURE_ROWS + DIRTY_CAPTURE_ROWS),
    )


def test_refresh_of_emptied_capture_removes_stale_rows_and_resumes(
    spark, refresh, tmp_path
):
    refresh(stop_after=BRONZE)
    for name in "ab":
        (tmp_path / f"{name}.json").write_text("\n")
    refresh(stop_after=BRONZE)
    assert_layers_match_capture(
        refresh(stop_after=SILVER), create_capture_df(spark, [])
    )


def test_load_silver_scans_source_files_and_bronze_once_each(spark, lake, tmp_path):
    rows = LARGE_CAPTURE_ROWS + DIRTY_CAPTURE_ROWS
    write_json_lines(tmp_path / "a.json", rows)
    assert count_rows_read(
        spark, lambda: telemetry.load_silver(lake, str(tmp_path))
    ) < 2.1 * len(rows)
    assert_layers_match_capture(lake, create_capture_df(spark, rows))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_load_silver_rerun_leaves_no_stale_rows(spark, lake, tmp_path, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for rows in (DIRTY_CAPTURE_ROWS, CAPTURE_ROWS[:2], []):
        write_json_lines(tmp_path / "a.json", rows)
        telemetry.load_silver(lake, str(tmp_path))
        assert_layers_match_capture(lake, create_capture_df(spark, rows))


def test_load_silver_distributes_skewed_join_key_across_files(lake, tmp_path):
    write_json_lines(tmp_path / "lap.json", [build_capture_row(0, lap_state())])
    write_json_lines(
        tmp_path / "a.json",
        (build_capture_row(n, packets.telemetry(speed=n)) for n in range(60_000)),
    )
    silver_df = telemetry.load_silver(lake, str(tmp_path))
    rows_per_file = [
        row_count
        for _, row_count in silver_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_file) == 60_000 and max(rows_per_file) < 30_000


def test_silver_join_temporarily_lowers_max_partition_bytes(
    spark, lake, tmp_path, settings, monkeypatch
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_writer = Lake._writer
    observed_sizes = []

    def record_partition_size(lake, df):
        if df.columns == list(SILVER_COLUMNS):
            observed_sizes.append(spark.conf.get(conf_key))
        return original_writer(lake, df)

    settings({conf_key: "8m"})
    monkeypatch.setattr(Lake, "_writer", record_partition_size)
    write_json_lines(tmp_path / "a.json", CAPTURE_ROWS[:3])
    telemetry.load_silver(lake, str(tmp_path))
    migration.append_load(lake, create_capture_df(spark, CAPTURE_ROWS[3:]), "rest")
    assert observed_sizes == [str(2 * 2**20)] * 2 and spark.conf.get(conf_key) == "8m"
    assert_layers_match_capture(lake, create_capture_df(spark, CAPTURE_ROWS))
