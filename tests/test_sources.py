"""Tests for readers, lake tables, scratch tables and incrementally loaded tables."""

import datetime
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.types import StructType

from laplake.sources import files
from laplake.sources.capture import read_capture
from laplake.sources.lake import Lake, preview
from laplake.sources.loads import AppendTable, KeyIndex, UpsertTable
from laplake.sources.scratch import (
    CHECKPOINT_SETTING,
    checkpoint,
    materialize,
    materialize_step,
    scratch_scope,
)
from laplake.sources.tables import literal_table

TOTALS_SCHEMA = "key string, total long, part int"


def add_up(rows):
    return rows.groupBy("key").agg(
        F.sum("total").alias("total"), F.min("part").alias("part")
    )


def test_read_capture_fills_missing_fields_with_null(spark, tmp_path):
    records = [
        {"data": "QQ=="},
        {"capture_id": 1, "captured_at": "2025-03-09T02:30:00.000001"},
    ]
    (tmp_path / "a.json").write_text("\n".join(map(json.dumps, records)))
    (tmp_path / "notes.txt").write_text("not part of the capture")
    assert read_capture(
        spark, f"{tmp_path}/*.json", payload_field="data"
    ).collect() == [
        (None, None, None, None, "QQ==", None),
        (1, None, datetime.datetime(2025, 3, 9, 2, 30, 0, 1), None, None, None),
    ]


def test_read_capture_keeps_corrupt_records_or_fails_in_strict_mode(spark, tmp_path):
    # The truncated line and the line with a type mismatch are synthetic test data.
    corrupt_lines = [
        '{"capture_id": 1, "string": "QQ',
        '{"capture_id": "x", "string": "QQ=="}',
    ]
    (tmp_path / "a.json").write_text("\n".join(corrupt_lines))
    assert read_capture(spark, str(tmp_path)).collect() == [
        (*[None] * 5, line) for line in corrupt_lines
    ]
    with pytest.raises(Exception, match="MALFORMED"):
        read_capture(spark, str(tmp_path), strict=True).collect()


@pytest.mark.parametrize(
    "folder", [None, "silver/numbers"], ids=["managed", "external"]
)
def test_replace_table_leaves_no_stale_rows(spark, lake, settings, folder):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for df in (spark.range(3), spark.range(1)):
        table_df = lake.replace(
            df.selectExpr("id", "id AS part"), "numbers", folder, ["part"]
        )
    assert table_df.collect() == [(0, 0)]
    table_type = spark.catalog.getTable(f"{lake.database}.numbers").tableType
    assert table_type == ("EXTERNAL" if folder else "MANAGED")
    lake.drop(["numbers", "never_existed"])
    assert files.exists(spark, lake.location("numbers", folder)) == bool(folder)


def test_new_catalog_can_reuse_existing_lake_root(spark, lake):
    lake.replace(spark.range(3), "numbers")
    reopened_lake = Lake(spark, lake.root, database=f"{lake.database}_again")
    for row_count in (2, 5):
        assert (
            reopened_lake.replace(spark.range(row_count), "numbers").count()
            == row_count
        )
        assert (
            spark.catalog.getTable(f"{reopened_lake.database}.numbers").tableType
            == "MANAGED"
        )


def test_lake_rejects_database_with_different_root(spark, lake, tmp_path):
    with pytest.raises(ValueError, match="lies in"):
        Lake(spark, str(tmp_path), database=lake.database)
    assert (
        Lake(spark, f"{tmp_path}/a b/").database
        == Lake(spark, f"file:{tmp_path}/a b").database
    )


def test_scratch_scope_cleans_up_directories_checkpoints_and_databases(spark):
    def check_files_exist(rows):
        return [files.exists(spark, path) for path in rows.inputFiles()]

    with scratch_scope():
        lake, scratch_df = Lake.scratch(spark), materialize(spark.range(3))
        checkpoint_dir = Path(
            spark.sparkContext.getCheckpointDir().removeprefix("file:")
        )
        initial_checkpoints = set(checkpoint_dir.glob("rdd-*"))
        table_df = lake.replace(checkpoint(scratch_df), "numbers")
        assert all(check_files_exist(scratch_df) + check_files_exist(table_df))
    assert not any(check_files_exist(scratch_df)) and not files.exists(spark, lake.root)
    assert set(checkpoint_dir.glob("rdd-*")) <= initial_checkpoints
    assert not spark.catalog.databaseExists(lake.database)

    def run_step():
        nonlocal scratch_df
        scratch_df = materialize(spark.range(3))
        return scratch_df

    assert materialize_step(spark, run_step).count() == 3 and not any(
        check_files_exist(scratch_df)
    )


def test_preview_is_deterministic_with_order_by(spark):
    df = spark.range(100).repartition(7)
    assert preview(df).count() == 5
    assert preview(df, 2, order_by=["id"]).collect() == [(0,), (1,)]


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    scratch_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in scratch_df.inputFiles()
    )


def test_append_overwrites_load_with_same_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), StructType.fromDDL("id long"))
    assert table.read().isEmpty()
    for load_id, row_count in [(1, 2), (2, 5), (2, 1)]:
        table.append(spark.range(row_count), load_id)
    assert sorted(table.read().collect()) == [(0, 1), (0, 2), (1, 1)]


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_upsert_writes_only_changed_keys(spark, tmp_path, fmt):
    table = UpsertTable(spark, str(tmp_path), TOTALS_SCHEMA, ["key"], fmt)
    table.merge(
        literal_table(spark, [("a", 1, 1), ("b", 1, 1), (None, 1, 2)], TOTALS_SCHEMA),
        0,
        add_up,
    )
    for _ in range(2):
        updates_df = literal_table(
            spark, [("a", 10, 3), ("d", 10, 3), (None, 1, 3)], TOTALS_SCHEMA
        )
        table.merge(updates_df, 2, add_up)
    expected = [("a", 11, 1), ("b", 1, 1), ("d", 10, 3), (None, 2, 2)]
    assert table.read().orderBy(asc_nulls_last("key")).collect() == expected
    assert spark.read.format(fmt).load(str(tmp_path / "rows")).count() == 6
    with pytest.raises(ValueError, match="later loads"):
        table.merge(updates_df, 1, add_up)


@pytest.mark.parametrize(
    "written", [0, 10], ids=["before_the_index", "within_the_index"]
)
def test_upsert_recovers_from_interrupted_write(spark, tmp_path, monkeypatch, written):
    table = UpsertTable(spark, str(tmp_path), TOTALS_SCHEMA, ["key"])
    table.merge(
        literal_table(spark, [("a", 1, 1), ("b", 1, 1)], TOTALS_SCHEMA), 0, add_up
    )
    updates_df = literal_table(spark, [("a", 10, 1)], TOTALS_SCHEMA)
    original_write_text = files.write_text

    def fail_after_partial_write(session, path, text):
        original_write_text(session, path, text[:written])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", fail_after_partial_write)
        table.merge(updates_df, 1, add_up)
    assert sorted(table.read().collect()) == [("a", 1, 1), ("b", 1, 1)]
    table.merge(updates_df, 1, add_up)
    assert sorted(table.read().collect()) == [("a", 11, 1), ("b", 1, 1)]


def test_key_index_reads_few_directories_after_many_loads(spark, tmp_path):
    index = KeyIndex(spark, str(tmp_path), StructType.fromDDL("id long"))
    for i in range(17):
        index.add(spark.range(i, i + 2, 1, 1), 7 * i)
    assert len({Path(path).parent for path in index.read().inputFiles()}) == 3
    matched_df = index.entries_for(
        literal_table(spark, [(0,), (8,), (16,), (99,)], "id long")
    )
    assert sorted(matched_df.collect()) == [
        (0, 0),
        (8, 49),
        (8, 56),
        (16, 105),
        (16, 112),
    ]
