"""Tests for history jobs: CSV ingestion, promotion, profiling, entity resolution and ratings."""

import csv
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from laplake.history import identity, queries, ratings
from laplake.history.catalog import TABLE_CLASSES
from laplake.plans import history
from laplake.sources.tables import literal_table, read_table
from tests.support.compare import assert_same_rows, run_reference_query, get_final_plan
from tests.support.rough import EDGE_CASE_STRINGS


def write_csv(path, columns, rows, line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([columns, *rows])


def test_export_is_loaded_unchanged_and_overwritten_on_rerun(spark, lake, tmp_path):
    path = tmp_path / "circuits.csv"
    lake.replace(spark.range(1), "results")
    lake.replace(spark.range(1), "finish_statuses")
    write_csv(path, ["id"], [["stale"]])
    history.reset_and_load(lake, str(path), "circuits")

    rows = [(text, str(i), text) for i, text in enumerate(EDGE_CASE_STRINGS)]
    write_csv(path, ["name", "id", "long name"], rows)
    bronze_df = history.reset_and_load(lake, str(path), "circuits")
    assert bronze_df.collect() == [
        tuple(value or None for value in row) for row in rows
    ]
    assert lake.describe("bronze_circuits").collect()[-1] == (3, "long name", "string")
    assert not lake.has("results") and not lake.has("finish_statuses")


def test_exports_are_written_to_table_class_directory(lake, tmp_path):
    write_csv(
        tmp_path / "teams.csv", ["id", "name"], [[1, "😀é"], [22, ""]], line_end="\r\n"
    )
    write_csv(tmp_path / "fines.csv", ["id"], [])
    table_classes = {"teams": "master", "fines": "transactional"}
    assert sorted(
        history.load_exports(lake, str(tmp_path), table_classes).collect()
    ) == [
        ("fines", "transactional", 1, 0, 0, 0),
        ("teams", "master", 2, 2, 1, 5),
    ]
    assert all(
        "/bronze/master/teams/" in file
        for file in lake.table("bronze_teams").inputFiles()
    )


def test_load_fails_on_malformed_csv_row(lake, tmp_path):
    write_csv(tmp_path / "teams.csv", ["id", "name"], [[1, "a", "surplus"]])
    with pytest.raises(Exception, match="MALFORMED"):
        history.load_exports(lake, str(tmp_path), {"teams": "master"})


def test_refresh_history_end_to_end_from_csv(lake, sample_dir, tmp_path):
    for name in TABLE_CLASSES:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        write_csv(
            tmp_path / f"{name}.csv",
            table.column_names,
            map(dict.values, table.to_pylist()),
        )
    history.refresh_history(lake, str(tmp_path))
    for table, query_name in {
        "history_quality_report": "history_quality_report",
        "silver_race_results": "race_results_to_silver",
        "gold_race_performance": "race_performance_to_gold",
    }.items():
        assert_same_rows(lake.table(table), run_reference_query(sample_dir, query_name))


def test_every_raw_row_is_promoted_or_quarantined_after_rerun(spark, lake, rough_dir):
    tables = {name: read_table(spark, rough_dir, name) for name in TABLE_CLASSES}
    for _ in range(2):
        laps_df = history.promote_lap_times(lake, tables["lap_times"])
        history.promote_race_results(lake, tables)
    quarantined_df = lake.table("quarantine_lap_times")
    promoted_count = laps_df.groupBy().sum("source_rows").first()[0]
    assert promoted_count + quarantined_df.count() == tables["lap_times"].count()
    assert quarantined_df.exceptAll(tables["lap_times"]).isEmpty()
    null_keys_df = tables["race_results"].where("race_id IS NULL OR driver_id IS NULL")
    assert_same_rows(lake.table("quarantine_race_results"), null_keys_df)


@pytest.mark.parametrize("folder", ["sample_dir", "rough_dir"])
def test_approx_profile_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cells_pdf = (
        run_reference_query(data_dir, "history_cells").to_pandas().query("is_text")
    )
    cells_by_column = dict(list(cells_pdf.groupby(["table_name", "column_name"])))
    profile = queries.approx_history_profile(spark, data_dir).collect()
    assert sorted(row[:2] for row in profile) == sorted(cells_by_column)
    for row in profile:
        column_pdf = cells_by_column[row[:2]]
        numeric_values = column_pdf.present[column_pdf.is_decimal.eq(True)].astype(
            float
        )
        assert (row.present_count, row.decimal_count) == (
            column_pdf.present.count(),
            len(numeric_values),
        )
        assert row.distinct_estimate == pytest.approx(
            column_pdf.present.nunique(), rel=0.05, abs=2
        )
        if numeric_values.empty:
            assert row.median_estimate is None
        else:
            assert row.median_estimate in numeric_values.to_numpy()
            assert (numeric_values < row.median_estimate).sum() <= 0.51 * len(
                numeric_values
            ) + 1
            assert (numeric_values <= row.median_estimate).sum() >= 0.49 * len(
                numeric_values
            ) - 1


def test_drivers_match_on_name_or_url_but_not_on_missing_values(spark):
    # These driver records are synthetic.
    drivers = [
        (5, "Zoë", "Vale", "1990-01-01", "page/a"),
        (4, " ZOË", "vale ", "1990-01-01", "page/b"),
        (3, "Other", "Name", None, " page/b"),
        (2, "Other", "Name", None, "PAGE/B"),
        (1, "Zoe", "Vale", "1990-01-01", "\\N"),
        (0, "Zo", "eVale", "1990-01-01", "\\N"),
    ]
    schema = "driver_id long, forename string, surname string, dob string, url string"
    clusters_df = identity.cluster_drivers(literal_table(spark, drivers, schema))
    singletons = [(0, 0, 1), (1, 1, 1), (2, 2, 1)]
    duplicates = [(3, 3, 3), (4, 3, 3), (5, 3, 3)]
    assert sorted(clusters_df.collect()) == singletons + duplicates


@pytest.mark.parametrize("folder", ["large_dir", "rough_dir"])
def test_driver_clusters_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    drivers = pq.read_table(f"{data_dir}/drivers.parquet").to_pylist()
    root_by_id = {driver["driver_id"]: driver["driver_id"] for driver in drivers}
    first_id_by_key = {}
    for driver in drivers:
        *name_and_dob, url = (
            (driver[c] or "").strip(" ") for c in ("forename", "surname", "dob", "url")
        )
        for parts, match_key in [
            (name_and_dob, tuple(part.lower() for part in name_and_dob)),
            ([url], url),
        ]:
            if not {"", "\\N"} & set(parts):
                first_id = first_id_by_key.setdefault(match_key, driver["driver_id"])
                min_root, max_root = sorted(
                    [root_by_id[first_id], root_by_id[driver["driver_id"]]]
                )
                root_by_id = {
                    driver_id: min_root if root == max_root else root
                    for driver_id, root in root_by_id.items()
                }
    cluster_sizes = Counter(root_by_id.values())
    expected = sorted(
        (driver_id, root, cluster_sizes[root]) for driver_id, root in root_by_id.items()
    )
    assert (
        sorted(queries.duplicate_driver_clusters(spark, data_dir).collect()) == expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "rough_dir", "empty_dir"])
def test_driver_strengths_match_newton_fit_of_all_pairwise_comparisons(
    spark, request, monkeypatch, folder
):
    data_dir = request.getfixturevalue(folder)
    if folder == "rough_dir":
        monkeypatch.setattr(ratings, "_CARS_PER_BLOCK", 3)
    results_pdf = (
        run_reference_query(data_dir, "current_results")
        .to_pandas()
        .query("finish_position >= 1")
    )
    pairs_pdf = results_pdf.merge(results_pdf, on="race_id").query(
        "finish_position_x < finish_position_y"
    )
    driver_ids, driver_indices = np.unique(
        [pairs_pdf.driver_id_x, pairs_pdf.driver_id_y], return_inverse=True
    )
    wins = np.zeros((len(driver_ids), len(driver_ids)))
    np.add.at(wins, tuple(driver_indices.reshape(2, -1)), 1)

    pair_counts = wins + wins.T
    log_strengths = np.zeros(len(driver_ids))
    for _ in range(30):
        win_prob = 1 / (1 + np.exp(log_strengths - log_strengths[:, None]))
        anchor_win_prob = 1 / (1 + np.exp(-log_strengths))
        weights = pair_counts * win_prob * (1 - win_prob)
        hessian = (
            np.diag(weights.sum(axis=1) + 2 * anchor_win_prob * (1 - anchor_win_prob))
            - weights
        )
        log_strengths += np.linalg.solve(
            hessian,
            (wins - pair_counts * win_prob).sum(axis=1) + 1 - 2 * anchor_win_prob,
        )

    actual = sorted(queries.driver_strength_ratings(spark, data_dir).collect())
    assert [row[:3] for row in actual] == list(
        zip(driver_ids, pair_counts.sum(axis=1), wins.sum(axis=1))
    )
    assert [row.strength for row in actual] == pytest.approx(
        np.exp(log_strengths), rel=0.01
    )


def test_strength_fit_does_not_collect_one_row_per_competitor(spark, monkeypatch):
    results_df = spark.range(3000).selectExpr(
        "id div 2 AS race_id", "id AS driver_id", "id % 2 + 1 AS finish_position"
    )
    collected_row_counts = []

    def track_row_count(action):
        def wrapper(df):
            collected_row_counts.append(len(collected := action(df)))
            return collected

        return wrapper

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            type(results_df), name, track_row_count(getattr(type(results_df), name))
        )
    strengths = ratings.fit_driver_strengths(results_df)
    assert max(collected_row_counts) < 1000
    strengths = sorted(strengths.collect())
    assert [row[:3] for row in strengths] == [(n, 1, 1 - n % 2) for n in range(3000)]
    # Each winner's strength s satisfies s^3 = s^2 + 2.
    assert [row.strength for row in strengths] == pytest.approx(
        [1.6956, 1 / 1.6956] * 1500, rel=0.01
    )


def test_rating_optimizer_steps_do_not_broadcast(spark, monkeypatch):
    results_df = spark.range(20).selectExpr(
        "id div 2 AS race_id", "id AS driver_id", "id % 2 + 1 AS finish_position"
    )
    plans = []
    original_moved = ratings._LbfgsOptimizer._moved

    def record_plan(optimizer, step):
        plans.append(get_final_plan(model_df := original_moved(optimizer, step)))
        return model_df

    monkeypatch.setattr(ratings._LbfgsOptimizer, "_moved", record_plan)
    assert ratings.fit_driver_strengths(results_df).count() == 20
    assert plans and not any("Broadcast" in plan for plan in plans)
