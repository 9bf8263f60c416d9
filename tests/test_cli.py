"""Tests for the command-line interface."""

import pytest

from laplake.cli import STORED_VIEWS, main, discover_queries
from tests.support.packets import (
    lap_state,
    build_capture_row,
    telemetry,
    write_json_lines,
)


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(discover_queries())


def test_query_writes_result_to_output_path(spark, rough_dir, tmp_path):
    main(["query", "packet_count", rough_dir, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).first().packets > 0


def test_refresh_explore_train_and_score(spark, lake, tmp_path):
    input_dir, model_path, scores_dir = (
        str(tmp_path / name) for name in ("inbox", "model.json", "scores")
    )
    rows = [
        build_capture_row(1, telemetry()),
        build_capture_row(2, lap_state(lap_ms=1500)),
    ]
    write_json_lines(tmp_path / "inbox" / "a.json", rows)
    main(["refresh", lake.root, input_dir, "--database", lake.database])
    for view in STORED_VIEWS:
        lap_args = ["--lap", "1"] if view == "lap" else []
        main(
            [
                "explore",
                lake.root,
                view,
                *lap_args,
                "--session",
                "1",
                "--output",
                str(tmp_path / view),
            ]
        )
        assert spark.read.parquet(str(tmp_path / view)).count() == 1
    main(["train", lake.root, model_path, "--database", lake.database])
    main(["stream", "scoring", scores_dir, input_dir, "--model", model_path])
    assert spark.read.parquet(f"{scores_dir}/rows").first().predicted_lap_s == 1.5


def test_scoring_requires_model_argument():
    with pytest.raises(SystemExit):
        main(["stream", "scoring", "root", "inbox"])
