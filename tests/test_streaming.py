"""Tests for the streaming jobs, run one file at a time with a crash and restart in each batch."""

import datetime
import math

import pytest
from pyspark.errors import StreamingQueryException

from laplake.frames.silver import build_silver_from_capture
from laplake.models.linear import LinearModel
from laplake.sources.capture import stream_capture
from laplake.streaming import sessions
from laplake.streaming.bronze import BronzeIngest
from laplake.streaming.frames import LapTimeScoring, SilverStream
from laplake.streaming.rigs import PacketRate, RigActivity
from tests.support.compare import assert_same_rows
from tests.support.packets import (
    BASE_TIME,
    create_capture_df,
    lap_state,
    build_capture_row,
    telemetry,
    write_json_lines,
)


def timestamp_after(
    seconds: float, start: datetime.datetime = BASE_TIME
) -> datetime.datetime:
    return start + datetime.timedelta(seconds=seconds)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a job on one new input file and returns its output table.

    The first attempt fails after writing the micro-batch but before Spark commits it to the
    checkpoint, so the restarted job has to replay it.
    """
    input_dir = tmp_path / "inbox"
    job_root = str(tmp_path / "job")

    def run_job(job_class, rows, *job_args):
        class CrashingJob(job_class):
            def apply(self, capture_df, batch_id):
                super().apply(capture_df, batch_id)
                raise InterruptedError("stopped on purpose")

        write_json_lines(input_dir / f"{len(list(input_dir.glob('*')))}.json", rows)
        stream_df = stream_capture(spark, str(input_dir))
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            CrashingJob(spark, job_root, *job_args).catch_up(stream_df)
        job = job_class(spark, job_root, *job_args)
        job.catch_up(stream_df)
        return job.read()

    return run_job


def test_bronze_deduplicates_rows_within_and_across_batches(spark, deliver):
    # The invalid payloads are synthetic test data.
    first_batch = [
        build_capture_row(1, "junk\né", timestamp_after(1e-6)),
        build_capture_row(2, None),
        build_capture_row(3, ""),
    ]
    second_batch = [build_capture_row(4, "junk\né", landed_at=timestamp_after(9e5))]
    deliver(BronzeIngest, first_batch + first_batch)
    assert_same_rows(
        deliver(BronzeIngest, second_batch + first_batch[:2]),
        create_capture_df(spark, first_batch + second_batch),
    )


def test_bronze_rejects_rows_without_capture_id(spark, tmp_path):
    with pytest.raises(ValueError, match="no capture_id"):
        BronzeIngest(spark, str(tmp_path)).apply(
            create_capture_df(spark, [build_capture_row(None, telemetry())]), 0
        )


def test_silver_joins_packets_across_batches(spark, deliver):
    first_batch = [
        build_capture_row(1, telemetry(frame=1)),
        build_capture_row(2, lap_state(frame=2)),
        build_capture_row(3, "?"),
    ]
    second_batch = [
        build_capture_row(4, lap_state(frame=1), landed_at=timestamp_after(9e5)),
        build_capture_row(5, telemetry(frame=2)),
    ]
    assert deliver(SilverStream, first_batch).isEmpty()
    assert deliver(SilverStream, second_batch).count() == 2
    capture_df = create_capture_df(spark, first_batch + second_batch + first_batch)
    assert_same_rows(
        deliver(SilverStream, first_batch), build_silver_from_capture(capture_df)
    )


def test_frames_are_scored_with_saved_model(spark, deliver, tmp_path):
    model_path = str(tmp_path / "model.json")
    with pytest.raises(FileNotFoundError):
        LapTimeScoring(spark, str(tmp_path), model_path)
    LinearModel(80.0, {"speed": 0.1, "steer": 0.0}).save(spark, model_path)
    payloads = [telemetry(frame=1), lap_state(frame=1)]
    payloads += [telemetry(frame=2, steer=math.inf), lap_state(frame=2)]
    scored_df = deliver(
        LapTimeScoring,
        [build_capture_row(*item) for item in enumerate(payloads)],
        model_path,
    )
    assert sorted(scored_df.select("frame_id", "predicted_lap_s").collect()) == [
        (1, 100),
        (2, None),
    ]


def test_late_packet_updates_closed_lap(deliver):
    def process_packets(*packets):
        return sorted(
            deliver(
                sessions.LapTargets, [build_capture_row(0, p) for p in packets]
            ).collect()
        )

    other_session_lap = ("2", 1, 1, 0, False)
    assert process_packets(lap_state(lap_ms=1000), lap_state(2)) == [
        ("1", 1, 1, 1, False),
        other_session_lap,
    ]
    assert process_packets(lap_state(lap=2)) == [
        ("1", 1, 1, 1, True),
        ("1", 2, 1, 0, False),
        other_session_lap,
    ]
    assert process_packets(lap_state(2, distance=-1), lap_state(2))[0] == (
        "1",
        1,
        1,
        1,
        True,
    )
    assert process_packets(lap_state(lap_ms=4000))[0] == ("1", 1, 2, 4, True)


def test_stale_packets_do_not_overwrite_session_state(deliver):
    def process_rows(*rows):
        return deliver(sessions.SessionState, rows).select("speed", "lap_num").collect()

    assert process_rows(build_capture_row(5, telemetry(frame=9, speed=1))) == [
        (1, None)
    ]
    stale_rows = [
        build_capture_row(1, telemetry(frame=8, speed=2)),
        build_capture_row(6, telemetry(frame=9, speed=3)),
    ]
    assert process_rows(*stale_rows, build_capture_row(7, lap_state(lap=4))) == [(1, 4)]
    assert process_rows(build_capture_row(4, telemetry(frame=9, speed=5))) == [(5, 4)]


def test_late_rows_are_counted_in_their_event_time_window(deliver):
    deliver(
        PacketRate,
        [
            build_capture_row(1, telemetry(), timestamp_after(59.999999)),
            build_capture_row(2, None, timestamp_after(60)),
        ],
    )
    late_rows = [
        build_capture_row(3, lap_state(), BASE_TIME, timestamp_after(600)),
        build_capture_row(4, lap_state()[:50], BASE_TIME, timestamp_after(600.000001)),
    ]
    assert sorted(deliver(PacketRate, late_rows).collect()) == [
        (1, BASE_TIME, 3, 1, 1, 1, 1),
        (1, timestamp_after(60), 1, 0, 0, 1, 0),
    ]


def test_late_row_merges_session_windows_across_midnight(deliver):
    def from_midnight(seconds):
        return timestamp_after(seconds, datetime.datetime(2025, 3, 5))

    assert (
        deliver(
            RigActivity,
            [build_capture_row(0, None, from_midnight(s)) for s in (-12, 8, 18.000001)],
        ).count()
        == 3
    )
    assert sorted(
        deliver(RigActivity, [build_capture_row(0, None, from_midnight(-2))]).collect()
    ) == [
        (1, from_midnight(-12), from_midnight(8), 3),
        (1, from_midnight(18.000001), from_midnight(18.000001), 1),
    ]


def test_job_streams_directory_with_processing_time_trigger(spark, tmp_path):
    for capture_id in range(2):
        write_json_lines(
            tmp_path / "inbox" / f"{capture_id}.json",
            [build_capture_row(capture_id, None)],
        )
    job = BronzeIngest(spark, str(tmp_path / "job"))
    stream_df = stream_capture(spark, str(tmp_path / "inbox"), files_per_batch=1)
    query = job.start(stream_df, every="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().count() == 2


def test_stream_quarantines_corrupt_record_or_fails_in_strict_mode(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    write_json_lines(
        input_dir / "a.json",
        [build_capture_row(1, telemetry()), build_capture_row(2, lap_state())],
    )
    # The truncated JSON line is synthetic test data.
    (input_dir / "b.json").write_text('{"capture_id": 3, "str')
    job = SilverStream(spark, str(tmp_path / "job"), fmt="orc")
    with pytest.raises(StreamingQueryException, match="MALFORMED"):
        job.catch_up(stream_capture(spark, str(input_dir), strict=True))
    job.catch_up(stream_capture(spark, str(input_dir)))
    assert job.quarantined().collect() == [('{"capture_id": 3, "str', "not_json", 0)]
    assert job.read().count() == 1 and not list((tmp_path / "job").rglob("*.parquet"))


def test_bronze_files_are_compressed_with_zstd(deliver):
    paths = deliver(BronzeIngest, [build_capture_row(1, telemetry())]).inputFiles()
    assert paths and all(path.endswith(".zstd.parquet") for path in paths)
