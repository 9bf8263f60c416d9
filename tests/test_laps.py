"""Test lap analyses with no SQL reference, using brute-force DTW and synthetic corners and incidents."""

import math
import random
from itertools import count

import pytest

from laplake.frames.clean import build_clean_frames_from_capture
from laplake.laps import corners, incidents, queries, tracks
from laplake.laps.alignment import dtw_distance
from laplake.sources.tables import literal_table
from tests.support.compare import run_reference_query
from tests.support.packets import (
    create_capture_df,
    header,
    lap_state,
    build_session_packet,
    build_telemetry_record,
)

# Synthetic track: apex distance (m) -> peak steering. The third is too shallow to count as a corner.
TRACK_LENGTH_M = 2000
CORNERS = {400: 0.6, 1000: -0.4, 1300: 0.08, 1600: 0.3}


def reference_dtw_cost(series_a, series_b):
    costs = {(-1, -1): 0}
    for i, x in enumerate(series_a):
        for j, y in enumerate(series_b):
            prev_costs = (
                costs.get(cell, math.inf)
                for cell in [(i - 1, j), (i, j - 1), (i - 1, j - 1)]
            )
            costs[i, j] = abs(x - y) + min(prev_costs)
    return costs[len(series_a) - 1, len(series_b) - 1]


def simulate_lap_packets(
    session_uid,
    num_laps,
    track_m=TRACK_LENGTH_M,
    mishap=lambda lap, distance_m: {},
    bends=CORNERS,
    lap_m=TRACK_LENGTH_M,
):
    """Yield packets for noisy laps. `mishap` returns overrides for telemetry fields or `pit`."""
    rng = random.Random(session_uid)
    frame_ids = count()
    lap_ms = 0
    yield build_session_packet(session_uid, track_m)
    for lap in range(1, num_laps + 1):
        distance_m, last_lap_ms, lap_ms = rng.uniform(0, 5), lap_ms, 0
        while distance_m < lap_m:
            steer = sum(
                peak * math.exp(-(((distance_m - apex_m) / 50) ** 2))
                for apex_m, peak in bends.items()
            )
            fields = {
                "speed": round(300 - 330 * abs(steer) + rng.gauss(0, 4)),
                "steer": steer + rng.gauss(0, 0.01),
                **mishap(lap, distance_m),
            }
            frame_id = next(frame_ids)
            pit = fields.pop("pit", 0)
            yield header(6, session_uid, frame_id) + build_telemetry_record(**fields)
            lap_times = {"lap_ms": lap_ms, "last_lap_ms": last_lap_ms}
            yield lap_state(
                session_uid,
                frame_id,
                lap=lap,
                distance=distance_m,
                pit=pit,
                **lap_times,
            )
            step_m = rng.uniform(8, 16)
            distance_m, lap_ms = distance_m + step_m, lap_ms + round(
                step_m * 3600 / min(fields["speed"], 330)
            )


def build_frames_with_tracks(spark, packets, columns):
    capture_df = create_capture_df(spark, packets)
    frames_df = build_clean_frames_from_capture(
        capture_df, columns, keep_sensor_faults=True
    )
    return tracks.with_track_length(
        frames_df, tracks.infer_track_lengths(capture_df), "left"
    )


def test_dtw_distance_matches_brute_force(spark):
    rng = random.Random(2)
    lengths = [1, 1, 2, 3, 17, 31, 32, 33, 70]
    pairs = [
        [rng.choices([0, 1, 150, 151, 65535], k=rng.choice(lengths)) for _ in range(2)]
        for _ in range(150)
    ]
    costs_df = literal_table(spark, pairs, "a array<int>, b array<int>").select(
        dtw_distance("a", "b")
    )
    assert [row[0] for row in costs_df.collect()] == [
        reference_dtw_cost(*pair) for pair in pairs
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "rough_dir"])
def test_trace_alignment_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    frames = run_reference_query(data_dir, "clean_frame_rows").to_pandas()
    speeds = frames.groupby(
        ["session_uid", "lap_num", frames.lap_ms // 1000]
    ).speed.max()
    laps = run_reference_query(data_dir, "lap_rows").to_pandas().dropna()
    expected = []
    for lap in laps.merge(
        run_reference_query(data_dir, "best_laps").to_pandas()
    ).itertuples():
        lap_trace, best_trace = (
            speeds[lap.session_uid, n].tolist() for n in (lap.lap_num, lap.best_lap_num)
        )
        cost = reference_dtw_cost(lap_trace, best_trace)
        expected.append(
            (lap.session_uid, lap.lap_num, lap.best_lap_num, len(lap_trace), cost)
        )
    assert sorted(queries.lap_trace_alignment(spark, data_dir).collect()) == sorted(
        expected
    )


def test_detects_and_times_synthetic_corners(spark):
    def inject_slow_corner(lap, distance_m):
        return {"speed": 50} if lap == 2 and 900 < distance_m < 1100 else {}

    packets = [
        *simulate_lap_packets(1, 4),
        *simulate_lap_packets(2, 3, mishap=inject_slow_corner),
        *simulate_lap_packets(3, 1, track_m=0),
    ]
    report = corners.build_corner_report(
        build_frames_with_tracks(spark, packets, corners.CORNER_INPUTS)
    ).toPandas()

    detected = report.drop_duplicates("corner_no").sort_values("corner_no")
    assert detected.direction.tolist() == ["right", "left", "right"]
    assert detected.apex_m.tolist() == pytest.approx([400, 1000, 1600], abs=20)
    assert len(report) == 7 * 3

    worst = report.loc[report.loss_ms.idxmax()]
    assert (worst.session_uid, worst.lap_num, worst.corner_no) == ("2", 2, 2)
    assert worst.corner_ms == pytest.approx(
        (worst.exit_m - worst.entry_m) * 3600 / 50, rel=0.01
    )


def test_merges_corner_across_start_line_and_flags_dropouts(spark):
    def inject_dropout(lap, distance_m):
        return {"pit": 1} if lap == 2 and 600 < distance_m < 1400 else {}

    packets = simulate_lap_packets(
        1, 4, bends={0: 0.5, 1000: -0.4, TRACK_LENGTH_M: 0.5}, mishap=inject_dropout
    )
    report = corners.build_corner_report(
        build_frames_with_tracks(spark, packets, corners.CORNER_INPUTS)
    ).toPandas()
    mid_lap_corner, start_corner = (
        report[report.corner_no == n].sort_values("lap_num") for n in (1, 2)
    )
    assert (
        mid_lap_corner.spans_dropout.tolist() == [False, True, False, False]
        and len(report) == 7
    )
    assert (
        start_corner.lap_num.tolist() == [1, 2, 3]
        and not start_corner.spans_dropout.any()
    )
    positions_m = start_corner.iloc[0][["entry_m", "apex_m", "exit_m"]].tolist()
    assert positions_m == pytest.approx(
        [TRACK_LENGTH_M - 80, TRACK_LENGTH_M, TRACK_LENGTH_M + 80], abs=20
    )
    assert start_corner.corner_ms.tolist() == pytest.approx(
        start_corner.typical_ms.tolist(), rel=0.15
    )


def test_corner_report_invariants_hold_on_sample_data(spark, sample_dir):
    report = queries.track_corner_discovery(spark, sample_dir).toPandas()
    assert not report.duplicated(["session_uid", "lap_num", "corner_no"]).any()
    assert (report.corner_ms > 0).all()
    assert (report.corner_ms / report.typical_ms).median() == pytest.approx(1, abs=0.05)
    for _, track_corners in report.drop_duplicates(["track_m", "corner_no"]).groupby(
        "track_m"
    ):
        positions_m = (
            track_corners.sort_values("corner_no")[["entry_m", "apex_m", "exit_m"]]
            .to_numpy()
            .ravel()
        )
        assert positions_m.tolist() == sorted(positions_m)


def test_detects_injected_incidents_and_ignores_expected_slowdowns(spark):
    overrides = {
        (1, 0): {"speed": 20},
        (2, 7): {"speed": 40, "surface": 4},
        (2, 8): {"surface": 7},
        (3, 2): {"surface": 7},
        (3, 12): {"rpm": 65535},
        (4, 18): {"speed": 60, "pit": 1},
        (5, 7): {"steer": 0.95},
    }

    def inject_incidents(lap, distance_m):
        return dict(overrides.get((lap, distance_m // 100), {}))

    packets = [
        *simulate_lap_packets(1, 5),
        *simulate_lap_packets(2, 5, mishap=inject_incidents),
        *simulate_lap_packets(3, 8, track_m=0, mishap=inject_incidents),
    ]
    packets += simulate_lap_packets(
        4, 2, mishap=lambda lap, distance_m: {"contiguous": True}
    )
    incidents_df = incidents.detect_incidents(
        build_frames_with_tracks(spark, packets, incidents.INCIDENT_INPUTS)
    )
    actual = [
        (row.session_uid, row.lap_num, row.start_m // 100, row.kind, row.faulty_channel)
        for row in incidents_df.orderBy(
            "session_uid", "lap_num", "incident_no"
        ).collect()
    ]
    expected = [
        (2, 7, "spin", None),
        (3, 2, "off_track", None),
        (3, 12, "sensor_fault", "rpm"),
    ]
    expected += [(5, 7, "spin", None)]
    assert actual == [
        (session_uid, *incident) for session_uid in "23" for incident in expected
    ]

    # Covering 100 m at 40 km/h instead of 300 km/h takes 7.8 seconds longer.
    losses_ms = [
        row.time_lost_ms for row in incidents_df.where("lap_num = 2").collect()
    ]
    assert losses_ms == pytest.approx([7800, 7800], rel=0.15)


def test_handles_sensor_faults_single_frame_incidents_and_sparse_baselines(spark):
    single_frame_override = iter([{"speed": 30}])

    def inject_incidents(lap, distance_m):
        if lap == 2 and 700 <= distance_m < 800:
            return {"speed": 40, "rpm": 65535 if 740 <= distance_m < 760 else 9000}
        if lap == 3 and 1800 <= distance_m < 1820:
            return {"throttle": math.nan}
        return next(single_frame_override, {}) if lap == 4 and distance_m > 700 else {}

    def inject_late_spin(lap, distance_m):
        return {"speed": 40} if lap == 2 and 11_000 <= distance_m < 11_100 else {}

    packets = [
        *simulate_lap_packets(1, 5, mishap=inject_incidents),
        *simulate_lap_packets(3, 1, track_m=0),
    ]
    packets += simulate_lap_packets(
        2, 2, track_m=0, mishap=inject_late_spin, bends={10_500: 0.7}, lap_m=11_500
    )
    incidents_df = incidents.detect_incidents(
        build_frames_with_tracks(spark, packets, incidents.INCIDENT_INPUTS)
    )
    rows = incidents_df.orderBy("session_uid", "lap_num", "incident_no").collect()
    assert [
        (row.session_uid, row.lap_num, row.kind, row.faulty_channel) for row in rows
    ] == [
        ("1", 2, "spin", None),
        ("1", 2, "sensor_fault", "rpm"),
        ("1", 3, "sensor_fault", "throttle"),
        ("1", 4, "spin", None),
        ("2", 2, "not_judged", None),
        ("2", 2, "spin", None),
        ("3", 1, "not_judged", None),
    ]
    # One step of 8 to 16 m at 30 km/h instead of 300 km/h takes 0.86 to 1.73 seconds longer.
    assert rows[3].frames == 1 and 800 < rows[3].time_lost_ms < 1800
    # Lap 2 lacks a baseline only over the distance covered by lap 1's standing start.
    assert rows[4].end_m < 200 and rows[5].start_m == pytest.approx(11_000, abs=16)


def test_incidents_match_game_lap_invalid_flag(spark, sample_dir):
    frames = (
        run_reference_query(sample_dir, "clean_frame_rows")
        .to_pandas()
        .sort_values("overall_frame_id")
    )
    deltas = frames.groupby(["session_uid", "lap_num"])[
        ["lap_invalid", "lap_ms"]
    ].diff()
    detected = queries.driving_incident_detection(spark, sample_dir).toPandas()

    def get_lap_keys(pdf):
        return set(zip(pdf.session_uid, pdf.lap_num))

    flagged_laps = get_lap_keys(frames[deltas.lap_invalid > 0])
    assert flagged_laps <= get_lap_keys(
        detected[detected.kind.isin(["spin", "off_track", "unsampled"])]
    )

    # Spin and off-track detection doesn't use the game's flag, so the flag is an independent check.
    # An off-track excursion lasts about a second and can't be detected across longer frame gaps.
    detected_laps = get_lap_keys(detected[detected.kind.isin(["spin", "off_track"])])
    detectable_laps = get_lap_keys(
        frames[(deltas.lap_invalid > 0) & (deltas.lap_ms <= 1000)]
    )
    assert (
        set()
        < detectable_laps
        <= detected_laps
        <= get_lap_keys(frames[frames.lap_invalid > 0])
    )
    assert len(detected_laps & flagged_laps) >= 0.85 * len(flagged_laps)
