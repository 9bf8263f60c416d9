"""Test queries on small synthetic inputs against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from laplake.cli import discover_queries
from laplake.history import audits, gold, overtakes
from laplake.sources.tables import literal_table
from tests.support.packets import (
    create_capture_df,
    lap_state,
    build_session_packet,
    telemetry,
)

# Two laps of a 100 m track (6 s and 4 s), followed by a pit visit.
LAPS = {
    1: {"sectors": (1000, 3000)},
    2: {"sectors": (2000, 1000), "last_lap_ms": 6000},
    3: {"last_lap_ms": 4000, "pit": 1},
}
# Fields: lap, session time (s), elapsed lap time (ms), distance, speed, gear, brake, position.
FRAMES = [
    (1, 0, 0, 0, 100, 2, 0, 1),
    (1, 5.5, 5500, 100, 200, 3, 0.5, 1),
    (2, 6, 0, 0, 200, 3, 0.25, 1),
    (2, 7, 1000, 25, 100, 3, 1, 1),
    (2, 9, 3000, 75, 300, 4, 0, 1),
    (3, 10, 0, 10, 100, 2, 0, 1),
    (3, 11, 1000, 20, 50, 1, 0, 4),
]

# Query name -> (filter condition, expected rows without the session_uid column).
EXPECTED = {
    "lap_summary": (
        "lap_num != 2",
        [
            (1, 2, 6000, True, 200, 150, 50, 50, 0, 1),
            (3, 2, None, False, 100, 75, 100, 0, 0, 1),
        ],
    ),
    "braking_zones": (
        "true",
        [(1, 1, 1, 100, 100, 200, 200, 50), (2, 1, 2, 0, 25, 200, 100, 100)],
    ),
    "pit_visits": ("true", [(1, 2, 3, 3, "00:00:10.000", 20, 21, 3)]),
    "gear_usage": (
        "true",
        [
            (2, 1000, 100 / 5.5, 11000),
            (3, 3500, 350 / 5.5, 11000),
            (4, 1000, 100 / 5.5, 11000),
        ],
    ),
    "sector_times": (
        "true",
        [(1, 6000, 1000, 3000, 2000, 3000), (2, 4000, 2000, 1000, 1000, 3000)],
    ),
    "fastest_laps": ("true", [(100, 1, 2, 4000, "00:00:04.000")]),
    "stint_pace_trend": ("true", [(0, 2, 1, 5000, -2000, 92.5)]),
    "lap_distance_resample": (
        "mark_m = 50",
        [(1, 50, 2750, 150, 75, 25), (2, 50, 2000, 200, 50, 50)],
    ),
    "delta_to_best_lap": ("true", [(1, 0, 2, 0, 0, 0), (1, 50, 2, 2750, 2000, 750)]),
    # The deviations from the mean speed are -50, 50, 50, -50, 150, -50 and -100.
    "speed_autocorrelation": (
        "lag_s IN (1, 11)",
        [(1, 4, -2500 / 45000), (11, 1, 5000 / 45000)],
    ),
    "rolling_frame_features": (
        "overall_frame_id IN (1, 4)",
        [(1, 1, 1, 200, 50, 50, 100), (4, 2, 3, 200, 175 / 3, 100, 200)],
    ),
    # With two laps, all smoothing weights tie on error, so the smallest is selected.
    "next_lap_forecast": ("true", [(2, 10, 5800)]),
}

RACES = [
    (1, 7, "1"),
    (2, 7, " 2"),
    (3, 7, "TBC"),
], "race_id long, season_id long, round_no string"


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    packets = [build_session_packet(track_m=100)]
    for frame_id, (
        lap,
        time,
        lap_ms,
        distance,
        speed,
        gear,
        brake,
        position,
    ) in enumerate(FRAMES):
        telemetry_fields = {
            "speed": speed,
            "gear": gear,
            "brake": brake,
            "throttle": 1 - brake,
        }
        lap_fields = {
            "lap": lap,
            "lap_ms": lap_ms,
            "distance": distance,
            "position": position,
        }
        packets.append(telemetry(frame=frame_id, time=time, **telemetry_fields))
        packets.append(lap_state(frame=frame_id, time=time, **lap_fields, **LAPS[lap]))
    data_dir = str(tmp_path_factory.mktemp("by_hand"))
    create_capture_df(spark, packets).coalesce(1).write.parquet(
        f"{data_dir}/packet_capture.parquet"
    )

    def run_query(name):
        result_df = discover_queries()[name](spark, data_dir).where(EXPECTED[name][0])
        return sorted(map(tuple, result_df.drop("session_uid").collect()))

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_lap_query_returns_expected_rows(results, name):
    assert results[name].result() == [pytest.approx(row) for row in EXPECTED[name][1]]


def test_standings_are_reconciled_with_cumulative_season_points(spark):
    result_rows = [(1, 5, 10), (2, 5, 8), (3, 5, 25)]
    standings_rows = [
        (1, 1, 5, "10.00"),
        (2, 2, 5, "10"),
        (3, 3, 5, "0"),
        (4, 2, 6, "n/a"),
    ]
    schema = "standing_id long, race_id long, driver_id long, points string"
    mismatches_df = audits.find_standings_mismatches(
        literal_table(spark, standings_rows, schema),
        literal_table(
            spark, result_rows, "race_id long, driver_id long, points decimal(18,9)"
        ),
        literal_table(spark, *RACES),
    )
    assert sorted(mismatches_df.collect()) == [
        (2, 7, 2, 5, 10, 18),
        (4, 7, 2, 6, None, 0),
    ]


def test_pit_stop_is_outlier_only_outside_iqr_bounds(spark):
    # Q1 is 100 and Q3 is 110, so the outlier bounds (3 * IQR) are 70 and 140.
    rows = [
        (1, driver_id, "1", str(ms))
        for driver_id, ms in enumerate([70, 100, 105, 110, 141])
    ]
    schema = "race_id long, driver_id long, stop_no string, stop_ms string"
    pit_stops_df = literal_table(spark, rows * 2, schema)
    assert audits.find_pit_stop_outliers(pit_stops_df).collect() == [
        (1, 4, "1", 141, 100, 110)
    ]


def test_constructor_standings_carry_points_forward_and_break_ties_by_wins(spark):
    result_rows = [
        (1, 20, 1, 10),
        (2, 21, 2, 6),
        (2, 21, 3, 4),
        (2, None, 1, 10),
        (3, 21, 1, 10),
    ]
    schema = (
        "race_id long, constructor_id long, finish_position int, points decimal(18,9)"
    )
    standings_df = gold.build_constructor_standings(
        literal_table(spark, result_rows, schema),
        literal_table(spark, *RACES),
        literal_table(
            spark, [(20, " Kite ")], "constructor_id long, constructor_name string"
        ),
    )
    assert sorted(standings_df.collect()) == [
        (7, 1, 20, "Kite", 10, 10, 1, 1),
        (7, 2, 20, "Kite", 0, 10, 1, 1),
        (7, 2, 21, None, 10, 10, 0, 2),
    ]


def test_passing_a_pitting_driver_is_classified_as_pit_overtake(spark):
    running_order_by_lap = {1: [1, 2, 3], 2: [3, 2, 1], 4: [1, 2, 3]}
    rows = [
        (9, driver_id, lap, position, 1000 * position)
        for lap, running_order in running_order_by_lap.items()
        for position, driver_id in enumerate(running_order, 1)
    ]
    schema = "race_id long, driver_id long, lap int, track_position int, lap_ms int"
    overtakes_df = overtakes.detect_overtakes(
        literal_table(spark, rows, schema),
        literal_table(
            spark, [(9, 1, "02")] * 2, "race_id long, driver_id long, lap string"
        ),
    )
    assert sorted(overtakes_df.collect()) == [
        (9, 2, 2, 1, 2, 2, 1000, "pit"),
        (9, 2, 3, 1, 3, 1, 2000, "pit"),
        (9, 2, 3, 2, 3, 1, 1000, "track"),
    ]
