"""Test packet validation, decoding and approximate aggregations."""

import base64
import math
import re
import struct

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col

from laplake.packets import census, decoding, queries
from laplake.packets.layouts import (
    HEADER,
    LAP_STATE,
    SESSION_SETTING,
    TELEMETRY,
    TELEMETRY_CONTIGUOUS,
    Field,
    Layout,
)
from laplake.packets.screening import invalid_packets, good_packets, validate_packets
from laplake.packets.sensors import range_failures, telemetry_by_version
from tests.support.compare import run_reference_query
from tests.support.packets import (
    create_capture_df,
    encode_payload,
    header,
    build_lap_record,
    lap_state,
    build_session_packet,
    telemetry,
    build_telemetry_record,
)

STRUCT_FORMATS = {
    TELEMETRY: "<H5BQf2L2B" + "H3fBbH2B5H3Bx5BH4f4B",
    LAP_STATE: "<H5BQf2L2B" + "2LHBHB2H3f15B2HB",
}
few_examples = examples(max_examples=10, deadline=None, derandomize=True, database=None)


@pytest.mark.parametrize("layout", STRUCT_FORMATS, ids=["telemetry", "lap_state"])
@few_examples
@given(contents=st.lists(st.binary(min_size=90, max_size=140), min_size=1, max_size=40))
def test_decoding_arbitrary_bytes_matches_struct_unpack(spark, layout, contents):
    edge_cases = [bytes(90), b"\xff" * 90, b"\xc3\xa9" * 45, bytes(range(90))]
    packets = [
        data[:6] + bytes([layout.packet_id]) + data[7:]
        for data in contents + edge_cases
    ]
    rows = decoding.decode_packets(
        create_capture_df(spark, packets), [layout]
    ).collect()
    expected = [
        struct.unpack_from(STRUCT_FORMATS[layout], packet) for packet in packets
    ]
    assert [list(map(str, row)) for row in rows] == [
        list(map(str, row)) for row in expected
    ]


@few_examples
@given(endings=st.lists(st.text("AQ/+= \n\té-", max_size=9), min_size=50, max_size=200))
def test_validation_accepts_only_standard_base64(spark, endings):
    payloads = [encode_payload(header(0) + b"\0") + ending for ending in endings]
    reasons = [
        row.reason
        for row in validate_packets(create_capture_df(spark, payloads)).collect()
    ]
    base64_pattern = re.compile(
        r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
    )
    assert reasons == [
        None if base64_pattern.fullmatch(payload) else "not_base64"
        for payload in payloads
    ]


def test_invalid_rows_report_first_failure_without_affecting_valid_rows(spark):
    # The corrupted payloads are synthetic test data.
    invalid_payloads = [None, "", "A", encode_payload(telemetry()) + "\n"]
    invalid_payloads += [header(0)[:28], telemetry()[:89], lap_state()[:78]]
    capture_df = create_capture_df(
        spark, [telemetry(speed=1), *invalid_payloads, telemetry(speed=2)]
    )
    assert [
        (row.reason, row.byte_count) for row in invalid_packets(capture_df).collect()
    ] == [
        ("missing", None),
        ("missing", None),
        ("not_base64", None),
        ("not_base64", None),
        ("short_header", 28),
        ("short_body", 89),
        ("short_body", 78),
    ]
    assert [row.speed for row in decoding.car_telemetry(capture_df).collect()] == [1, 2]


def test_valid_packets_filters_by_packet_id(spark):
    capture_df = create_capture_df(
        spark, [header(packet_id) + bytes(61) for packet_id in range(256)]
    )
    rows = good_packets(capture_df, [0, 3, 4, 255]).collect()
    assert [base64.b64decode(row.payload)[6] for row in rows] == [0, 3, 4, 255]


def test_decoding_preserves_special_float_values(spark):
    values = [-0.0, 1e-45, 3.4028234e38, math.inf, -math.inf, math.nan]
    rows = decoding.car_telemetry(
        create_capture_df(spark, [telemetry(steer=v) for v in values])
    ).collect()
    assert [struct.pack("<f", row.steer) for row in rows] == [
        struct.pack("<f", v) for v in values
    ]


def test_default_layout_skips_byte_62(spark):
    capture_df = create_capture_df(spark, [header(6) + bytes(range(29, 90))])
    assert decoding.car_telemetry(capture_df).first().tyre_surface_temp_4 == 63
    contiguous_df = decoding.car_telemetry(capture_df, layout=TELEMETRY_CONTIGUOUS)
    assert contiguous_df.first().tyre_surface_temp_4 == 62


def test_selects_layout_per_packet_version(spark):
    packets = [
        header(6, version=v) + build_telemetry_record(contiguous=v == 2) for v in (1, 2)
    ]
    rows = (
        telemetry_by_version(create_capture_df(spark, packets))
        .orderBy("packet_version")
        .collect()
    )
    assert [(row.engine_temp, row.is_contiguous) for row in rows] == [
        (105, False),
        (105, True),
    ]


def test_truncated_packets_follow_null_drop_and_fail_modes(spark):
    capture_df = create_capture_df(
        spark, [build_session_packet(), build_session_packet()[:34], telemetry()]
    )

    def decode(on_short):
        columns = ["track_temp", "track_length_m"]
        return decoding.decode_packets(
            capture_df, [SESSION_SETTING], columns, on_short
        ).collect()

    assert decode("null") == [(-3, 5793), (None, None)]
    assert decode("drop") == [(-3, 5793)]
    with pytest.raises(Exception, match="fewer than 35 bytes"):
        decode("fail")


def test_rejects_invalid_layouts(spark):
    with pytest.raises(ValueError, match="kind"):
        Field("fuel", "f64", 29)
    with pytest.raises(ValueError, match="unique"):
        decoding.decode_packets(
            create_capture_df(spark, []), [Layout.of(7, [("frame_id", "u8", 29)])]
        )


def test_decodes_multi_car_packets(spark):
    cars = build_telemetry_record(speed=1) + build_telemetry_record(speed=2)
    capture_df = create_capture_df(
        spark, [header(6, player=player) + cars for player in (0, 1, 2)]
    )
    assert decoding.player_records(capture_df, TELEMETRY, ["speed"]).collect() == [
        (1,),
        (2,),
        (None,),
    ]
    assert decoding.car_telemetry(capture_df, ["speed"]).collect() == [(1,)] * 3

    lap_packet = (
        header(2)
        + build_lap_record(lap=4)
        + bytes(50)
        + build_lap_record(lap=5)
        + build_lap_record()[:49]
    )
    cars = decoding.car_records(
        create_capture_df(spark, [lap_packet]), LAP_STATE, ["car_index", "lap_num"]
    )
    assert cars.collect() == [(0, 4), (2, 5)]


def test_header_maps_are_keyed_by_field_name(spark):
    headers_df = decoding.header_maps(
        create_capture_df(spark, [header(9, session=2**64 - 1)])
    )
    assert set(headers_df.first().header) == set(HEADER.names)
    assert (
        headers_df.select(col("header")["session_uid"]).first()[0]
        == "18446744073709551615"
    )


def test_range_failures_uses_custom_ranges(spark):
    packets = [
        telemetry(frame=1, speed=80),
        telemetry(frame=2, speed=81, steer=math.nan),
    ]
    failures_df = range_failures(
        decoding.car_telemetry(create_capture_df(spark, packets)), {"speed": (0, 80)}
    )
    assert failures_df.collect() == [("1", "speed", 2, 1, 2)]


def test_views_are_registered_and_replaced(spark, rough_dir, empty_dir):
    row_count = queries.decode_lap_states(spark, rough_dir).count()
    assert spark.sql("SELECT count(*) FROM lap_states").first()[0] == row_count > 0
    queries.decode_lap_states(spark, empty_dir)
    assert spark.table("lap_states").isEmpty()


def test_histogram_is_in_numeric_order(spark):
    counts_df = census.packets_per_type(
        create_capture_df(spark, map(header, [10, 255, 9, 10]))
    )
    assert counts_df.collect() == [(9, 1), (10, 2), (255, 1)]


@pytest.mark.parametrize("folder", ["sample_dir", "rough_dir"])
def test_approx_channel_quantiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    telemetry_by_rig = dict(
        list(
            run_reference_query(data_dir, "telemetry_packets")
            .to_pandas()
            .groupby("rig_id")
        )
    )
    estimates = queries.approx_channel_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(telemetry_by_rig) * 25
    for rig_id, channel, pct, sample_count, estimate in estimates:
        values = telemetry_by_rig[rig_id][channel].to_numpy()
        assert sample_count == len(values) and estimate in values
        assert (values < estimate).sum() <= (pct + 0.5) / 100 * sample_count + 1
        assert (values <= estimate).sum() >= (pct - 0.5) / 100 * sample_count - 1


@pytest.mark.parametrize("folder", ["sample_dir", "rough_dir"])
def test_approx_daily_frames_are_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    packets = run_reference_query(data_dir, "good_packets").to_pandas()
    frame_keys = packets[["session_uid", "overall_frame_id"]]
    landed_dates = packets.landed_at.dt.date
    rows = queries.approx_daily_frames(spark, data_dir).collect()
    assert sorted(row.landed_day for row in rows) == sorted(set(landed_dates))
    for row in rows:
        assert row.packets == np.sum(landed_dates == row.landed_day)
        for estimate, mask in [
            (row.frames_day, landed_dates == row.landed_day),
            (row.frames_to_date, landed_dates <= row.landed_day),
        ]:
            assert estimate == pytest.approx(
                len(frame_keys[mask].drop_duplicates()), rel=0.05, abs=2
            )
