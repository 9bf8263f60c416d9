"""Classify capture lines by kind. Storing each kind separately lets steps skip irrelevant files.

`probe` holds the invalid lines and a random sample of the valid ones, which is all that the
quarantine and hot frame detection need. The remaining lines are `telemetry`, `lap` or `other`.
Lines with an unrecognized kind may contain anything, so every step reads them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rand, when

from laplake.packets.layouts import LAP_STATE, TELEMETRY, Layout
from laplake.packets.screening import has_type, validate_packets

KIND_COLUMN = "line_kind"

_SAMPLE_KIND = "probe"
_OTHER_KIND = "other"
_KIND_BY_PACKET_ID = {TELEMETRY.packet_id: "telemetry", LAP_STATE.packet_id: "lap"}


def with_kind(capture: DataFrame, sample_fraction: float) -> DataFrame:
    """Add `KIND_COLUMN` to every line, sampling `sample_fraction` of the valid ones as `probe`."""
    kind = when(col("reason").isNotNull() | (rand(0) < sample_fraction), _SAMPLE_KIND)
    for packet_id, name in _KIND_BY_PACKET_ID.items():
        kind = kind.when(has_type(packet_id), name)
    return (
        validate_packets(capture)
        .withColumn(KIND_COLUMN, kind.otherwise(_OTHER_KIND))
        .drop("packet", "reason")
    )


def filter_lines_for_layouts(capture: DataFrame, *layouts: Layout) -> DataFrame:
    """Keep the lines that may be invalid, sampled or of the given layouts' types.

    All lines are kept if the capture has no `KIND_COLUMN`.
    """
    if KIND_COLUMN not in capture.columns:
        return capture
    required_kinds = {
        _KIND_BY_PACKET_ID.get(layout.packet_id, _OTHER_KIND) for layout in layouts
    }
    excluded_kinds = [
        kind
        for kind in (*_KIND_BY_PACKET_ID.values(), _OTHER_KIND)
        if kind not in required_kinds
    ]
    return capture.where(~col(KIND_COLUMN).isin(excluded_kinds))


def is_sampled(capture: DataFrame, sample_fraction: float) -> Column:
    """Check whether a row of `filter_lines_for_layouts(capture)` is in the `probe` sample.

    Unclassified lines are sampled at read time.
    """
    sampled_on_read = rand(0) < sample_fraction
    return (
        (col(KIND_COLUMN) == _SAMPLE_KIND) | sampled_on_read
        if KIND_COLUMN in capture.columns
        else sampled_on_read
    )
