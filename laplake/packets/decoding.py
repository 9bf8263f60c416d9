"""Decode valid packets into typed columns.

Validation, routing and car record extraction run in the JVM. Only the last step, reading
numbers at fixed offsets, runs in Python, as one NumPy view per Arrow batch. Spark can't prune
columns through that step, so every function here takes the `columns` to produce: any mix of the
capture's own columns, header fields and the layouts' fields.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    floor,
    least,
    lit,
    octet_length,
    raise_error,
    sequence,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from laplake.functions.text import to_text_map
from laplake.packets.layouts import (
    HEADER,
    LAP_STATE,
    MAX_CARS,
    TELEMETRY,
    Field,
    Layout,
)
from laplake.packets.screening import good_packets, has_type, header_byte

Columns = Sequence[str] | None


def decode_packets(
    capture: DataFrame,
    layouts: Sequence[Layout],
    columns: Columns = None,
    on_short: Literal["fail", "drop", "null"] = "fail",
) -> DataFrame:
    """Decode each valid packet of the layouts' types, by default into header and layout fields.

    Several types are decoded in a single pass; the fields of the other types are null. Depending
    on `on_short`, a packet too short for its layout fails the job, is dropped, or has null for all
    the layout's fields.
    """
    if on_short not in ("fail", "drop", "null"):
        raise ValueError("on_short must be 'fail', 'drop' or 'null'")
    packet_ids = {layout.packet_id for layout in layouts}
    packets = good_packets(capture, None if None in packet_ids else sorted(packet_ids))
    if on_short != "null":
        for layout in layouts:
            is_complete = ~_matches_layout_type(layout) | _has_layout_length(layout)
            if on_short == "fail":
                message = f"a packet of type {layout.packet_id} has fewer than {layout.size} bytes"
                checked_packet = when(is_complete, col("packet")).otherwise(
                    raise_error(message)
                )
                packets = packets.withColumn("packet", checked_packet)
            else:
                packets = packets.where(is_complete)
    return _unpack(packets, layouts, columns)


def packet_headers(capture: DataFrame, columns: Columns = None) -> DataFrame:
    """Return one row per valid packet of any type, by default with its payload and header."""
    return _unpack(good_packets(capture), [], columns or ("payload", *HEADER.names))


def header_maps(capture: DataFrame) -> DataFrame:
    """Return the capture's valid rows with `header`, a map from field name to string value."""
    headers = packet_headers(capture, [*capture.columns, *HEADER.names])
    return headers.select(*capture.columns, to_text_map(*HEADER.names).alias("header"))


def car_telemetry(
    capture: DataFrame, columns: Columns = None, layout: Layout = TELEMETRY
) -> DataFrame:
    """Decode the first car record of every telemetry packet."""
    return decode_packets(capture, [layout], columns, "null")


def lap_states(
    capture: DataFrame, columns: Columns = None, layout: Layout = LAP_STATE
) -> DataFrame:
    """Decode the first car record of every lap packet."""
    return decode_packets(capture, [layout], columns, "null")


def frame_packets(capture: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode telemetry and lap packets in a single pass, distinguished by `is_telemetry`."""
    packets = good_packets(capture, [TELEMETRY.packet_id, LAP_STATE.packet_id])
    flagged_packets = packets.withColumn("is_telemetry", has_type(TELEMETRY.packet_id))
    return _unpack(flagged_packets, [TELEMETRY, LAP_STATE], [*columns, "is_telemetry"])


def pack_records(
    capture: DataFrame, layout: Layout, columns: Sequence[str]
) -> DataFrame:
    """Return the given header or capture columns plus `packet`, the header and first record bytes.

    A shuffled row takes eight bytes for each field, however small, so wide records are shuffled
    in binary form and decoded afterwards with `unpack_records`.
    """
    packets = good_packets(capture, [layout.packet_id])
    records = packets.withColumn("packet", substring("packet", 1, layout.size))
    return _unpack(records, [], [*columns, "packet"])


def unpack_records(
    records: DataFrame, layout: Layout, columns: Columns = None
) -> DataFrame:
    """Decode the `packet` column produced by `pack_records`, preserving row order."""
    return _unpack(records, [layout], columns)


def player_records(
    capture: DataFrame, layout: Layout, columns: Columns = None
) -> DataFrame:
    """Decode the player's car record in every packet; its fields are null if it is truncated."""
    record = _record_bytes(layout, header_byte("player_car_index"))
    packets = good_packets(capture, [layout.packet_id])
    return _unpack(
        packets.withColumn("packet", _prepend_header(record)), [layout], columns
    )


def car_records(
    capture: DataFrame, layout: Layout, columns: Columns = None
) -> DataFrame:
    """Return one row per packet and `car_index`, skipping truncated and unused (all-zero) records."""
    record_size = layout.size - HEADER.size
    record_count = floor((octet_length("packet") - HEADER.size) / record_size).cast(
        "int"
    )
    car_indexes = sequence(lit(0), least(record_count, lit(MAX_CARS)) - 1)
    records = (
        good_packets(capture, [layout.packet_id])
        .where(_has_layout_length(layout))
        .withColumn("car_index", explode(car_indexes))
        .withColumn("record", _record_bytes(layout, col("car_index")))
        .where(col("record") != lit(bytes(record_size)))
        .withColumn("packet", _prepend_header(col("record")))
    )
    return _unpack(
        records, [layout], columns or (*HEADER.names, "car_index", *layout.names)
    )


def _record_bytes(layout: Layout, car_index: Column) -> Column:
    record_size = layout.size - HEADER.size
    return substring("packet", HEADER.size + 1 + car_index * record_size, record_size)


def _prepend_header(record: Column) -> Column:
    """Prepend the packet's header to `record`, so that it decodes as the first record."""
    return concat(substring("packet", 1, HEADER.size), record)


def _matches_layout_type(layout: Layout) -> Column:
    return lit(True) if layout.packet_id is None else has_type(layout.packet_id)


def _has_layout_length(layout: Layout) -> Column:
    return expr(f"octet_length(packet) >= {layout.size}")


def _unpack(
    packets: DataFrame, layouts: Sequence[Layout], columns: Columns
) -> DataFrame:
    """Decode the requested fields from `packet`, and pass other requested columns through."""
    body_layouts = [layout for layout in layouts if layout != HEADER]
    fields = {
        field.name: field
        for layout in (HEADER, *body_layouts)
        for field in layout.fields
    }
    if len(fields) < sum(len(layout.fields) for layout in (HEADER, *body_layouts)):
        raise ValueError("field names must be unique across the header and all layouts")
    output_cols = list(dict.fromkeys(columns or fields))
    selected_fields = {name: fields[name] for name in output_cols if name in fields}
    passthrough_cols = [name for name in output_cols if name not in selected_fields]
    if not selected_fields:
        return packets.select(*passthrough_cols)

    width = max(field.end for field in selected_fields.values())
    layout_by_flag = {
        f"_has_body_{index}": body for index, body in enumerate(body_layouts)
    }
    input_df = packets.select(
        *passthrough_cols,
        expr(f"rpad(packet, {width}, X'00') AS _bytes"),
        *(
            (_matches_layout_type(body) & _has_layout_length(body)).alias(flag)
            for flag, body in layout_by_flag.items()
        ),
    )
    schema = StructType()
    for name in output_cols:
        schema.add(
            name,
            (
                selected_fields[name].data_type
                if name in selected_fields
                else input_df.schema[name].dataType
            ),
        )
    flag_by_field = {
        name: flag for flag, body in layout_by_flag.items() for name in body.names
    }
    return input_df.mapInArrow(
        _make_batch_reader(output_cols, selected_fields, flag_by_field, width), schema
    )


def _make_batch_reader(
    output_cols: Sequence[str],
    fields: Mapping[str, Field],
    flag_by_field: Mapping[str, str],
    width: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a function that decodes fields from `_bytes`, with nulls where a field's flag is false.

    It closes over plain values only, so executors don't need this package installed.
    """
    field_specs = {
        name: (f.offset, f.storage, to_arrow_type(f.data_type))
        for name, f in fields.items()
    }

    def read_column(batch: pa.RecordBatch, data: pa.Buffer, name: str) -> pa.Array:
        if name not in field_specs:
            return batch[name]
        offset, dtype, arrow_type = field_specs[name]
        values = np.ndarray(batch.num_rows, dtype, data, offset, strides=(width,))
        array = pa.array(values.copy()).cast(arrow_type)
        if name in flag_by_field and batch[flag_by_field[name]].false_count:
            return pc.if_else(batch[flag_by_field[name]], array, None)
        return array

    def read_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            data = batch["_bytes"].cast(pa.binary(width)).buffers()[1]
            yield pa.record_batch(
                {name: read_column(batch, data, name) for name in output_cols}
            )

    return read_fields
