"""Remove lines that many documents share, by probing a sharded minimal perfect hash.

Lines are hashed to 128 bits and counted. Each shard of the distinct hashes gets a perfect hash that
indexes three flat arrays: a 64-bit fingerprint, the document count, and the id of the document that
keeps the line. Lines that occur in only one document are not indexed, since a lookup miss already
means that the line is kept.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from laplake.llm.arrays import (
    Ragged,
    distinct,
    to_list_array,
    lengths_to_offsets,
    row_sums,
    to_struct_array,
)
from laplake.llm.documents import (
    KEY_FIELD,
    row_key,
    rebatch_by_text_size,
    apply_arrow_udf,
    text_or_empty,
    with_struct_fields,
    join_results_by_key,
)
from laplake.llm.perfect_hash import PerfectHash
from laplake.operators.lookup import get_broadcast_threshold, join_lookup
from laplake.operators.salting import get_shuffle_partitions
from laplake.sources.scratch import checkpoint, materialize, store_and_measure

LINES_PER_SHARD = 1 << 16
_PROBES_PER_TASK = 1 << 20
_NO_ID = -(2**63)
_SHARD_SCHEMA = (
    "shard long, bits binary, level_offsets binary, fingerprints binary, counts binary, "
    "keepers binary"
)
_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"


def remove_shared_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    lines_per_shard: int = LINES_PER_SHARD,
) -> DataFrame:
    """Remove boilerplate lines from `text`, and add `n_lines` (before removal) and `n_dropped`.

    Text is split on line feeds. Lines are compared with ASCII whitespace trimmed and A-Z
    lowercased. A line of at least `min_chars` code points that occurs in at least `min_documents`
    documents is dropped from all of them except the one with the largest `doc_id`.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same id count
    as one document, as do all rows with a null id, which sorts below any other id. Every row is
    returned. Long texts are not truncated, empty input produces empty output, and the added columns
    overwrite existing columns of the same name.

    If the index fits within `spark.sql.autoBroadcastJoinThreshold`, it is sent to the executors and
    the documents are not shuffled. Otherwise the line hashes are shuffled to the index shards, and
    the line numbers to drop are joined back to the documents.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    probes, probe_count = store_and_measure(
        _build_probes(docs, min_chars), count("*"), materialize
    )
    index, shard_count = _build_index(probes, lines_per_shard)
    shard_bytes = sum(length(name) for name in index.drop("shard").columns)
    index, index_bytes = store_and_measure(
        index, coalesce(F.sum(shard_bytes), lit(0)), materialize
    )

    if index_bytes <= get_broadcast_threshold(docs.sparkSession):
        shards = {row["shard"]: IndexShard(row) for row in index.toArrow().to_pylist()}
        return with_struct_fields(
            docs, _probe_locally(shards, shard_count, min_chars, min_documents)
        )
    probes = probes.withColumn("shard", pmod("high", lit(shard_count)))
    docs, result_col = join_results_by_key(
        docs, _probe_with_shuffle(index, probes, probe_count, min_documents)
    )
    cleaned = apply_arrow_udf(
        _drop_lines_by_number, _RESULT_SCHEMA, "text", col(result_col)["line_numbers"]
    )
    return with_struct_fields(docs, cleaned).drop(result_col)


class LineBatch:
    """A batch of texts split into lines."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        line_lists = pc.split_pattern(texts.fill_null(""), "\n")
        self.lines = line_lists.flatten()
        self.offsets = lengths_to_offsets(line_lists.value_lengths().to_numpy())

    def hashed(
        self, min_chars: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the line index, row index and hash halves of lines of at least `min_chars`."""
        keys = pc.ascii_lower(pc.ascii_trim(self.lines, " \t\n\v\f\r"))
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        keys = keys.take(line_indices).cast(pa.binary()).to_numpy(zero_copy_only=False)
        hash_halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<i8")
        row_indices = np.searchsorted(self.offsets, line_indices, "right") - 1
        return line_indices, row_indices, hash_halves[0::2], hash_halves[1::2]

    def without(self, line_indices: np.ndarray) -> pa.Array:
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[line_indices] = False
        n_lines = np.diff(self.offsets)
        n_kept = row_sums(keep_mask, self.offsets)
        kept_lines = to_list_array(
            self.lines.filter(keep_mask), lengths_to_offsets(n_kept)
        )
        joined = pc.binary_join(kept_lines, pa.scalar("\n", self.lines.type))
        text = pc.if_else(self.texts.is_valid(), joined, self.texts)
        return to_struct_array(text=text, n_lines=n_lines, n_dropped=n_lines - n_kept)


class IndexShard:
    """One shard of the index, deserialized from its row for lookups."""

    def __init__(self, row: dict):
        bits = np.frombuffer(row["bits"], "u8")
        offsets = np.frombuffer(row["level_offsets"], "i8")
        self.hash = PerfectHash(Ragged(bits, offsets))
        self.fingerprints = np.frombuffer(row["fingerprints"], "i8")
        self.counts = np.frombuffer(row["counts"], "u4")
        self.keepers = np.frombuffer(row["keepers"], "i8")

    def drops(
        self, high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return whether each probed line should be dropped from its document."""
        slots = self.hash.slots(high.view("u8"), low.view("u8"))
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == low)
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.keepers[slots] != doc_ids)
        )


def _build_probes(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(batches):
        for batch in rebatch_by_text_size(batches):
            lines = LineBatch(batch["text"])
            line_indices, row_indices, high, low = lines.hashed(min_chars)
            key = batch["key"].take(row_indices)
            line_number = line_indices - lines.offsets[row_indices]
            yield pa.record_batch(
                {"key": key, "line": line_number, "high": high, "low": low}
            )

    keyed = docs.select(row_key(), text_or_empty())
    probes = keyed.mapInArrow(
        hash_lines, f"{KEY_FIELD}, line long, high long, low long"
    )
    # The salt spreads even identical probes, and is stored with them so it is stable on retry.
    return probes.withColumn(
        "salt", xxhash64(monotonically_increasing_id()) % (1 << 20)
    )


def _build_index(probes: DataFrame, lines_per_shard: int) -> tuple[DataFrame, int]:
    """Return the index, with one row per non-empty shard, and the total number of shards."""
    doc_id = coalesce("key.doc_id", lit(_NO_ID)).alias("holder")
    doc_counts = (
        probes.select("high", "low", doc_id)
        .distinct()
        .groupBy("high", "low")
        .agg(count("*").alias("documents"), F.max("holder").alias("keeper"))
    )
    shared_lines, line_count = store_and_measure(
        doc_counts.where("documents > 1"), count("*"), materialize
    )
    shard_count = max(1, math.ceil(line_count / lines_per_shard))
    sharded = shared_lines.withColumn("shard", pmod("high", lit(shard_count)))
    return (
        sharded.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA),
        shard_count,
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    high, low = (lines[name].to_numpy().view("u8") for name in ("high", "low"))
    perfect_hash = PerfectHash.build(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    arrays = {
        "bits": perfect_hash.levels.values,
        "level_offsets": perfect_hash.levels.offsets,
        "fingerprints": low[slot_order],
        "counts": lines["documents"]
        .to_numpy()
        .clip(max=2**32 - 1)
        .astype("u4")[slot_order],
        "keepers": lines["keeper"].to_numpy()[slot_order],
    }
    serialized = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table({"shard": lines["shard"][:1], **serialized})


def _probe_locally(
    shards: dict[int, IndexShard], shard_count: int, min_chars: int, min_documents: int
) -> Column:
    def drop_shared_lines(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        lines = LineBatch(texts)
        line_indices, row_indices, high, low = lines.hashed(min_chars)
        line_doc_ids = doc_ids.fill_null(_NO_ID).to_numpy()[row_indices]
        shard_ids = high % shard_count
        drop_mask = np.zeros(len(line_indices), bool)
        for shard_id in shards.keys() & distinct(shard_ids).tolist():
            in_shard = shard_ids == shard_id
            drop_mask[in_shard] = shards[shard_id].drops(
                high[in_shard], low[in_shard], line_doc_ids[in_shard], min_documents
            )
        return lines.without(line_indices[drop_mask])

    return apply_arrow_udf(
        drop_shared_lines, _RESULT_SCHEMA, "text", col("doc_id").cast("long")
    )


def _probe_with_shuffle(
    index: DataFrame, probes: DataFrame, probe_count: int, min_documents: int
) -> DataFrame:
    """Return the `line_numbers` to drop per `key`, replicating each shard by its probe count."""
    probes_per_replica = min(
        _PROBES_PER_TASK,
        probe_count // (2 * get_shuffle_partitions(index.sparkSession)) + 1,
    )
    replica_counts = checkpoint(
        probes.groupBy("shard").agg(
            ceil(count("*") / probes_per_replica).alias("copies")
        )
    )
    salted_probes = join_lookup(probes, replica_counts, ["shard"]).withColumn(
        "copy", pmod("salt", "copies")
    )
    replicated_index = index.join(replica_counts, "shard").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )

    def probe_shard(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(shard_probes) or not len(shard):
            return shard_probes.select(["key", "line"])[:0]
        doc_ids = (
            pc.struct_field(shard_probes["key"], "doc_id").fill_null(_NO_ID).to_numpy()
        )
        high = shard_probes["high"].to_numpy()
        low = shard_probes["low"].to_numpy()
        drop_mask = IndexShard(shard.to_pylist()[0]).drops(
            high, low, doc_ids, min_documents
        )
        return shard_probes.select(["key", "line"]).filter(drop_mask)

    grouped = salted_probes.drop("salt", "copies").groupBy("shard", "copy")
    grouped = grouped.cogroup(replicated_index.groupBy("shard", "copy"))
    dropped_lines = grouped.applyInArrow(
        probe_shard, probes.select("key", "line").schema
    )
    return dropped_lines.groupBy("key").agg(collect_set("line").alias("line_numbers"))


def _drop_lines_by_number(texts: pa.Array, line_numbers: pa.Array) -> pa.Array:
    lines = LineBatch(texts)
    to_drop = Ragged.from_lists(line_numbers)
    return lines.without(lines.offsets[to_drop.row_numbers()] + to_drop.values)
