"""Predefined corpus reports over a data directory with `documents`, `benchmark` and `labels`.

Long texts and arrays are returned as SHA-256 digests so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from laplake.llm import bpe
from laplake.llm.decontamination import find_contamination
from laplake.llm.fingerprints import cluster_by_edit_distance
from laplake.llm.jaccard import jaccard_join
from laplake.llm.labels import is_held_out, get_training_labels
from laplake.llm.line_dedup import remove_shared_lines
from laplake.llm.quality import fit_quality, score_quality
from laplake.llm.suffix_dedup import remove_repeated_passages
from laplake.llm.token_counts import length_histogram
from laplake.llm.toxicity import fit_toxicity, score_toxicity
from laplake.sources.tables import read_table


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words covered by benchmark 10-grams, and the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(
        _load_documents(spark, data_dir), benchmark, window_words=10
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per token length, with cumulative totals, quantiles and truncation stats."""
    token_counts = bpe.count_tokens(
        _load_documents(spark, data_dir), bpe.load_tokenizer(spark)
    )
    return length_histogram(token_counts)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training split and score every document."""
    docs = _load_documents(spark, data_dir)
    model = fit_quality(
        docs, get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    )
    return score_quality(docs, model, accept_from=0.3).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "quantile"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_join(
        _load_documents(spark, data_dir), shingle_words=4, min_similarity=0.85
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing long lines shared by five or more documents."""
    cleaned = remove_shared_lines(
        _load_documents(spark, data_dir), min_chars=40, min_documents=5
    )
    text_digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    docs = _load_documents(spark, data_dir)
    model = fit_toxicity(
        docs, get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    )
    return score_toxicity(docs, model, toxic_from=0.5).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        _load_documents(spark, data_dir), bpe.load_tokenizer(spark)
    ).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    cleaned = remove_repeated_passages(_load_documents(spark, data_dir), min_bytes=200)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def edit_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by character edit distance."""
    return cluster_by_edit_distance(_load_documents(spark, data_dir)).select(
        "doc_id", "class_id"
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")
