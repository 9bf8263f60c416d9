"""Rank documents by quality with a Bradley-Terry model, and reject the lowest quantile.

A document's strength is a linear function of its text features. The probability that one document
is preferred to another is the logistic function of their difference in strength, so the weights are
fitted by logistic regression on feature differences. Strengths only define a ranking; the rejection
threshold is a quantile of the strengths across the corpus.
"""

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, floor, lit

from laplake.llm.arrays import (
    Ragged,
    distinct,
    find_in_sorted,
    row_sums,
    mark_run_starts,
    to_struct_array,
)
from laplake.llm.documents import (
    apply_arrow_udf,
    text_or_empty,
    with_struct_fields,
    apply_preserving_columns,
)
from laplake.llm.labels import sample_by_hash, get_texts_by_id
from laplake.llm.words import (
    NOT_SPACE,
    sort_and_deduplicate,
    shingle_hashes,
    translate,
    word_hashes,
)
from laplake.operators.lookup import join_lookup
from laplake.sources.scratch import ensure_materialized, scratch_scope

# The fraction of a text's bytes in each class is a feature. The first matching class applies.
BYTE_CLASSES = {
    "letters": rb"[a-z\x80-\xFF]",
    "capitals": rb"[A-Z]",
    "digits": rb"[0-9]",
    "line_breaks": rb"\n",
    "spaces": rb"\s",
    "stops": rb"[.,;:]",
    "exclamations": rb"[!?]",
    "quotes": rb"""['"()-]""",
    "markup": rb"[|<>\[\]{}=/\\_]",
    "symbols": rb".",
}
FEATURES = (
    *BYTE_CLASSES,
    "stuttered_words",
    "repeated_words",
    "repeated_trigrams",
    "log_words",
    "log_word_length",
)
_BYTE_TO_CLASS = bytes(
    next(
        class_id
        for class_id, pattern in enumerate(BYTE_CLASSES.values())
        if re.match(pattern, bytes([b]))
    )
    for b in range(256)
)

# Strengths are counted in fixed-width bins, which bounds the histogram at 2^17 + 1 rows.
_BINS_PER_UNIT = 256
_MAX_STRENGTH = 256
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """A linear model over `FEATURES`, centred so that the mean feature vector has strength 0."""

    weights: np.ndarray
    centre: np.ndarray

    def strengths(self, texts: pa.Array) -> np.ndarray:
        strengths = ((extract_text_features(texts) - self.centre) * self.weights).sum(
            axis=1
        )
        return strengths.clip(-_MAX_STRENGTH, _MAX_STRENGTH)


@dataclass(frozen=True)
class QualityModel:
    """A ranker with the corpus's strength distribution and the rejection threshold (`cut`)."""

    ranker: Ranker
    steps: np.ndarray
    shares_below: np.ndarray
    cut: float

    def quantiles(self, strengths: np.ndarray) -> np.ndarray:
        """Return the fraction of the corpus with a lower strength, to within one histogram bin."""
        return self.shares_below[
            np.searchsorted(self.steps, np.floor(strengths * _BINS_PER_UNIT))
        ]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text, without truncation. An empty text gives all zeros."""
    text_bytes = Ragged.from_binary(texts)
    byte_classes = Ragged(
        translate(text_bytes.values, _BYTE_TO_CLASS), text_bytes.offsets
    )
    class_counts = np.array(
        [np.bincount(row, minlength=len(BYTE_CLASSES)) for row in byte_classes]
    )
    words = word_hashes(pc.ascii_lower(texts), NOT_SPACE)
    repeats_previous = np.append(~mark_run_starts(words.values), False)
    repeats_previous[words.offsets] = False
    n_words = words.lengths.clip(min=1)

    def duplicate_fraction(rows: Ragged) -> np.ndarray:
        return (rows.lengths - sort_and_deduplicate(rows).lengths) / rows.lengths.clip(
            min=1
        )

    return np.column_stack(
        [
            class_counts / text_bytes.lengths.clip(min=1)[:, None],
            row_sums(repeats_previous[:-1], words.offsets) / n_words,
            duplicate_fraction(words),
            duplicate_fraction(shingle_hashes(words, 3)),
            np.log(n_words) / 100,
            np.log1p(text_bytes.lengths / n_words) / 10,
        ]
    )


def build_preference_pairs(
    labels: DataFrame, max_per_label: int = 10_000, pairs_per_doc: int = 8
) -> DataFrame:
    """Build (`winner_id`, `loser_id`) pairs that prefer a document with `label` 1 to one with 0.

    Samples at most `max_per_label` documents per label and pairs each with `pairs_per_doc` others.
    """
    labels = labels.select(col("doc_id").cast("long"), "label").dropna()
    losers, winners = (
        sample_by_hash(
            labels.where(col("label") == label).select("doc_id"), max_per_label
        )[0].to_numpy()
        for label in (0, 1)
    )
    max_class_size = (
        max(len(winners), len(losers)) if len(winners) and len(losers) else 0
    )
    indices, offsets = np.divmod(
        np.arange(max_class_size * pairs_per_doc), pairs_per_doc
    )
    pairs = {
        "winner_id": winners.take(indices, mode="wrap"),
        "loser_id": losers.take(indices + offsets, mode="wrap"),
    }
    return labels.sparkSession.createDataFrame(
        pa.table(pairs), "winner_id long, loser_id long"
    )


def fit_ranker(
    docs: DataFrame,
    pairs: DataFrame,
    max_pairs: int = 100_000,
    l2_penalty: float = 1e-5,
) -> Ranker:
    """Minimise the logistic loss over at most `max_pairs` preferences (`winner_id`, `loser_id`).

    Pairs with an id missing from `docs` are ignored. If no pairs remain, all strengths are equal.
    """
    pairs = pairs.select(col("winner_id").cast("long"), col("loser_id").cast("long"))
    winners, losers = (
        column.to_numpy()
        for column in sample_by_hash(pairs.dropna(), max_pairs).columns
    )

    def serialize_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in extract_text_features(texts)], pa.binary()
        )

    texts = get_texts_by_id(docs, pa.array(distinct(np.concatenate([winners, losers]))))
    feature_table = texts.select(
        "doc_id", apply_arrow_udf(serialize_features, "binary", "text")
    ).toArrow()
    ids, features = feature_table.sort_by("doc_id").columns
    ids = ids.to_numpy()
    features = Ragged.from_binary(features, "f8").values
    features = features.reshape(-1, len(FEATURES))
    valid_pairs = np.intersect1d(
        find_in_sorted(winners, ids)[0], find_in_sorted(losers, ids)[0]
    )
    weights = np.zeros(len(FEATURES))
    if not len(valid_pairs):
        return Ranker(weights, weights)

    diffs = (
        features[ids.searchsorted(winners[valid_pairs])]
        - features[ids.searchsorted(losers[valid_pairs])]
    )
    for _ in range(_NEWTON_STEPS):
        error_prob = _sigmoid(-diffs @ weights)
        gradient = l2_penalty * weights - error_prob @ diffs / len(diffs)
        hessian = (diffs.T * (error_prob * (1 - error_prob))) @ diffs / len(diffs)
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return Ranker(weights, features.mean(axis=0))


def fit_threshold(
    docs: DataFrame,
    ranker: Ranker,
    reject_share: float | None = None,
    labels: DataFrame | None = None,
) -> QualityModel:
    """Find the strength threshold that rejects the lowest `reject_share` of all documents.

    If `labels` (`doc_id`, `label`) is given instead, choose the threshold with the fewest
    misclassifications, breaking ties by the widest gap between strengths. Documents of equal
    strength are accepted or rejected together, and the highest-ranked are always accepted, so fewer
    documents may be rejected than requested.
    """
    if (reject_share is None) == (labels is None):
        raise ValueError("give either reject_share or labels")
    binned = docs.select(
        col("doc_id").cast("long"), _strength_bin(ranker).alias("step")
    )
    if labels is None:
        binned = binned.withColumn("label", lit(None).cast("int"))
    else:
        binned = join_lookup(
            binned, labels.select("doc_id", "label"), ["doc_id"], "left"
        )
    aggregates = count("*"), count_if(col("label") == 1) - count_if(col("label") == 0)
    histogram = binned.groupBy("step").agg(*aggregates).toArrow().sort_by("step")
    bins, bin_counts, net_positives = (
        column.to_numpy() for column in histogram.columns
    )
    shares_below = np.append(0, np.cumsum(bin_counts)) / max(1, bin_counts.sum())

    # A split index of n rejects the first n bins.
    if labels is None:
        split_index = (
            min(np.searchsorted(shares_below, reject_share, "right"), len(bins)) - 1
        )
    else:
        added_errors = np.cumsum(net_positives) - net_positives
        gaps = np.diff(bins, prepend=-np.inf)
        split_index = np.lexsort((-gaps, added_errors))[0] if len(bins) else 0
    if split_index > 0:
        threshold = (bins[split_index - 1] + 1 + bins[split_index]) / 2
    else:
        threshold = bins.min(initial=0) - _BINS_PER_UNIT
    return QualityModel(ranker, bins, shares_below, float(threshold) / _BINS_PER_UNIT)


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_per_label: int = 10_000
) -> QualityModel:
    """Fit a ranker and its rejection threshold from `labels` (`doc_id`, `label`)."""
    with scratch_scope():
        labels = ensure_materialized(labels.select("doc_id", "label"))
        ranker = fit_ranker(docs, build_preference_pairs(labels, max_per_label))
        return fit_threshold(docs, ranker, labels=labels)


def score_quality(
    docs: DataFrame, model: QualityModel, accept_from: float = 0.3
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if accepted, else 0) and `quantile` to every document.

    The score is the sigmoid of the strength, shifted to equal `accept_from` at the model's
    threshold. It depends only on the text, and a null text is scored as an empty string.
    Long texts are not truncated, empty input produces empty output, and the added columns overwrite
    existing columns of the same name.
    """
    intercept = math.log(accept_from / (1 - accept_from)) - model.cut

    def score_batch(texts: pa.Array) -> pa.Array:
        strengths = model.ranker.strengths(texts)
        score = _sigmoid(strengths + intercept)
        predicted = (score >= accept_from).astype(np.int32)
        return to_struct_array(
            score=score, predicted=predicted, quantile=model.quantiles(strengths)
        )

    schema = "score double, predicted int, quantile double"
    return with_struct_fields(
        docs, apply_arrow_udf(score_batch, schema, text_or_empty())
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that `score_quality` accepts, with their original columns unchanged."""
    return apply_preserving_columns(
        docs, lambda df: score_quality(df, model).where("predicted = 1")
    )


def _strength_bin(ranker: Ranker) -> Column:
    strength = apply_arrow_udf(
        lambda texts: pa.array(ranker.strengths(texts)), "double", text_or_empty()
    )
    return floor(strength * _BINS_PER_UNIT)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
