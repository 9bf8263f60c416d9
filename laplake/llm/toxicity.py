"""Score toxicity with averaged subword embeddings and a linear softmax.

Each word is a bag of subwords: the word itself and its character n-grams, hashed into an embedding
table, so an unseen misspelling still shares most embeddings with the original word. The embeddings
and the softmax are trained jointly. See Joulin et al., "Bag of Tricks for Efficient Text
Classification" (2017).

A document vector is a weighted mean over the subwords of its distinct words. Out-of-vocabulary
subwords are skipped, so long benign text barely dilutes a toxic term. Subword counts are
log-scaled, which downweights the n-grams that benign words share with toxic ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, greatest, lit, log

from laplake.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    distinct,
    mix64,
    lengths_to_offsets,
    ranges,
    row_sums,
    to_struct_array,
)
from laplake.llm.documents import (
    rebatch_by_text_size,
    apply_arrow_udf,
    text_or_empty,
    with_struct_fields,
)
from laplake.llm.labels import sample_by_hash, get_texts_by_id
from laplake.llm.words import ALPHANUMERIC, split_words
from laplake.sources.scratch import materialize, scratch_scope

NGRAM_SIZES = (3, 4, 5)
# Smoothing weight given to the zero vector in each mean, so a single n-gram cannot dominate it.
_BLANK_WEIGHT = 160
_CHUNK_BYTES = 2 << 20
_WORD_START, _WORD_END = ord("<"), ord(">")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the toxicity model.

    At most `max_per_label` whole documents are sampled per label. A subword is selected if the
    G-test statistic of its presence against the label is at least `min_evidence`, up to the top
    `max_subwords`. Other subwords get no embedding, since they would only fit noise.
    """

    max_per_label: int = 4000
    max_subwords: int = 8192
    min_evidence: float = 15.0
    buckets: int = 1 << 22
    dimensions: int = 16
    epochs: int = 300
    learning_rate: float = 0.3
    decay: float = 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    """Trained parameters. `embeddings` has one row per bucket in `used`; others have none."""

    buckets: int
    used: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def hash_subwords(words: pa.Array, n_buckets: int) -> Ragged:
    """Hash each word and its character n-grams into buckets, with word boundary markers added."""
    words = words.cast(pa.string())
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
    offsets = lengths_to_offsets(lengths)
    utf32_bytes = (
        Ragged.from_binary(words).values.tobytes().decode().encode("utf-32-le")
    )
    chars = np.zeros(offsets[-1] + max(NGRAM_SIZES), np.uint64)
    chars[ranges(offsets[:-1] + 1, lengths - 2)] = np.frombuffer(utf32_bytes, "<u4")
    chars[offsets[:-1]], chars[offsets[1:] - 1] = _WORD_START, _WORD_END

    n_chars = offsets[-1]
    positions = ranges(0, lengths)
    hashes = np.zeros((n_chars, 1 + len(NGRAM_SIZES)), np.uint64)
    hashes[offsets[:-1], 0] = row_sums(
        mix64(chars[:n_chars] + (positions << 32).view(np.uint64)), offsets
    )
    rolling_hash = np.ones(n_chars, np.uint64)
    for size in range(1, max(NGRAM_SIZES) + 1):
        rolling_hash = (
            rolling_hash + chars[size - 1 : n_chars + size - 1]
        ) * GOLDEN_GAMMA
        if size in NGRAM_SIZES:
            hashes[:, 1 + NGRAM_SIZES.index(size)] = rolling_hash
    remaining_chars = np.repeat(lengths, lengths) - positions
    is_valid = np.column_stack(
        [positions == 0, *(remaining_chars >= size for size in NGRAM_SIZES)]
    )
    counts = 1 + sum((lengths - size + 1).clip(min=0) for size in NGRAM_SIZES)
    return Ragged.from_lengths(
        ((hashes[is_valid] >> 32) * n_buckets >> 32).astype(np.int32), counts
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig | None = None
) -> ToxicityModel:
    """Train on a bounded sample of the documents that have `labels` (`doc_id`, `label`).

    The two classes are weighted equally regardless of imbalance. Labels with no matching document
    are ignored. If either class is missing, training is skipped and nothing is predicted toxic.
    """
    config = config or TrainingConfig()
    labels = labels.select(
        col("doc_id").cast("long"), col("label").cast("int")
    ).dropna()
    with scratch_scope():
        doc_ids = docs.select(col("doc_id").cast("long")).distinct()
        labels = materialize(labels.distinct().join(doc_ids, "doc_id", "left_semi"))
        sampled_labels = pa.concat_tables(
            sample_by_hash(labels.where(col("label") == label), config.max_per_label)
            for label in (0, 1)
        )
        sample = docs.sparkSession.createDataFrame(sampled_labels, labels.schema)
        sample = materialize(
            get_texts_by_id(docs, sampled_labels["doc_id"]).join(
                broadcast(sample), "doc_id"
            )
        )
        used_buckets = _select_informative_subwords(
            sample, np.bincount(sampled_labels["label"], minlength=2), config
        )

        def featurize(texts: pa.Array) -> pa.Array:
            rows, frequencies = _subword_frequencies(
                texts, used_buckets, config.buckets
            )
            frequencies = Ragged(frequencies.astype(np.float32), rows.offsets)
            return to_struct_array(rows=rows.to_lists(), shares=frequencies.to_lists())

        features = apply_arrow_udf(
            featurize, "rows array<int>, shares array<float>", "text"
        ).alias("bag")
        examples = sample.select("doc_id", "label", features).select(
            "doc_id", "label", "bag.*"
        )
        examples = examples.toArrow().sort_by(
            [("doc_id", "ascending"), ("label", "ascending")]
        )
    return _train(examples, used_buckets, config)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, toxic_from: float = 0.5
) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted` (1 if >= `toxic_from`, else 0).

    The score depends only on the document's full text. Text that is null or has no words maps to
    the zero vector, so its score is determined by the softmax biases. Long texts are not
    truncated, empty input gives empty output, and columns with the same names are overwritten.
    """
    # Mean pooling and the output layer are both linear, so tasks need only one logit per subword.
    subword_logits = model.embeddings @ (model.weights[:, 1] - model.weights[:, 0])
    n_buckets = model.buckets
    used_buckets = model.used
    bias = float(model.biases[1] - model.biases[0])

    def predict(texts: pa.Array) -> pa.Array:
        rows, frequencies = _subword_frequencies(texts, used_buckets, n_buckets)
        logits = bias + row_sums(
            subword_logits[rows.values] * frequencies, rows.offsets
        )
        score = np.exp(-np.logaddexp(0, -logits))
        return to_struct_array(
            score=score, predicted=(score >= toxic_from).astype(np.int32)
        )

    return_type = "score double, predicted int"
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            predict, return_type, text_or_empty(), piece_bytes=_CHUNK_BYTES
        ),
    )


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, and the text and word indices of each distinct (text, word) pair."""
    words, offsets = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    encoded = words.to_binary().dictionary_encode()
    words = Ragged(encoded.indices.to_numpy(), offsets)
    pairs = distinct(words.row_numbers() << 32 | words.values)
    return encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF


def _subword_frequencies(
    texts: pa.Array, used_buckets: np.ndarray, n_buckets: int
) -> tuple[Ragged, np.ndarray]:
    """Return each text's embedding row indices and their normalized weights in its mean vector."""
    vocabulary, text_ids, word_ids = _distinct_words(texts)
    is_used = np.zeros(n_buckets, bool)
    is_used[used_buckets] = True
    subwords = hash_subwords(vocabulary, n_buckets)
    subwords = subwords.where(is_used[subwords.values])
    subwords = Ragged(
        np.searchsorted(used_buckets, subwords.values), subwords.offsets
    ).take(word_ids)
    pairs, counts = np.unique(
        np.repeat(text_ids, subwords.lengths) << 32 | subwords.values,
        return_counts=True,
    )
    rows = Ragged.from_rows(pairs.astype(np.int32), pairs >> 32, len(texts))
    weights = 1 + np.log(counts)
    totals = _BLANK_WEIGHT + row_sums(weights, rows.offsets)
    return rows, weights / np.repeat(totals, rows.lengths)


def _buckets_per_document(texts: pa.Array, n_buckets: int) -> np.ndarray:
    """Return the distinct subword buckets of each text, concatenated into one array."""
    vocabulary, text_ids, word_ids = _distinct_words(texts)
    subwords = hash_subwords(vocabulary, n_buckets).take(word_ids)
    return (
        distinct(np.repeat(text_ids, subwords.lengths) << 32 | subwords.values)
        & 0xFFFFFFFF
    )


def _select_informative_subwords(
    sample: DataFrame, label_counts: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Select the buckets with the highest G-test statistic against the label, sorted by bucket."""
    if not label_counts.all():
        return np.empty(0, np.int64)

    def count_doc_frequencies(batches):
        counts = np.zeros((2, config.buckets), np.int32)
        for batch in rebatch_by_text_size(batches):
            for label in (0, 1):
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                np.add.at(
                    counts[label],
                    _buckets_per_document(texts, config.buckets),
                    np.int32(1),
                )
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    def deviance(n_clean, n_toxic):
        """Return the binomial deviance (-2 * log-likelihood) of two class counts."""
        terms = [
            n * log(greatest(n, lit(1))) for n in (n_clean + n_toxic, n_clean, n_toxic)
        ]
        return 2 * (terms[0] - terms[1] - terms[2])

    clean = F.sum("clean")
    toxic = F.sum("toxic")
    totals = [lit(int(n)) for n in label_counts]
    g_statistic = (
        deviance(*totals)
        - deviance(clean, toxic)
        - deviance(totals[0] - clean, totals[1] - toxic)
    )
    top_buckets = (
        sample.mapInArrow(count_doc_frequencies, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(g_statistic.alias("evidence"))
        .where(col("evidence") >= config.min_evidence)
        .orderBy(desc("evidence"), "bucket")
        .limit(config.max_subwords)
    )
    return np.sort(top_buckets.toArrow()["bucket"].to_numpy())


def _train(
    examples: pa.Table, used_buckets: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Train the embeddings and the output layer with full-batch Adam on the cross-entropy loss."""
    embeddings = np.zeros((len(used_buckets), config.dimensions))
    weights = np.random.default_rng(0).normal(size=(config.dimensions, 2))
    biases = np.array([1.0, -1.0])
    optimizers = [
        _Adam(params, config.learning_rate) for params in (embeddings, weights, biases)
    ]
    rows = Ragged.from_lists(examples["rows"])
    frequencies = Ragged.from_lists(examples["shares"]).values
    labels = examples["label"].to_numpy()
    sample_weights = 0.5 / np.bincount(labels)[labels]

    # With two classes only the logit difference matters, so only one value per subword is pooled.
    signs = np.array([-1.0, 1.0])
    for _ in range(config.epochs if len(used_buckets) else 0):
        weight_diff = weights @ signs
        logits = row_sums(
            (embeddings @ weight_diff)[rows.values] * frequencies, rows.offsets
        )
        error = (
            np.exp(-np.logaddexp(0, -logits - biases @ signs)) - labels
        ) * sample_weights
        subword_grads = np.bincount(
            rows.values, np.repeat(error, rows.lengths) * frequencies, len(used_buckets)
        )
        gradients = (
            np.outer(subword_grads, weight_diff) + config.decay * embeddings,
            np.outer(subword_grads @ embeddings, signs) + config.decay * weights,
            error.sum() * signs,
        )
        for optimizer, gradient in zip(optimizers, gradients, strict=True):
            optimizer.descend(gradient)
    return ToxicityModel(config.buckets, used_buckets, embeddings, weights, biases)


class _Adam:
    """Adam optimizer that updates an array in place. See Kingma and Ba, "Adam" (2015)."""

    def __init__(self, values: np.ndarray, learning_rate: float):
        self.values = values
        self.rate = learning_rate
        self.steps = 0
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)

    def descend(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        scale = np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8
        self.values -= self.rate * self.mean / (1 - 0.9**self.steps) / scale
