"""A text quality classifier based on learned subword embeddings (Joulin et al., 2017).

Each text is a bag of hashed words, word bigrams and character n-grams. Their mean embedding feeds a softmax over the
labels 0 and 1. The model is trained on a bounded sample and scores every text in full without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, length, lit, xxhash64

from ringfence.llm.hashing import ngram_hashes, word_hashes
from ringfence.llm.rows import to_utf8_bytes

THRESHOLD = 0.3
# Knuth's multiplier for hashing 32-bit words.
_HASH_MULTIPLIER = np.uint32(2654435761)
# Each word adds about twenty n-grams to the bag, so a single repetition marker would have too little weight.
_MARKS_PER_REPEAT = 8
_WEIGHTS = ("embeddings", "output", "bias")


@dataclass(frozen=True)
class SubwordHasher:
    """Maps a text to indices into an embedding table with ``2 ** bits`` hash buckets and two reserved rows."""

    bits: int = 18
    shortest: int = 2
    longest: int = 4

    @property
    def n_rows(self) -> int:
        return 2**self.bits + 2

    def __call__(self, data: bytes) -> np.ndarray:
        """Return an index per word, word bigram and character n-gram, plus an end marker so that no bag is empty.

        Mean pooling cannot detect repetition, so consecutive duplicate words and repeated word trigrams add markers.
        """
        words = word_hashes(data.split())
        indices = [
            hashes >> np.uint64(64 - self.bits)
            for hashes in (words, ngram_hashes(words, 2))
        ]
        code_points = np.frombuffer(
            f" {data.decode(errors='replace')} ".encode("utf-32-le"), np.uint32
        )
        char_ngrams = code_points * _HASH_MULTIPLIER
        for size in range(1, self.longest + 1):
            if size >= self.shortest:
                indices.append(char_ngrams >> np.uint32(32 - self.bits))
            char_ngrams = (char_ngrams[:-1] ^ code_points[size:]) * _HASH_MULTIPLIER
        trigrams = np.sort(ngram_hashes(words, 3))
        n_repeats = sum(
            np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in (words, trigrams)
        )
        indices += [
            np.full(_MARKS_PER_REPEAT * n_repeats, self.n_rows - 2),
            [self.n_rows - 1],
        ]
        return np.concatenate(indices, dtype=np.int32, casting="unsafe")


@dataclass(frozen=True)
class QualityModel:
    subwords: SubwordHasher
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text_col: str = "text") -> Column:
        """Return the probability of label 1 for the full text. Null text is scored as empty."""
        # Mean pooling and the output layer are both linear, so tasks need only each embedding's log-odds contribution.
        feature_log_odds = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        subwords = self.subwords
        intercept = float(self.bias[1] - self.bias[0])

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            log_odds = np.array(
                [
                    feature_log_odds.take(subwords(data.as_py())).mean(dtype=np.float64)
                    for data in texts
                ]
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds - intercept)))

        return quality_score(to_utf8_bytes(text_col))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 16 * 2**20,
    seed: int = 0,
    **options,
) -> QualityModel:
    """Train a model on ``labels``, which has ``doc_id`` and a ``label`` of 0 or 1. ``options`` are passed to ``fit``.

    Training uses a seeded sample of untruncated texts, limited to ``max_rows`` rows and ``max_bytes`` in total.
    Texts larger than ``max_bytes // 16`` are skipped. Non-binary labels, null ids and conflicting labels are
    ignored, and rows are deduplicated. If there are no labels, every text scores 0.5.
    """
    is_binary = col("label").isin(0, 1)
    consistent_labels = (
        labels.filter(is_binary)
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(is_binary)
    )
    sample_key = xxhash64(lit(seed), "doc_id")
    sampled_labels = (
        consistent_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_rows)
    )
    texts = docs.select("doc_id", to_utf8_bytes().alias("data")).join(
        broadcast(sampled_labels), "doc_id"
    )
    eligible_texts = (
        texts.filter(length("data") <= max_bytes // 16)
        .distinct()
        .orderBy(sample_key, "data")
        .limit(max_rows)
    )
    cumulative_bytes = F.sum(length("data")).over(Window.orderBy(sample_key, "data"))
    sample = eligible_texts.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= max_bytes
    )

    def fit_sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [row for batch in batches for row in batch.to_pylist()]
        model = fit(
            [row["data"] for row in examples],
            [int(row["label"]) for row in examples],
            seed=seed,
            **options,
        )
        yield pa.record_batch(
            {name: [getattr(model, name).ravel()] for name in _WEIGHTS}
        )

    # The sample's n-grams use far more memory than the model, so train in a single task and collect only the weights.
    schema = ", ".join(f"{name} array<float>" for name in _WEIGHTS)
    weights_table = sample.coalesce(1).mapInArrow(fit_sample, schema).toArrow()
    if not len(weights_table):
        return fit([], [], seed=seed, **options)
    embeddings, output, bias = (
        column[0].values.to_numpy() for column in weights_table.columns
    )
    subwords = options.get("subwords", SubwordHasher())
    return QualityModel(
        subwords, embeddings.reshape(subwords.n_rows, -1), output.reshape(-1, 2), bias
    )


def fit(
    texts: Sequence[bytes],
    labels: Sequence[int],
    subwords: SubwordHasher = SubwordHasher(),
    dimension: int = 8,
    epochs: int = 5,
    rate: float = 0.2,
    seed: int = 0,
) -> QualityModel:
    """Fit a model by per-example SGD with cross-entropy loss, decaying the learning ``rate`` linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((subwords.n_rows, dimension), np.float32)
    output = rng.normal(0, dimension**-0.5, (dimension, 2)).astype(np.float32)
    bias = np.log(np.bincount(np.array(labels, np.int64), minlength=2) + 1).astype(
        np.float32
    )
    bags = [_compute_bag_weights(subwords(data)) for data in texts]
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example_idx in enumerate(order):
        indices, weights = bags[example_idx]
        vectors = embeddings.take(indices, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example_idx]] -= 1
        error *= rate * (1 - step / len(order))
        # Scale the update so that the change in the mean embedding is independent of text length.
        embeddings[indices] = vectors - np.outer(
            weights / (weights @ weights), output @ error
        )
        output -= np.outer(hidden, error) / dimension
    return QualityModel(subwords, embeddings, output, bias)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``."""
    return docs.filter(model.score() >= threshold)


def _compute_bag_weights(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique embedding indices and their relative frequencies."""
    unique_indices, counts = np.unique(indices, return_counts=True)
    return unique_indices, (counts / len(indices)).astype(np.float32)
