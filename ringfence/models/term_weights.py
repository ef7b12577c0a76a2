"""A TF-IDF embedding model trained on the corpus, for use when no hosted model is available."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringfence.models.embedders import Embedder, hash_tokens, l2_normalize
from ringfence.sources.warehouse import Table

# Tokens are hashed into this many buckets, which caps the model at 32 MiB regardless of vocabulary size.
N_TERM_BUCKETS = 2**22
_DOC_COUNT_TERM = N_TERM_BUCKETS


class TfidfEmbedder(Embedder):
    """TF-IDF reduced to size ``dimension`` by signed feature hashing, which preserves inner products in expectation.

    Rare tokens get the highest weights, and out-of-vocabulary tokens get zero. The last component
    flags texts with no known token, which keeps them far from all other texts.
    """

    def __init__(self, table: Table):
        counts = table.read().toArrow().sort_by("term")
        terms = counts["term"].to_numpy()
        doc_freqs = counts["n_texts"].to_numpy()
        idf = np.log((doc_freqs.max(initial=0) + 1) / (doc_freqs + 0.5)).astype(
            np.float32
        )
        self.dimension = table.properties["dimension"]
        self._fingerprint = hashlib.sha256(
            terms.tobytes() + doc_freqs.tobytes()
        ).hexdigest()[:16]
        self._weights = table.spark.sparkContext.broadcast((terms, idf))

    @classmethod
    def train(
        cls, table: Table, texts: DataFrame, dimension: int = 256
    ) -> TfidfEmbedder:
        """Write the document frequencies of the single-column ``texts`` to ``table`` and return the fitted embedder."""

        def count_doc_freqs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, terms, _ = _count_terms(batch.column(0).drop_null())
                terms, doc_freqs = np.unique(terms, return_counts=True)
                terms = np.append(terms, _DOC_COUNT_TERM)
                doc_freqs = np.append(doc_freqs, len(batch))
                yield pa.record_batch({"term": terms.astype(np.int32), "n": doc_freqs})

        with table.transaction():
            counts = texts.mapInArrow(count_doc_freqs, "term int, n bigint")
            table.replace(counts.groupBy("term").agg(F.sum("n").alias("n_texts")))
            table.set_properties(dimension=dimension)
        return cls(table)

    @property
    def identity(self) -> str:
        return f"term-weights/{self._fingerprint}/{self.dimension}"

    def load(self) -> Callable[[pa.Array], np.ndarray]:
        known_terms, known_idf = self._weights.value
        idf = np.zeros(N_TERM_BUCKETS + 1, dtype=np.float32)
        idf[known_terms] = known_idf

        def embed(texts: pa.Array) -> np.ndarray:
            rows, terms, term_freqs = _count_terms(texts)
            sign_bits, buckets = np.divmod(terms, self.dimension - 1)
            signed_tfidf = (
                (1 + np.log(term_freqs)) * idf[terms] * (1 - 2 * (sign_bits % 2))
            )
            sums = np.bincount(
                rows * self.dimension + buckets,
                signed_tfidf,
                len(texts) * self.dimension,
            )
            matrix = sums.reshape(len(texts), self.dimension)
            matrix[:, -1] = ~matrix.any(axis=1)
            return l2_normalize(matrix)

        return embed


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term ID and count of each distinct term in each text."""
    tokens = hash_tokens(texts)
    row_term_keys, counts = np.unique(
        tokens.rows * N_TERM_BUCKETS + tokens.hashes % N_TERM_BUCKETS,
        return_counts=True,
    )
    return *np.divmod(row_term_keys, N_TERM_BUCKETS), counts
