"""Embedding models that convert text columns to vectors."""

from __future__ import annotations

import hashlib
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, size, struct

from ringfence.functions.batches import slice_by_bytes
from ringfence.functions.text import tokenize
from ringfence.functions.vectors import matrix_to_list_array, squared_norms

_TOKEN = re.compile(r"[^\W_]+")
# Limit the batch size, since tokens use over ten times as much memory as the source text.
_TEXT_BYTES_PER_BATCH = 4 * 2**20


class Embedder(ABC):
    """Base class for models that map texts to vectors of size ``dimension``."""

    dimension: int
    # Number of commits used to write vectors during an index build. A rerun resumes after the last commit.
    build_steps = 1

    @property
    @abstractmethod
    def identity(self) -> str:
        """The model identifier. Vectors are comparable only if their models have the same identity."""

    @abstractmethod
    def load(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that maps non-null texts to a matrix with one row per text. Called once per task."""

    def embed(self, text: Column | str) -> Column:
        """Embed each text as an ``array<double>``. Null texts return null and are never passed to the model."""

        def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = self.load()
            for texts in batches:
                is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
                expected_shape = (int(is_valid.sum()), self.dimension)
                matrix = np.asarray(
                    (
                        model(texts.drop_null())
                        if is_valid.any()
                        else np.empty(expected_shape)
                    ),
                    dtype=float,
                )
                if matrix.shape != expected_shape or not np.isfinite(matrix).all():
                    raise ValueError(
                        f"{self.identity} must return finite numbers in shape {expected_shape}"
                    )
                yield matrix_to_list_array(matrix).take(
                    pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
                )

        return arrow_udf(embed_batches, "array<double>")(text)

    def count_and_embed(self, text: str) -> Column:
        """Return a struct of ``n_tokens`` and ``embedding`` for each non-null text."""
        return struct(
            size(tokenize(text)).cast("bigint").alias("n_tokens"),
            self.embed(text).alias("embedding"),
        )


@dataclass(frozen=True)
class HashedWords(Embedder):
    """Offline stub using feature hashing: L2-normalized token counts per hash bucket (Weinberger et al., 2009)."""

    dimension: int = 64

    @property
    def identity(self) -> str:
        return f"hashed-words/{self.dimension}"

    def load(self) -> Callable[[pa.Array], np.ndarray]:
        return lambda texts: l2_normalize(self._count_by_slot(texts).astype(float))

    def count_and_embed(self, text: str) -> Column:
        """Compute the token count and embedding in one pass, since the bucket counts sum to the token count."""

        def count_and_embed_batch(texts: pa.Array) -> pa.Array:
            counts = self._count_by_slot(texts)
            fields = [
                counts.sum(axis=1),
                matrix_to_list_array(l2_normalize(counts.astype(float))),
            ]
            return pa.StructArray.from_arrays(fields, ["n_tokens", "embedding"])

        return arrow_udf(
            count_and_embed_batch, "struct<n_tokens: bigint, embedding: array<double>>"
        )(text)

    def _count_by_slot(self, texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [
                self._count_slice(batch)
                for batch in slice_by_bytes(texts, _TEXT_BYTES_PER_BATCH)
            ]
        )

    def _count_slice(self, texts: pa.Array) -> np.ndarray:
        tokens = hash_tokens(texts)
        flat_indices = tokens.rows * self.dimension + tokens.hashes % self.dimension
        return np.bincount(flat_indices, minlength=len(texts) * self.dimension).reshape(
            len(texts), self.dimension
        )


class TokenHashes(NamedTuple):
    """One entry per token occurrence: the row index of its text and the first 32 bits of its MD5 hash."""

    rows: np.ndarray
    hashes: np.ndarray


def hash_tokens(texts: pa.Array) -> TokenHashes:
    """Hash a batch's tokens, as defined by ``functions.text.tokenize``. Each distinct word is processed once."""
    words = pc.ascii_split_whitespace(texts)
    encoded_words = words.flatten().dictionary_encode()
    lowercase_words = map(
        str.lower, encoded_words.dictionary.to_numpy(zero_copy_only=False)
    )
    token_lists = [
        [word] if word.isalnum() else _TOKEN.findall(word) for word in lowercase_words
    ]
    word_tokens = pa.array(token_lists, pa.list_(pa.binary()))
    vocabulary = word_tokens.flatten().dictionary_encode()
    digests = [
        hashlib.md5(token).digest()[:4]
        for token in vocabulary.dictionary.to_numpy(zero_copy_only=False)
    ]
    hashes = np.frombuffer(b"".join(digests), ">u4").astype(np.int64)
    word_hashes = pa.ListArray.from_arrays(
        word_tokens.offsets, hashes[vocabulary.indices.to_numpy()]
    )
    occurrences = word_hashes.take(encoded_words.indices)
    rows = pc.list_parent_indices(words).take(pc.list_parent_indices(occurrences))
    return TokenHashes(rows.to_numpy(), occurrences.flatten().to_numpy())


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are left unchanged."""
    norms = np.sqrt(squared_norms(matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]
