"""Cluster near-duplicate documents using MinHash LSH with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

Each document gets several *half keys* of a few minhashes each, and every pair of half keys is the key of one LSH table.
With the defaults, 66 minhashes produce 231 tables of six minhashes, where standard banding would need 1,386.

Documents that share a bucket are candidates, and each match is verified on the full shingle sets. To avoid all-pairs
comparison, identical sets are deduplicated first and each member is compared with its bucket's lowest id. Only members
left outside the bucket's largest group (counted by ``n_strays``) are then compared with the others. Buckets with many
such members, e.g. due to a shared passage, are first split by prefix filtering. No match within a bucket is lost.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    max_by,
    sort_array,
    struct,
    xxhash64,
)

from ringfence.llm.hashing import combine_hashes, ngram_hashes, word_hashes
from ringfence.llm.rows import KEY, key_columns, to_utf8_bytes, exclude_docs
from ringfence.operators.graphs import connected_components
from ringfence.operators.joins import skew_aware_join
from ringfence.session import materialize, materialize_step, task_count

_PARITY_WORDS = 16
_SHINGLES_PER_BLOCK = 2048


@dataclass(frozen=True)
class Banding:
    """LSH settings: ``half_keys`` groups of ``minhashes`` each. Raise both on larger corpora to limit false positives."""

    half_keys: int = 22
    minhashes: int = 3
    seed: int = 0

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a bucket (two or more half keys)."""
        p_match = similarity**self.minhashes
        return (
            1
            - (1 - p_match) ** self.half_keys
            - self.half_keys * p_match * (1 - p_match) ** (self.half_keys - 1)
        )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = Banding(),
    max_strays: int = 64,
) -> DataFrame:
    """Return each row's ``KEY``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct
    n-grams of ``shingle_words`` words; shorter texts form a single shingle. Sets match if their Jaccard
    similarity is at least ``threshold``. ``component_id`` is the minimum id in each connected component
    of matches, and rows with that id are kept. Rows with no words or a null id never match and are always
    kept. Rows that share an id are treated as one document with the union of their matches.
    Buckets with more than ``max_strays`` members outside their largest group are split by an exact prefix
    filter, which affects cost but loses no matches.
    """
    if (
        shingle_words < 1
        or not 0 < threshold <= 1
        or banding.half_keys < 2
        or banding.minhashes < 1
    ):
        raise ValueError(
            "Needs a word per shingle, a threshold in (0, 1] and two half keys of a minhash each"
        )
    verifier = _JaccardVerifier(
        shingle_words, Fraction(threshold).limit_denominator(10_000)
    )
    texts = docs.select(
        *key_columns(), col("doc_id").cast("bigint"), to_utf8_bytes().alias("data")
    )
    with_sketch = texts.withColumn(
        "sketch", _compute_sketch(col("data"), shingle_words, banding)
    )
    sketches = materialize(with_sketch.select(*KEY, "doc_id", "sketch.*"))
    components = materialize_step(
        docs.sparkSession,
        lambda: _find_duplicate_components(texts, sketches, verifier, max_strays),
    )
    return skew_aware_join(sketches, components, "doc_id", "left").selectExpr(
        *KEY,
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component = doc_id, true) AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs``, keeping one document per component found by ``find_near_duplicates``."""
    return exclude_docs(
        docs,
        materialize(
            find_near_duplicates(docs, **options).filter("NOT kept").select(KEY)
        ),
    )


@dataclass(frozen=True)
class _JaccardVerifier:
    shingle_words: int
    threshold: Fraction

    def possible(self) -> Column:
        """Return the size and parity bitmap filter that every matching pair passes (Sandes et al., 2020).

        Each shingle flips one parity bit, so the Hamming distance is a lower bound on the number of differing shingles.
        """
        num, denom = self.threshold.as_integer_ratio()
        hamming_sql = " + ".join(
            f"bit_count(parity[{i}] ^ other_parity[{i}])" for i in range(_PARITY_WORDS)
        )
        return expr(
            f"""{denom} * least(n_shingles, other_shingles) >= {num} * greatest(n_shingles, other_shingles)
                AND {denom + num} * ({hamming_sql}) <= {denom - num} * (n_shingles + other_shingles)"""
        )

    def prefixes(self, texts: DataFrame) -> DataFrame:
        """Return the prefix (rarest shingles) per ``doc_id`` as ``bucket``; ``leading`` flags the shorter index prefix.

        The rarest shingle shared by two matching sets is in both prefixes, and in the index prefix of the smaller
        set (Xiao et al., 2008). Passages common to many ``texts`` sort last, so they fall outside the prefixes.
        """
        size, (num, denom) = self.shingle_words, self.threshold.as_integer_ratio()

        @arrow_udf("array<bigint>")
        def hash_shingles(batch: pa.Array) -> pa.Array:
            hashes = [
                _shingle_hashes(data.as_py(), size).view(np.int64) for data in batch
            ]
            return pa.array(hashes, pa.list_(pa.int64()))

        shingle_sets = texts.select(
            "doc_id",
            xxhash64("data").alias("variant"),
            hash_shingles("data").alias("shingles"),
        )
        with_size = shingle_sets.withColumn(
            "n_shingles", F.size("shingles").cast("bigint")
        )
        entries = with_size.select(
            "doc_id", "variant", "n_shingles", explode("shingles").alias("bucket")
        )
        shared_shingles = materialize(
            entries.groupBy("bucket").count().filter("count > 1")
        )
        frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
            desc("count"), "bucket"
        )
        ranked = skew_aware_join(entries, shared_shingles, "bucket").withColumn(
            "n_left", dense_rank().over(frequency_window)
        )
        return ranked.filter(f"{denom}L * n_left >= {num} * n_shingles").selectExpr(
            "doc_id",
            "bucket",
            f"{denom + num}L * n_left >= {2 * num} * n_shingles AS leading",
        )

    def confirmed(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the ``pairs`` (``doc_id``, ``other``) whose full, unhashed shingle sets meet the Jaccard threshold."""
        size = self.shingle_words
        threshold = self.threshold

        @arrow_udf("boolean")
        def meets_threshold(left: pa.Array, right: pa.Array) -> pa.Array:
            get_shingles = lru_cache(2)(_shingle_set)
            results = []
            for pair in zip(left, right):
                a, b = (get_shingles(data.as_py(), size) for data in pair)
                overlap = len(a & b)
                results.append(
                    overlap > 0 and overlap >= threshold * (len(a) + len(b) - overlap)
                )
            return pa.array(results, pa.bool_())

        text_pairs = skew_aware_join(
            skew_aware_join(pairs, texts, "doc_id"),
            texts.toDF("other", "other_data"),
            "other",
        )
        return text_pairs.filter(meets_threshold("data", "other_data")).select(
            "doc_id", "other"
        )


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, verifier: _JaccardVerifier, max_strays: int
) -> DataFrame:
    """Map each matched ``doc_id`` to ``component``, the minimum id in its connected component."""
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").drop(*KEY)
    canonical_ids = valid_sketches.groupBy("set_hash").agg(
        F.min("doc_id").alias("other")
    )
    with_canonical = materialize(
        skew_aware_join(valid_sketches, canonical_ids, "set_hash")
        .drop("set_hash")
        .distinct()
    )
    exact_duplicates = with_canonical.filter("doc_id != other")
    unique_sketches = with_canonical.filter("doc_id = other").drop("other")

    members = materialize_step(
        unique_sketches.sparkSession, lambda: _assign_lsh_buckets(unique_sketches)
    )
    candidate_ids = materialize(members.select("doc_id").distinct()).hint(
        "shuffle_hash"
    )
    texts = materialize(
        texts.select("doc_id", "data").join(candidate_ids, "doc_id", "left_semi")
    )
    bitmaps = unique_sketches.select("doc_id", "n_shingles", "parity")

    initial_pairs = (
        members.filter("doc_id != other").select("doc_id", "other").distinct()
    )
    filtered_pairs = skew_aware_join(
        skew_aware_join(initial_pairs, bitmaps, "doc_id"),
        _rename_as_other(bitmaps),
        "other",
        where=verifier.possible(),
    )
    edges = verifier.confirmed(filtered_pairs.select("doc_id", "other"), texts)
    groups = connected_components(edges).toDF("doc_id", "group")
    cross_group_pairs = materialize_step(
        unique_sketches.sparkSession,
        lambda: _find_cross_group_candidates(
            members, groups, bitmaps, texts, verifier, max_strays
        ),
    )
    cross_group_edges = verifier.confirmed(cross_group_pairs, texts)

    components = connected_components(
        exact_duplicates.select("doc_id", "other")
        .union(groups)
        .union(cross_group_edges)
    ).toDF("doc_id", "group")
    return skew_aware_join(
        components,
        components.groupBy("group").agg(F.min("doc_id").alias("component")),
        "group",
    ).drop("group")


def _assign_lsh_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``doc_id`` for buckets with multiple members, with the bucket's minimum id as ``other``.

    A half key unique to one set cannot be part of a shared table key, so only shared half keys are paired.
    """
    half_keys = sketches.select(
        "doc_id", F.hash("halves").alias("variant"), explode("halves").alias("half")
    )
    sorted_keys = sort_array(collect_set("half"))
    shared_keys = (
        _filter_shared_keys(half_keys, "half")
        .groupBy("doc_id", "variant")
        .agg(sorted_keys.alias("halves"))
    )
    # Repartition explicitly because AQE cannot anticipate the fan-out of the explode below.
    repartitioned = materialize(shared_keys.filter("size(halves) > 1")).repartition(
        task_count(sketches.sparkSession)
    )
    key_pairs = repartitioned.selectExpr(
        "*", "posexplode(halves) AS (place, first)"
    ).selectExpr(
        "doc_id", "first", "explode(slice(halves, place + 2, size(halves))) AS second"
    )
    return _filter_shared_keys(
        key_pairs.select("doc_id", xxhash64("first", "second").alias("bucket")),
        "bucket",
    )


def _filter_shared_keys(entries: DataFrame, key: str) -> DataFrame:
    """Keep entries whose ``key`` occurs more than once, adding that key's minimum ``doc_id`` as ``other``."""
    key_stats = entries.groupBy(key).agg(
        F.min("doc_id").alias("other"), count("*").alias("n_entries")
    )
    return skew_aware_join(
        entries,
        materialize(key_stats.filter("n_entries > 1").drop("n_entries")).hint(
            "shuffle_hash"
        ),
        key,
    )


def _find_cross_group_candidates(
    members: DataFrame,
    groups: DataFrame,
    bitmaps: DataFrame,
    texts: DataFrame,
    verifier: _JaccardVerifier,
    max_strays: int,
) -> DataFrame:
    """Return candidate pairs (``doc_id``, ``other``) that share a bucket but belong to different groups."""

    def generate_pairs(left_entries: DataFrame, right_entries: DataFrame) -> DataFrame:
        left = skew_aware_join(
            left_entries.filter("group != largest"), bitmaps, "doc_id"
        )
        right = _rename_as_other(
            skew_aware_join(
                right_entries.select("bucket", "doc_id", "group"), bitmaps, "doc_id"
            )
        )
        is_canonical_order = expr("other_group = largest OR other_group < group")
        return skew_aware_join(
            left, right, "bucket", where=is_canonical_order & verifier.possible()
        ).select("doc_id", "other")

    buckets = _find_multi_group_buckets(members.drop("other"), groups)
    is_oversized = col("n_strays") > max_strays
    pairs = generate_pairs(buckets.filter(~is_oversized), buckets.filter(~is_oversized))
    oversized_members = buckets.filter(is_oversized).select("doc_id")
    if not oversized_members.isEmpty():
        member_texts = materialize(
            skew_aware_join(
                texts, materialize(oversized_members.distinct()), "doc_id", "left_semi"
            ).distinct()
        )
        prefixes = materialize(verifier.prefixes(member_texts))
        in_index_prefix = col("leading")
        prefix_matches = skew_aware_join(
            prefixes,
            prefixes.filter(in_index_prefix).select("bucket").distinct(),
            "bucket",
            "left_semi",
        )
        prefix_buckets = _find_multi_group_buckets(materialize(prefix_matches), groups)
        pairs = pairs.union(
            generate_pairs(prefix_buckets.filter(in_index_prefix), prefix_buckets)
        )
        pairs = pairs.union(
            generate_pairs(
                prefix_buckets.filter(~in_index_prefix),
                prefix_buckets.filter(in_index_prefix),
            )
        )
    return pairs.distinct()


def _find_multi_group_buckets(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the entries of buckets that span multiple groups.

    Adds each entry's ``group``, the bucket's ``largest`` group, and the number of entries outside it (``n_strays``).
    """
    with_group = skew_aware_join(entries, groups, "doc_id", "left").withColumn(
        "group", coalesce("group", "doc_id")
    )
    group_sizes = with_group.groupBy("bucket", "group").count()
    n_outside_largest = (F.sum("count") - F.max("count")).alias("n_strays")
    bucket_stats = group_sizes.groupBy("bucket").agg(
        max_by("group", struct("count", "group")).alias("largest"), n_outside_largest
    )
    return materialize(
        skew_aware_join(with_group, bucket_stats.filter("n_strays > 0"), "bucket")
    )


def _rename_as_other(df: DataFrame) -> DataFrame:
    column_mapping = {
        "doc_id": "other",
        "n_shingles": "other_shingles",
        "parity": "other_parity",
        "group": "other_group",
    }
    return df.withColumnsRenamed(column_mapping)


def _shingle_set(data: bytes, size: int) -> set[tuple[bytes, ...]]:
    words = data.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))


def _shingle_hashes(data: bytes, size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's shingles."""
    words = word_hashes(data.lower().split())
    shingles = np.sort(ngram_hashes(words, min(size, len(words))))
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def _compute_sketch(data: Column, shingle_words: int, banding: Banding) -> Column:
    """Compute the size, 128-bit hash, half keys and parity bitmap of a text's shingle set."""
    n_hashes = banding.half_keys * banding.minhashes
    multipliers = np.random.default_rng(banding.seed).integers(
        0, 2**64, (n_hashes, 1), np.uint64
    ) | np.uint64(1)

    def sketch_text(text: bytes) -> tuple[int, bytes, np.ndarray, np.ndarray]:
        shingles = _shingle_hashes(text, shingle_words)
        signature = np.full(n_hashes, 2**64 - 1, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_BLOCK):
            np.minimum(
                signature,
                (multipliers * shingles[start : start + _SHINGLES_PER_BLOCK]).min(
                    axis=1
                ),
                out=signature,
            )
        bit_positions = (shingles >> np.uint64(32)).view(np.int64) % (
            64 * _PARITY_WORDS
        )
        parity = np.packbits(
            np.bincount(bit_positions, minlength=64 * _PARITY_WORDS) & 1
        ).view(np.int64)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            signature,
            parity,
        )

    @arrow_udf(
        "n_shingles bigint, set_hash binary, halves array<bigint>, parity array<bigint>"
    )
    def sketch_batch(texts: pa.Array) -> pa.Array:
        sizes, hashes, signatures, parities = zip(
            *(sketch_text(text.as_py()) for text in texts)
        )
        half_keys = np.arange(banding.half_keys, dtype=np.uint64)
        for minhash in np.split(np.stack(signatures), banding.minhashes, axis=1):
            half_keys = combine_hashes(minhash, half_keys)
        columns = (sizes, hashes, list(half_keys.view(np.int64)), parities)
        return pa.StructArray.from_arrays(
            list(map(pa.array, columns)), ["n_shingles", "set_hash", "halves", "parity"]
        )

    return sketch_batch(data)
