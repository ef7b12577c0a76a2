"""Remove long repeated byte strings, found by prefix doubling over a sparse suffix array.

One row per byte would inflate the corpus roughly a hundredfold in each pass, so only *anchored* suffixes are ranked.
Each window of ``min_bytes`` bytes is anchored at the start of its *seed*: its minimizer, the half-length substring with
the smallest fingerprint. Equal windows thus have equal seeds, and about one position in ``min_bytes / 4`` is an anchor.

1. Anchored suffixes are ranked by their seeds.
2. Spark pairs each rank with the rank of the suffix one step ahead and ranks the pairs, which doubles the step
   (Manber and Myers, 1993). Unique suffixes are discarded (Dementiev et al., 2008), and iteration stops when every
   shared prefix is at least ``min_bytes`` long. Those prefixes are repeats.
3. A repeat may extend slightly beyond its outermost anchors. The few windows that have a duplicate seed but are not
   covered by those prefixes are compared individually, which makes the result byte-exact.

Seeds and windows are compared by 64-bit fingerprints, and a false positive requires several simultaneous collisions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from ringfence.llm.hashing import substring_hashes
from ringfence.llm.rows import (
    KEY,
    join_doc_results,
    key_columns,
    map_batches,
    unpack_doc,
    to_utf8_bytes,
)
from ringfence.operators.joins import skew_aware_join
from ringfence.session import materialize, materialize_step

_KEY_SCHEMA = "key_id bigint, key_hash bigint"
# Long texts are anchored in slices of _SLICE windows, so positions fit in the low bits of a fingerprint.
_SLICE = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)
_CONTEXTS_PER_BLOCK = 1024


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, skew_threshold: int = 1024
) -> DataFrame:
    """Return ``docs`` with the ``spans`` from ``find_repeated_spans`` and the remaining bytes in ``kept``.

    ``kept`` is binary because a repeat may end inside a multi-byte character. Null text is treated as empty.
    """
    spans = find_repeated_spans(docs, min_bytes, skew_threshold)
    spans_by_doc = spans.groupBy(KEY).agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )
    joined = join_doc_results(docs, spans_by_doc).withColumn(
        "spans", expr("coalesce(spans, array())")
    )
    return unpack_doc(
        joined,
        spans=col("spans"),
        kept=arrow_udf(_remove_spans, "binary")(to_utf8_bytes("doc.text"), "spans"),
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, skew_threshold: int = 1024
) -> DataFrame:
    """Return the maximal ``[start, stop)`` spans of repeated UTF-8 bytes for each document ``KEY``.

    A byte is repeated if it lies in a substring of ``min_bytes`` that also occurs elsewhere, in the same
    text or another. All occurrences are reported, including the first, so duplicate rows match in full.
    Boundary checks are salted for seeds with over ``skew_threshold`` occurrences; this does not affect the result.
    """
    if not 2 <= min_bytes <= _SLICE:
        raise ValueError(f"min_bytes must be between 2 and {_SLICE}")
    spark = docs.sparkSession
    texts = docs.select(*key_columns(), to_utf8_bytes().alias("data"))

    def compute_spans() -> DataFrame:
        seeds = materialize_step(spark, lambda: _find_duplicate_seeds(texts, min_bytes))
        prefix_spans = materialize_step(
            spark, lambda: _merged(_run_prefix_doubling(seeds, min_bytes))
        )
        return _merged(
            prefix_spans.unionByName(
                _find_boundary_spans(
                    texts,
                    _find_boundary_seeds(seeds, prefix_spans),
                    min_bytes,
                    skew_threshold,
                )
            )
        )

    return materialize_step(spark, compute_spans)


def _seed_bytes(min_bytes: int) -> int:
    """Return the seed length: just over half a window, so that the seeds of consecutive anchors leave no gap."""
    return min_bytes // 2 + 1


def _find_duplicate_seeds(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the anchored suffixes whose seed occurs more than once, with the occurrence count in ``copies``."""
    schema = f"{_KEY_SCHEMA}, start int, rank bigint, step int, before int, after int"
    suffixes = materialize(
        map_batches(texts, partial(_anchor_batch, min_bytes), schema)
    )
    duplicate_seeds = (
        suffixes.groupBy("rank").agg(count("*").alias("copies")).filter("copies > 1")
    )
    return skew_aware_join(suffixes, duplicate_seeds.hint("shuffle_hash"), "rank")


def _run_prefix_doubling(seeds: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``start`` and ``stop`` of prefixes of at least ``min_bytes`` that are shared by multiple suffixes.

    Suffixes of equal ``rank`` share their first ``length`` bytes, which extend to the suffix ``step`` bytes ahead.
    """
    tied = seeds.select(
        *KEY, "start", "rank", "step", lit(_seed_bytes(min_bytes)).alias("length")
    )
    while not tied.filter(col("length") < min_bytes).isEmpty():
        tied = materialize_step(seeds.sparkSession, partial(_rerank, tied))
    return tied.select(*KEY, "start", expr("start + length AS stop"))


def _rerank(tied: DataFrame) -> DataFrame:
    """Run one prefix-doubling pass: sort the rank pairs that occur more than once and assign new ranks in order."""
    join_keys = [*KEY, "next"]
    pair_cols = ["rank", "step", "next_rank"]
    next_suffixes = tied.selectExpr(
        *KEY,
        "start AS next",
        *(f"{name} AS next_{name}" for name in ("rank", "step", "length")),
    )
    suffixes = (
        tied.filter("step > 0").withColumn("next", expr("start + step")).drop("length")
    )
    pairs = materialize(
        suffixes.join(
            next_suffixes.dropDuplicates(join_keys).hint("shuffle_hash"), join_keys
        ).drop("next")
    )
    duplicate_pairs = (
        pairs.groupBy(pair_cols).count().filter("count > 1").orderBy(pair_cols)
    )
    ranks = materialize(
        duplicate_pairs.select(
            *pair_cols, monotonically_increasing_id().alias("new_rank")
        )
    )
    return skew_aware_join(pairs, ranks.hint("shuffle_hash"), pair_cols).selectExpr(
        *KEY,
        "start",
        "new_rank AS rank",
        "if(next_step > 0, step + next_step, 0) AS step",
        "step + next_length AS length",
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy(KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = spans.withColumn("opens", col("start") > prev_max_stop).withColumn(
        "run", count_if("opens").over(doc_window)
    )
    return (
        with_run_ids.groupBy(*KEY, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )


def _find_boundary_seeds(seeds: DataFrame, prefix_spans: DataFrame) -> DataFrame:
    """Return all occurrences of seeds with a window not covered by ``prefix_spans``, and the span of their windows."""
    contexts = seeds.selectExpr(
        *KEY, "start - before AS start", "start + after AS stop", "rank", "copies"
    )
    events = contexts.drop("copies").unionByName(
        prefix_spans.withColumnRenamed("stop", "tie_stop"), allowMissingColumns=True
    )
    max_prefix_stop = F.max("tie_stop").over(Window.partitionBy(KEY).orderBy("start"))
    uncovered_seeds = (
        events.withColumn("reach", max_prefix_stop)
        .filter("stop > coalesce(reach, 0)")
        .select("rank")
        .distinct()
    )
    return skew_aware_join(
        contexts, uncovered_seeds.hint("shuffle_hash"), "rank", "left_semi"
    )


def _find_boundary_spans(
    texts: DataFrame, contexts: DataFrame, min_bytes: int, skew_threshold: int
) -> DataFrame:
    """Return the spans of the repeated windows within ``contexts``."""

    def compare_in_blocks() -> DataFrame:
        context = struct(
            "start", "stop", "rank", ceil(col("copies") / skew_threshold).alias("parts")
        )
        contexts_by_doc = materialize(
            contexts.groupBy(KEY).agg(collect_set(context).alias("wanted"))
        ).hint("shuffle_hash")
        schema = f"{_KEY_SCHEMA}, start int, rank bigint, parts bigint, data binary"
        context_bytes = texts.join(contexts_by_doc, KEY).mapInArrow(
            _extract_contexts, schema
        )
        salted = context_bytes.repartition(
            "rank", pmod(xxhash64(*KEY, "start"), "parts")
        ).sortWithinPartitions("rank")
        schema = f"{_KEY_SCHEMA}, start int, stop int, rank bigint, window bigint"
        return salted.mapInArrow(
            lambda batches: (
                _find_repeats_in_block(block, min_bytes)
                for block in _split_context_blocks(batches)
            ),
            schema,
        )

    block_results = materialize_step(texts.sparkSession, compare_in_blocks)
    candidates = block_results.filter("window IS NOT NULL")
    duplicate_windows = candidates.groupBy("rank", "window").count().filter("count > 1")
    cross_block_matches = skew_aware_join(
        candidates,
        duplicate_windows.hint("shuffle_hash"),
        ["rank", "window"],
        "left_semi",
    )
    return (
        block_results.filter("window IS NULL")
        .unionByName(cross_block_matches)
        .select(*KEY, "start", "stop")
    )


def _anchor_batch(min_bytes: int, texts: pa.RecordBatch) -> pa.RecordBatch:
    anchors_by_doc = [
        _select_anchors(text.as_py(), min_bytes) for text in texts["data"]
    ]
    suffixes = texts.select(KEY).take(
        np.repeat(
            np.arange(len(texts)), [anchors.shape[1] for anchors in anchors_by_doc]
        )
    )
    for name, values in zip(
        ("start", "rank", "step", "before", "after"),
        np.concatenate(anchors_by_doc, axis=1),
    ):
        suffixes = suffixes.append_column(
            name, pa.array(values, pa.int64() if name == "rank" else pa.int32())
        )
    return suffixes


def _select_anchors(data: bytes, min_bytes: int) -> np.ndarray:
    """Return a column per anchor: position, seed hash, step to the last anchor the seed reaches, and window extents."""
    seed_bytes = _seed_bytes(min_bytes)
    n_windows = len(data) - min_bytes + 1
    if n_windows < 1:
        return np.empty((5, 0), np.int64)
    slices, prev_anchor = [], -1
    for offset in range(0, n_windows, _SLICE):
        seed_hashes = substring_hashes(
            data[offset : offset + _SLICE + min_bytes - 1], seed_bytes
        )
        anchors = _sliding_argmin(seed_hashes, min_bytes - seed_bytes + 1)
        first_windows = np.flatnonzero(
            anchors != np.append(prev_anchor - offset, anchors[:-1])
        )
        slices.append(
            (
                first_windows + offset,
                anchors[first_windows] + offset,
                seed_hashes[anchors[first_windows]].view(np.int64),
            )
        )
        prev_anchor = anchors[-1] + offset
    first_windows, starts, ranks = np.concatenate(slices, axis=1)
    steps = starts[starts.searchsorted(starts + seed_bytes, "right") - 1] - starts
    stops = np.append(first_windows[1:], n_windows) - 1 + min_bytes
    return np.array([starts, ranks, steps, starts - first_windows, stops - starts])


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the first minimum in each sliding window of ``width`` hashes, comparing only high bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & _POSITION_MASK).view(np.int64)


def _extract_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode the ``wanted`` column into one row per context, with the context's bytes in ``data``."""
    for batch in batches:
        texts, contexts_by_doc = batch["data"].to_pylist(), batch["wanted"]
        all_doc_indices = pc.list_parent_indices(contexts_by_doc)
        all_contexts = pa.RecordBatch.from_struct_array(contexts_by_doc.flatten())
        for offset in range(0, len(all_contexts), _SLICE):
            doc_indices, contexts = all_doc_indices.slice(
                offset, _SLICE
            ), all_contexts.slice(offset, _SLICE)
            byte_ranges = zip(
                *(
                    column.to_numpy().tolist()
                    for column in (doc_indices, contexts["start"], contexts["stop"])
                )
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(doc_indices) for name in KEY},
                    **{name: contexts[name] for name in ("start", "rank", "parts")},
                    "data": pa.array(
                        [
                            texts[doc_idx][start:stop]
                            for doc_idx, start, stop in byte_ranges
                        ],
                        pa.binary(),
                    ),
                }
            )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(data: bytes, doc_spans: list[dict[str, int]]) -> bytes:
        boundaries = [
            0,
            *(offset for span in doc_spans for offset in span.values()),
            len(data),
        ]
        return b"".join(data[start:stop] for start, stop in batched(boundaries, 2))

    return pa.array(
        [
            remove_from_text(data.as_py(), doc_spans.as_py())
            for data, doc_spans in zip(texts, spans)
        ],
        pa.binary(),
    )


def _split_context_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split rank-sorted contexts into small blocks. An unsalted rank (``parts == 1``) is never split."""
    buffer = []
    for batch in batches:
        for offset in range(0, len(batch), _CONTEXTS_PER_BLOCK):
            block = pa.concat_batches(
                [*buffer, batch.slice(offset, _CONTEXTS_PER_BLOCK)]
            )
            ranks = block["rank"].to_numpy()
            split_idx = (
                ranks.searchsorted(ranks[-1])
                if block["parts"][-1].as_py() == 1
                else len(block)
            )
            buffer = [block.slice(split_idx)]
            if split_idx:
                yield block.slice(0, split_idx)
    yield from filter(len, buffer)


def _find_repeats_in_block(block: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return each context's repeated span in the block, plus each distinct ``window`` that other blocks may contain."""
    contexts = block["data"].to_pylist()
    window_counts = np.fromiter(map(len, contexts), np.int64) - min_bytes + 1
    context_ids = np.repeat(np.arange(len(block)), window_counts)
    window_ids = np.arange(window_counts.sum())
    window_hashes = substring_hashes(b"".join(contexts), min_bytes)[
        window_ids + context_ids * (min_bytes - 1)
    ].view(np.int64)
    starts = (block["start"].to_numpy() - window_counts.cumsum() + window_counts)[
        context_ids
    ] + window_ids
    _, unique_indices, inverse, hash_counts = np.unique(
        window_hashes, return_index=True, return_inverse=True, return_counts=True
    )

    # All windows of a context overlap at its seed, so the repeated ones form a single span.
    repeated = np.flatnonzero(hash_counts[inverse] > 1)
    first_windows = repeated[np.diff(context_ids[repeated], prepend=-1) != 0]
    last_windows = repeated[np.diff(context_ids[repeated], append=-1) != 0]
    cross_block_candidates = unique_indices[
        block["parts"].to_numpy()[context_ids[unique_indices]] > 1
    ]
    output_indices = np.append(first_windows, cross_block_candidates)
    return pa.record_batch(
        {
            **{name: block[name].take(context_ids[output_indices]) for name in KEY},
            "start": starts[output_indices].astype(np.int32),
            "stop": (
                starts[np.append(last_windows, cross_block_candidates)] + min_bytes
            ).astype(np.int32),
            "rank": block["rank"].take(context_ids[output_indices]),
            "window": pa.array(
                window_hashes[output_indices],
                mask=np.arange(len(output_indices)) < len(first_windows),
            ),
        }
    )
