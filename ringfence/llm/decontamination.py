"""Detect benchmark contamination with a DataFrame-only, prefix-filtered set similarity join (Xiao et al., 2008).

One side of the join holds the shingle sets of benchmark item *windows*. The other holds the benchmark shingles in each
document *span* of the same length. Both are sorted by ascending corpus frequency. A span that meets a window's overlap
threshold must share one of its first few shingles, so only those prefixes are joined. Length and positional filters
prune most candidate pairs, and the rest are verified on the shingle text, never on hashes.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    translate,
)

from ringfence.llm.rows import KEY, key_columns, exclude_docs
from ringfence.operators.joins import (
    broadcast_if_small,
    with_pushdown_barrier,
    skew_aware_join,
)
from ringfence.session import materialize

# Words are runs of ASCII alphanumerics and non-ASCII characters. The JVM matches character lists faster than ranges.
_WORD = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def measure_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = 10, **options
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the overlapping word count ``n_hit`` and the matched ``item_ids`` for each row.

    ``items`` needs ``item_id`` and ``text``; ``options`` are passed to ``find_overlaps``. ``item_ids`` is distinct
    and sorted. Null text has zero words. An item with a null ID counts toward ``n_hit`` but is not listed.
    """
    windows = materialize(item_windows(items, window_words))
    overlaps = materialize(find_overlaps(docs, windows, **options))
    preceding_rows = (
        Window.partitionBy(KEY)
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(
        col("stop") - greatest("start", F.max("stop").over(preceding_rows)), lit(0)
    )
    hit_counts = (
        overlaps.withColumn("new_words", new_words)
        .groupBy(KEY)
        .agg(F.sum("new_words").alias("n_hit"))
    )
    matched_items = skew_aware_join(
        overlaps.select(*KEY, "window").distinct(),
        broadcast_if_small(windows),
        "window",
    )
    item_ids_by_doc = matched_items.groupBy(KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    word_counts = docs.select(
        *key_columns(), "doc_id", regexp_count("text", lit(_WORD)).alias("n_words")
    )
    return word_counts.join(
        hit_counts.join(item_ids_by_doc, KEY), KEY, "left"
    ).selectExpr(
        "doc_id",
        "coalesce(n_words, 0L) AS n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = 10, **options
) -> DataFrame:
    """Drop the rows of ``docs`` that overlap any window of the benchmark ``items``."""
    overlaps = find_overlaps(docs, item_windows(items, window_words), **options)
    return exclude_docs(docs, materialize(overlaps.select(KEY).distinct()))


def item_windows(items: DataFrame, window_words: int = 10) -> DataFrame:
    """Return each distinct sliding ``window`` of ``window_words`` words per ``item_id``. A shorter item yields one."""
    if window_words < 1:
        raise ValueError("A window needs a word")
    tokenized = with_pushdown_barrier(
        items, ["item_id"], words=_split_words("text")
    ).filter("size(words) > 0")
    return tokenized.select(
        "item_id",
        explode(_word_ngrams(f"least({window_words}, size(words))")).alias("window"),
    ).distinct()


def find_overlaps(
    docs: DataFrame,
    windows: DataFrame,
    shingle_words: int = 3,
    containment: float | None = None,
) -> DataFrame:
    """Return each matched ``window`` per document ``KEY``, with its zero-based word range [``start``, ``stop``).

    By default the window's words must appear consecutively and in order. With ``containment``, a span of the
    window's length matches if it contains at least that fraction of the window's distinct shingles, in any order.
    Only A-Z are lowercased. The corpus is scanned once, and unless the benchmark is too large to
    broadcast, only shingles that also occur in the benchmark are shuffled.
    """
    threshold = 1 if containment is None else containment
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("Needs a word per shingle and a containment in (0, 1]")
    probes = materialize(_probes(windows, shingle_words, threshold))
    # Safe to collect: the row count is bounded by the number of words in a window.
    shapes = (
        probes.groupBy("width", "length").agg(F.min("needed").alias("fewest")).collect()
    )
    shapes = shapes or [Row(width=1, length=1, fewest=1)]
    shingles = probes.select(
        "window", explode(array_distinct("sequence")).alias("shingle")
    )
    postings = materialize(
        _build_postings(
            docs,
            shingles.select("shingle").distinct(),
            {shape.width for shape in shapes},
        )
    )
    frequencies = broadcast_if_small(
        materialize(postings.groupBy("shingle").agg(count("*").alias("frequency")))
    )

    with_frequency = skew_aware_join(shingles, frequencies, "shingle", "left").fillna(
        {"frequency": 0}
    )
    sorted_by_frequency = sort_array(collect_list(struct("frequency", "shingle")))
    sorted_shingles = with_frequency.groupBy("window").agg(
        sorted_by_frequency["shingle"].alias("wanted")
    )
    prefixes = probes.join(sorted_shingles, "window").selectExpr(
        "*",
        "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_place, shingle)",
    )
    spans = _find_candidate_spans(
        skew_aware_join(postings, frequencies, "shingle"), shapes
    ).selectExpr(
        "*",
        "posexplode(slice(held, 1, size(held) - fewest + 1)) AS (held_place, shingle)",
    )
    position_filter = expr(
        "least(size(wanted) - wanted_place, size(held) - held_place) >= needed"
    )
    pairs = skew_aware_join(
        spans,
        broadcast_if_small(materialize(prefixes)),
        ["shingle", "length"],
        where=position_filter,
    )
    # Deduplicate pairs by keeping only the row joined on their rarest shared shingle.
    matches = pairs.withColumn("common", array_intersect("wanted", "held")).filter(
        "size(common) >= needed AND get(common, 0) = shingle"
    )
    verified = matches.filter("found = sequence") if containment is None else matches
    return verified.select(*KEY, "window", "start", "stop")


def _split_words(text: str) -> Column:
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase), lit(_WORD), 0
    )


def _word_ngrams(size: str) -> Column:
    """Return all n-grams of length ``size`` from the ``words`` column as space-separated strings."""
    return expr(
        f"transform(sequence(1, size(words) - {size} + 1), at -> array_join(slice(words, at, {size}), ' '))"
    )


def _probes(windows: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Build each distinct window's ``sequence`` of ``length`` shingles of ``width`` words and overlap ``needed``."""
    tokenized = (
        windows.select("window").distinct().withColumn("words", split("window", " "))
    )
    with_width = tokenized.withColumn(
        "width", expr(f"least({shingle_words}, size(words))")
    )
    return with_width.withColumn("sequence", _word_ngrams("width")).selectExpr(
        "window",
        "width",
        "sequence",
        "size(sequence) AS length",
        f"int(ceil({threshold}BD * size(array_distinct(sequence)))) AS needed",
    )


def _build_postings(
    docs: DataFrame, vocabulary: DataFrame, widths: set[int]
) -> DataFrame:
    """Return one row per occurrence of a benchmark ``shingle`` in a document, with its word offset ``start``."""
    tokenized = with_pushdown_barrier(
        docs.select(*key_columns(), "text"), KEY, words=_split_words("text")
    )
    with_width = tokenized.withColumn("width", explode(lit(sorted(widths)))).filter(
        "size(words) >= width"
    )
    with_start = with_width.withColumn(
        "start", explode(expr("sequence(0, size(words) - width)"))
    )
    word_exprs = (
        expr(f"if({offset} < width, words[start + {offset}], NULL)")
        for offset in range(max(widths))
    )
    shingles = with_start.select(
        *KEY, "width", "start", concat_ws(" ", *word_exprs).alias("shingle")
    )
    return shingles.join(
        broadcast_if_small(materialize(vocabulary)), "shingle", "left_semi"
    )


def _find_candidate_spans(postings: DataFrame, shapes: list[Row]) -> DataFrame:
    """Find spans of each window ``length`` that start at a posting and have enough shingles to match some window.

    ``found`` lists a span's shingles in text order; ``held`` lists the distinct ones by ascending frequency.
    """
    max_length = max(shape.length for shape in shapes)
    lookahead = (
        Window.partitionBy(*KEY, "width")
        .orderBy("start")
        .rangeBetween(0, max_length - 1)
    )
    windowed = postings.withColumn(
        "ahead", collect_set(struct("start", "frequency", "shingle")).over(lookahead)
    )
    shapes_sql = ", ".join(
        f"struct({shape.width}, {shape.length}, {shape.fewest})" for shape in shapes
    )
    with_shapes = windowed.selectExpr(
        "*", f"inline(array({shapes_sql})) AS (shape_width, length, fewest)"
    )
    spans = with_pushdown_barrier(
        with_shapes.filter("shape_width = width AND size(ahead) >= fewest"),
        [*KEY, "width", "start", "length", "fewest"],
        inside=expr(
            "sort_array(filter(ahead, posting -> posting.start < start + length))"
        ),
    )
    return spans.selectExpr(
        *KEY,
        "start",
        "length",
        "fewest",
        "array_max(inside.start) + width AS stop",
        "inside.shingle AS found",
        "array_distinct(sort_array(transform(inside, p -> struct(p.frequency, p.shingle))).shingle) AS held",
    ).filter("size(held) >= fewest")
