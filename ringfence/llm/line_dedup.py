"""Remove boilerplate, defined as lines that appear on many distinct sites.

Raw line frequency is a weak signal because a single site can repeat a line any number of times. Distinct sites are
estimated with one HyperLogLog sketch per line. Sketches are merged map-side, so even a line on every page shuffles only
one small sketch per task. Only lines whose estimate is near the threshold are counted exactly.

A widely reprinted article appears on as many sites as a footer, and removing its lines would delete every copy.
Reprints can optionally keep those lines and be handled by document-level deduplication instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_set,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    octet_length,
    posexplode,
    split,
    unhex,
    when,
    xxhash64,
)

from ringfence.llm.rows import KEY, join_doc_results, key_columns, unpack_doc
from ringfence.operators.joins import with_pushdown_barrier, skew_aware_join
from ringfence.session import materialize, materialize_step

# Estimates within this many standard errors of the threshold fall back to an exact count.
_SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 10,
    sketch_bits: int = 10,
    reprint_share: float | None = None,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites, and add ``n_lines`` and ``n_removed`` to ``docs``.

    Lines are split on line feeds and trimmed before comparison. Blank lines are preserved.
    Documents with a null site are cleaned but do not contribute to site counts. Every row is
    returned; null texts stay null and have zero lines. Duplicate rows do not affect the counts.

    If ``reprint_share`` is set, a document is a reprint when frequent lines make up at least that fraction
    of its bytes. Reprints keep any line that occurs more often in reprints than in other documents.
    """
    if min_sites < 1 or not (reprint_share is None or 0 < reprint_share <= 1):
        raise ValueError("Needs at least one site and a reprint_share in (0, 1]")

    def find_lines_to_remove() -> DataFrame:
        lines = materialize(hash_lines(docs, site_col))
        boilerplate = skew_aware_join(
            lines,
            materialize(find_frequent_lines(lines, min_sites, sketch_bits)),
            "line",
            "left_semi",
        )
        if reprint_share is not None:
            boilerplate = _exclude_reprinted_articles(boilerplate, reprint_share)
        return boilerplate.groupBy(KEY).agg(collect_set("number").alias("removed"))

    joined = join_doc_results(
        docs, materialize_step(docs.sparkSession, find_lines_to_remove)
    )
    with_lines = with_pushdown_barrier(
        joined, ["doc", "removed"], lines=split("doc.text", "\n")
    )
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    )
    return unpack_doc(
        with_lines,
        text=when(col("removed").isNull(), col("doc.text")).otherwise(
            array_join(remaining_lines, "\n")
        ),
        n_lines=expr("bigint(coalesce(array_size(lines), 0))"),
        n_removed=expr("bigint(coalesce(array_size(removed), 0))"),
    )


def hash_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one row per non-blank line: document ``KEY``, ``site``, line index (``number``) and hash (``line``).

    ``line_bytes`` and ``text_bytes`` are the line and document sizes, counting a trailing line feed for every line.
    """
    keyed = docs.select(
        *key_columns(), col(site_col).cast("string").alias("site"), "text"
    )
    with_size = keyed.withColumn("text_bytes", octet_length("text") + 1)
    lines = with_size.select(
        *KEY,
        "site",
        "text_bytes",
        posexplode(split("text", "\n")).alias("number", "line"),
    )
    trimmed = lines.withColumns(
        {"line_bytes": octet_length("line") + 1, "line": btrim("line", lit(" \t\r"))}
    )
    return trimmed.filter("line != ''").withColumn("line", unhex(md5("line")))


def find_frequent_lines(
    lines: DataFrame, min_sites: int = 10, sketch_bits: int = 10
) -> DataFrame:
    """Return each ``line`` found on at least ``min_sites`` sites, with its count ``n_sites`` and an ``exact`` flag.

    Each sketch has ``2 ** sketch_bits`` registers. Fewer registers save space but send more lines to the exact count.
    """
    margin = math.ceil(
        min_sites * _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    )
    occurrences = lines.filter("site IS NOT NULL").select("line", "site")
    # Hash sites first because the sketch ignores empty strings.
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("site"), sketch_bits))
    n_sites = col("n_sites")
    candidates = materialize(
        occurrences.groupBy("line")
        .agg(estimate.alias("n_sites"))
        .filter(n_sites >= min_sites - margin)
    )
    borderline = skew_aware_join(
        occurrences,
        candidates.filter(n_sites < min_sites + margin),
        "line",
        "left_semi",
    )
    exact_counts = (
        borderline.groupBy("line")
        .agg(count_distinct("site").alias("n_sites"))
        .filter(n_sites >= min_sites)
    )
    above_margin = candidates.filter(n_sites >= min_sites + margin)
    return above_margin.withColumn("exact", lit(False)).unionByName(
        exact_counts.withColumn("exact", lit(True))
    )


def _exclude_reprinted_articles(
    frequent_lines: DataFrame, reprint_share: float
) -> DataFrame:
    """Return ``frequent_lines`` without the occurrences that form the article body of a reprint."""
    shared_bytes = F.sum("line_bytes").over(Window.partitionBy(KEY))
    flagged = (
        frequent_lines.drop("site")
        .distinct()
        .withColumn("reprint", shared_bytes >= reprint_share * col("text_bytes"))
    )
    flagged = materialize(flagged.select(*KEY, "number", "line", "reprint"))
    article_flags = flagged.groupBy("line").agg(
        expr("2 * count_if(reprint) > count(*) AS in_article")
    )
    return skew_aware_join(
        flagged,
        materialize(article_flags.filter("in_article").select("line")),
        "line",
        "left_anti",
        col("reprint"),
    )
