"""Extract text from wiki pages, slide decks and PDFs into document revisions for chunking."""

from __future__ import annotations

import html

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    startswith,
    substring_index,
    timestamp_seconds,
    when,
    xxhash64,
)

from ringfence.operators.joins import with_pushdown_barrier
from ringfence.sources.file_formats import CORRUPT_FILE_ERRORS, deck_lines, pdf_lines

_ATTRIBUTES = r"""(?=[\s/>])(?:"[^"]*+"|'[^']*+'|[^<>])*+>"""
_BLOCKS = "p|br|hr|div|li|tr|h[1-6]|article|section|blockquote|pre|table|ul|ol|dt|dd"
_HIDDEN_ELEMENTS = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|title|template)(?=[\s>]).*?(?:</\1\s*>|\z)"
)
_ARTICLES = rf"(?is)<article{_ATTRIBUTES}(?:.*</article\s*>|.*)"
_LAYOUT_REPLACEMENTS = (
    (r"(?i)[\t\r\n]|&#(?:0*(?:9|10|13)|x0*[9ad]);", " "),
    (r"(?is)<(nav|footer|aside)(?=[\s>]).*?(?:</\1\s*>|\z)", "\n"),
    (rf"(?i)</?(?:{_BLOCKS}){_ATTRIBUTES}", "\n"),
    (rf"(?i)</?t[dh]{_ATTRIBUTES}", " "),
    (rf"</?[A-Za-z!?][^\s/>]*{_ATTRIBUTES}", ""),
)
# Magic bytes that identify each file format.
_SIGNATURES = {"pdf": b"%PDF-", "deck": b"PK", "html": b"<"}
_READERS = {"pdf": pdf_lines, "deck": deck_lines}


def extract_text(files: DataFrame, is_plain_text: Column | bool = False) -> DataFrame:
    """Replace the binary ``content`` column with ``file_format`` and either ``doc_text`` or a ``problem`` code.

    ``pdf``, ``deck`` and ``html`` are detected from magic bytes; the caller must flag plain text with
    ``is_plain_text``. Repeated spaces are collapsed and blank lines are dropped. HTML yields one line per
    block element of the article, or of the body if there is none, excluding scripts, navigation and footers.
    The problem codes are ``empty``, ``unsupported``, ``damaged`` and ``no_text``; none affects other files.
    """
    extra_cols = [name for name in files.columns if name != "content"]
    content = col("content")
    kind = col("file_format")
    format_matches = (
        when(startswith(content, lit(signature)), name)
        for name, signature in _SIGNATURES.items()
    )
    detected_df = files.withColumn(
        "file_format", coalesce(when(lit(is_plain_text), "text"), *format_matches)
    )
    decoded = make_valid_utf8(content.cast("string"))
    is_binary = kind.isin(*_READERS)
    text = when(kind == "text", decoded).when(kind == "html", _strip_markup(decoded))
    extracted_df = with_pushdown_barrier(
        detected_df,
        [*extra_cols, "file_format"],
        is_empty=coalesce(length(content), lit(0)) == 0,
        text=coalesce(
            text,
            arrow_udf(_extract_text_batch, "string")(kind, when(is_binary, content)),
        ),
    )
    escaped = when((kind == "html") & col("text").contains("&"), col("text"))
    collapsed = regexp_replace(
        coalesce(arrow_udf(_unescape_batch, "string")(escaped), "text"),
        r"[ \t\r]+",
        " ",
    )
    normalized = btrim(regexp_replace(collapsed, r" ?\n[ \n]*", "\n"), lit(" \n"))
    return with_pushdown_barrier(
        extracted_df, [*extra_cols, "file_format", "is_empty"], text=normalized
    ).selectExpr(
        *extra_cols,
        "file_format",
        "nullif(text, '') AS doc_text",
        """CASE WHEN is_empty THEN 'empty' WHEN file_format IS NULL THEN 'unsupported'
                WHEN text IS NULL THEN 'damaged' WHEN text = '' THEN 'no_text' END AS problem""",
    )


def page_revisions(pages: DataFrame, label: Column) -> DataFrame:
    """Convert crawled pages (``page_id``, ``url``, ``html``) to revisions. The highest ID per URL is current."""
    content = when(col("html") != "", concat(lit("<html>"), "html")).cast("binary")
    files = pages.select("page_id", substring_index("url", "#", 1), label, content)
    return stored_file_revisions(
        files.toDF("file_id", "path", "departments", "content")
    )


def stored_file_revisions(files: DataFrame) -> DataFrame:
    """Convert stored files (``file_id``, ``path``, ``departments``, ``content``) to revisions.

    The highest ID per path is current.
    """
    revisions = files.withColumns(
        {"removed": lit(False), "modified_at": timestamp_seconds(lit(0))}
    )
    return extract_text(revisions.withColumnRenamed("file_id", "revision_id"))


def read_file_revisions(spark: SparkSession, folder: str, label: Column) -> DataFrame:
    """Read a folder's files as revisions labelled from their ``path``, treating ``.txt`` and ``.md`` as plain text."""
    files = (
        spark.read.format("binaryFile").options(recursiveFileLookup=True).load(folder)
    )
    revisions = files.select(
        xxhash64("path", "modificationTime").alias("revision_id"),
        "path",
        label.alias("departments"),
        "content",
        lit(False).alias("removed"),
        col("modificationTime").alias("modified_at"),
    )
    return extract_text(revisions, col("path").rlike(r"(?i)\.(?:txt|md)\z"))


def _strip_markup(markup: Column) -> Column:
    def extract_main_content(visible_html: Column) -> Column:
        return coalesce(
            get(regexp_extract_all(visible_html, lit(_ARTICLES), 0), 0), visible_html
        )

    text = extract_main_content(regexp_replace(markup, _HIDDEN_ELEMENTS, ""))
    for pattern, replacement in _LAYOUT_REPLACEMENTS:
        text = regexp_replace(text, pattern, replacement)
    return text


def _extract_text_batch(kinds: pa.Array, contents: pa.Array) -> pa.Array:
    def parse_file(kind: str, content: bytes | None) -> str | None:
        try:
            return content and "\n".join(
                line.replace("\n", " ") for line in _READERS[kind](content)
            )
        except CORRUPT_FILE_ERRORS:
            return None

    return pa.array(
        [
            parse_file(kind.as_py(), content.as_py())
            for kind, content in zip(kinds, contents)
        ],
        pa.string(),
    )


def _unescape_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and html.unescape(text) for text in texts.to_pylist()], pa.string()
    )
