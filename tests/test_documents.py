"""Tests for extracting and chunking text from pages, slides and text files. All documents are synthetic."""

from __future__ import annotations

import io
import zipfile
import zlib

import pytest

from ringfence.operators.chunking import Chunking, chunk_texts
from ringfence.operators.stitching import stitch_chunks
from ringfence.plans import loading
from tests.compare import rows
from tests.tables import make_dataframe, write_tables

PAGE = """<!DOCTYPE html><html><head><title>Tab</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body><nav><a href="/">Home</a></nav><h1>Leave &amp; pay</h1><!-- draft --><p title="a>b">Ask <b>early</b>,
  1 < 2 &#233;</p><table><tr><td>Days</td><td>30</td></tr></table><footer>Imprint</footer></body></html>"""


def make_deck(*slides) -> bytes:
    """Build a PPTX file from ``(part number, text)`` pairs given in presentation order."""
    base_uri = "http://schemas.openxmlformats.org"
    buffer = io.BytesIO()
    namespaces = f'xmlns="{base_uri}/presentationml/2006/main" xmlns:r="{base_uri}/officeDocument/2006/relationships"'
    with zipfile.ZipFile(buffer, "w") as archive:
        slide_ids = "".join(f'<sldId r:id="s{number}"/>' for number, _ in slides)
        relationships = "".join(
            f'<Relationship Id="s{number}" Target="slides/slide{number}.xml"/>'
            for number, _ in slides
        )
        archive.writestr(
            "ppt/presentation.xml",
            f"<presentation {namespaces}>{slide_ids}</presentation>",
        )
        archive.writestr(
            "ppt/_rels/presentation.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        for name, text in [
            *((f"slides/slide{n}", text) for n, text in sorted(slides)),
            ("notesSlides/note1", "Note"),
        ]:
            text_runs = f"<t>{text[:2]}</t><t>{text[2:]}</t>"
            archive.writestr(
                f"ppt/{name}.xml",
                f'<p xmlns="{base_uri}/drawingml/2006/main">{text_runs}</p>',
            )
    return buffer.getvalue()


def make_pdf(first_page: bytes, second_page: bytes) -> bytes:
    """Build a two-page PDF from content streams. The second page is Flate-compressed and stored before the first."""
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [5 0 R 3 0 R] >>",
        b"<< /Type /Page /Contents 4 0 R >>",
        b"<< /Filter /FlateDecode >>\nstream\n%b\nendstream"
        % zlib.compress(second_page),
        b"<< /Type /Page /Contents 6 0 R >>",
        b"<< >>\nstream\n%b\nendstream" % first_page,
    ]
    body = b"".join(
        b"%d 0 obj\n%b\nendobj\n" % numbered_object
        for numbered_object in enumerate(objects, 1)
    )
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def test_extraction_returns_text_or_failure_reason_regardless_of_file_name(
    spark, tmp_path
):
    content_stream = rb"BT /F1 8 Tf 9 TL 40 100 Td ( Low\051  \200) Tj T* <4c61> Tj (st) Tj 0 99 Td [(T) -8 (op (a))] TJ ET"
    valid_pdf = make_pdf(content_stream, b"BT (Page two) Tj ET")
    cases = [
        (valid_pdf, "pdf", "Top (a)\nLow) €\nLast\nPage two", None),
        (valid_pdf[:-9], "pdf", None, "damaged"),
        (make_pdf(b"", b"BT ( ) Tj ET"), "pdf", None, "no_text"),
        (
            make_deck((10, "Shown\tfirst "), (2, "Second")),
            "deck",
            "Shown first\nSecond",
            None,
        ),
        (make_deck((1, "Cut"))[:-30], "deck", None, "damaged"),
        (
            b"<p>Menu<ARTICLE>In<b>line</b><!-- x -->d&nbsp;&#32; &lt;b&gt;</ARTICLE>x",
            "html",
            "Inlined\xa0 <b>",
            None,
        ),
        (b"\x89PNG", None, None, "unsupported"),
        (b"", None, None, "empty"),
        (None, None, None, "empty"),
    ]
    data_dir = write_tables(
        tmp_path,
        source_files=[(n, "same.pdf", None, case[0]) for n, case in enumerate(cases)],
    )
    extracted = rows(loading.extract_file_text(spark, data_dir))
    assert extracted == [
        (n, "same.pdf", None, *case[1:]) for n, case in enumerate(cases)
    ]


def test_ingests_pages_slides_and_text_files_as_labelled_chunks(
    spark, tmp_path, warehouse
):
    pages = [
        (1, "https://hr.test/leave", "<p>An older crawl</p>"),
        (2, "https://hr.test/leave#top", PAGE),
        (3, "https://hr.test/empty", "<script>never closed"),
        (4, "https://hr.test/lost", None),
        (5, None, "<p>No address</p>"),
    ]
    finance_dir = tmp_path / "files" / "Finance"
    finance_dir.mkdir(parents=True)
    (finance_dir / "plan.pptx").write_bytes(make_deck((2, "Second"), (10, "Tenth")))
    (finance_dir / "note.MD").write_text("# Note")
    (finance_dir / "damaged.pptx").write_bytes(b"not a deck")
    data_dir = write_tables(tmp_path / "data", pages=pages)
    chunks = loading.ingest_source_formats(
        spark, data_dir, warehouse.root, files=str(finance_dir.parent)
    )
    assert rows(
        warehouse.table("failed_extractions").read(), "departments", "reason"
    ) == [
        (None, "no_path"),
        ("Finance", "unsupported"),
        ("hr.test", "empty"),
        ("hr.test", "no_text"),
    ]
    assert rows(chunks, "departments", "chunked_text") == [
        ("Finance", "# Note"),
        ("Finance", "Second\nTenth"),
        ("hr.test", "Leave & pay\nAsk early, 1 < 2 é\nDays 30"),
    ]


def test_word_chunks_overlap_without_redundant_trailing_chunk(spark):
    documents = make_dataframe(spark, [(" a b\nc\td  e ",)], "doc_text string")
    assert rows(chunk_texts(documents, Chunking(3, 1, "word"))) == [
        (0, "a b c"),
        (1, "c d e"),
    ]


@pytest.mark.parametrize("arguments", [(4, 4), (4, -1), (4, 1, "page")])
def test_rejects_invalid_chunking_arguments(arguments):
    with pytest.raises(ValueError):
        Chunking(*arguments)


def test_stitching_reconstructs_chunked_documents(spark):
    documents = [
        (f"{n:05}", "\n".join(f"line {line}" for line in range(n)))
        for n in (1, 10, 11, 17, 5000)
    ]
    chunks = chunk_texts(
        make_dataframe(spark, documents, "path string, doc_text string"),
        Chunking(10, 3),
    )
    assert rows(stitch_chunks(chunks), "path", "doc_text") == documents


def test_chunks_with_branching_or_cyclic_overlaps_are_not_stitched(spark):
    cyclic_rows = [("ring", text) for text in ("a\nb\n1\nc\nd", "c\nd\n2\na\nb")]
    branching_rows = [("fork", text) for text in ("0\na\nb", "a\nb\n1", "a\nb\n2")]
    chunks = make_dataframe(
        spark, cyclic_rows + branching_rows, "path string, chunked_text string"
    )
    assert rows(stitch_chunks(chunks), "path", "doc_text") == sorted(
        cyclic_rows + branching_rows
    )
