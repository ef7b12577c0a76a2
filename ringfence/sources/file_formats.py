"""Extract lines of text from a PDF or slide deck. Readers raise one of ``CORRUPT_FILE_ERRORS`` for unreadable files.

The PDF reader supports simple exports: unencrypted, with uncompressed or Flate streams and Windows-encoded fonts.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterator
from xml.etree import ElementTree

CORRUPT_FILE_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    EOFError,
    RuntimeError,
    SyntaxError,
    zlib.error,
    zipfile.BadZipFile,
)

# Office Open XML namespaces.
_DRAWING_NS = "{http://schemas.openxmlformats.org/drawingml/2006/main}"
_PRESENTATION_NS = "{http://schemas.openxmlformats.org/presentationml/2006/main}"
_RELATIONSHIPS_NS = (
    "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
)

_OBJECT = re.compile(
    rb"(?<!\d)(\d+) \d+ obj\b(.*?)(?:stream\r?\n(.*?)endstream\s*)?endobj", re.DOTALL
)
_LITERAL = rb"\((?:[^\\()]|\\.|\((?:[^\\()]|\\.)*+\))*+\)"
# Captures a string, a number or an operator. Names and comments are matched but not captured.
_TOKEN = re.compile(
    rb"(?s)("
    + _LITERAL
    + rb"|<[\s\da-fA-F]*>)|([-+]?[\d.]+)|([A-Za-z'\"*]+)|/[^\s/<(\[]*|%[^\r\n]*"
)
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n|.))", re.DOTALL)
_ESCAPE_REPLACEMENTS = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}


def deck_lines(content: bytes) -> Iterator[str]:
    """Yield one line per slide paragraph in presentation order, excluding speaker notes."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def read_part(name: str) -> ElementTree.Element:
            return ElementTree.fromstring(
                archive.read(
                    posixpath.normpath(posixpath.join("ppt", name)).lstrip("/")
                )
            )

        targets = {
            rel.get("Id"): rel.get("Target")
            for rel in read_part("_rels/presentation.xml.rels")
        }
        for slide in read_part("presentation.xml").iter(f"{_PRESENTATION_NS}sldId"):
            for paragraph in read_part(
                targets[slide.get(f"{_RELATIONSHIPS_NS}id")]
            ).iter(f"{_DRAWING_NS}p"):
                yield "".join(
                    run.text or "" for run in paragraph.iter(f"{_DRAWING_NS}t")
                )


def pdf_lines(content: bytes) -> Iterator[str]:
    """Yield one line per text baseline on each page, from top to bottom."""
    if not content.rstrip().endswith(b"%%EOF") or re.search(
        rb"/Encrypt\s+\d+ \d+ R|/Subtype\s*/Type0\b", content
    ):
        raise ValueError("The PDF is cut off, encrypted, or set in composite fonts")
    objects = {
        number: (body, stream) for number, body, stream in _OBJECT.findall(content)
    }

    def resolve_references(body: bytes, name: bytes) -> list[tuple[bytes, bytes]]:
        entries = re.findall(rb"/" + name + rb"\s*(\[[^\]]*\]|\d+ \d+ R)", body)
        return [
            objects[number]
            for entry in entries[-1:]
            for number in re.findall(rb"(\d+) \d+ R", entry)
        ]

    def iter_pages(node: bytes) -> Iterator[bytes]:
        streams = resolve_references(node, b"Contents")
        yield b"\n".join(
            zlib.decompress(data) if b"/Filter" in body else data
            for body, data in streams
        )
        for child, _ in resolve_references(node, b"Kids"):
            yield from iter_pages(child)

    ((catalog, _),) = resolve_references(content, b"Root")
    ((page_tree, _),) = resolve_references(catalog, b"Pages")
    for page in iter_pages(page_tree):
        yield from _extract_page_lines(page)


def _extract_page_lines(content_stream: bytes) -> list[str]:
    text_by_y, y, leading, operands, pending_text = (
        defaultdict(bytes),
        0.0,
        0.0,
        [],
        b"",
    )
    for string, number, operator in _TOKEN.findall(content_stream):
        if string:
            pending_text += _decode_pdf_string(string)
        elif number:
            operands.append(float(number))
        elif operator:
            if operator in (b"TL", b"TD"):
                leading = operands[-1] if operator == b"TL" else -operands[-1]
            if operator in (b"BT", b"Tm"):
                y = operands[-1] if operands else 0.0
            elif operator in (b"Td", b"TD"):
                y += operands[-1]
            elif operator in (b"T*", b"'", b'"'):
                y -= leading
            if operator in (b"Tj", b"TJ", b"'", b'"'):
                text_by_y[round(y, 2)] += pending_text
            operands, pending_text = [], b""
    return [
        text_by_y[y].decode("cp1252", "replace")
        for y in sorted(text_by_y, reverse=True)
    ]


def _decode_pdf_string(token: bytes) -> bytes:
    if token.startswith(b"<"):
        digits = "".join(token[1:-1].decode().split())
        return bytes.fromhex(digits + "0" * (len(digits) % 2))
    return _ESCAPE.sub(
        lambda m: (
            bytes([int(m[1], 8) % 256])
            if m[1]
            else _ESCAPE_REPLACEMENTS.get(m[2], m[2])
        ),
        token[1:-1],
    )
