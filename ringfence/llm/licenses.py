"""Detect short license notices in text using fuzzy matching.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so every match contains at least one exact seed. An
Aho-Corasick automaton finds all seeds in one pass, and fuzzy matching runs only on a small window around each hit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ringfence.llm.rows import unpack_doc, to_utf8_bytes

# A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
_WORD = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_RESULT_SCHEMA = (
    "n_words bigint, notices array<struct<label: string, phrase: string, edits: int, similarity: double,"
    " word: bigint, start: bigint, stop: bigint>>"
)


@dataclass(frozen=True)
class Notice:
    """A ``phrase`` that identifies the license ``label``, matched within an edit distance of ``max_edits``."""

    label: str
    phrase: str
    max_edits: int


# Common license names and the opening phrases of their standard notices.
NOTICES = (
    Notice("mit", "mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("apache", "apache license", 2),
    Notice("gpl", "general public license", 3),
    Notice("gpl", "gnu gpl", 0),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license", 0),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc", "creative commons", 2),
    Notice("cc", "licensed under cc by", 1),
    Notice("cc-nc", "cc by nc", 0),
    Notice("cc-nc", "attribution noncommercial", 2),
    Notice("unlicense", "free and unencumbered software", 3),
    Notice("proprietary", "all rights reserved", 2),
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return ``docs`` with each text's word count (``n_words``) and matched ``notices``, ordered by position.

    Texts and phrases are normalized to words separated by single spaces, and matches align to word
    boundaries. Each match has a ``label``, ``phrase``, ``edits``, ``similarity``, the index of its first
    ``word``, and its character range [``start``, ``stop``) in the original text. Indices are zero-based.
    All exact matches are reported; a fuzzy match is dropped if a better match of the same notice overlaps it.
    Null texts have zero words. Rows are scanned independently, without a shuffle.
    """
    if any(
        not 0 <= notice.max_edits < len(_normalize_text(notice.phrase.encode()))
        for notice in notices
    ):
        raise ValueError("A notice must have more characters than it allows edits")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def find_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(notices)
        for texts in batches:
            yield pa.array([scanner.scan(data.as_py()) for data in texts], arrow_type)

    scanned = docs.select(
        struct("*").alias("doc"), find_notices(to_utf8_bytes()).alias("found")
    )
    return unpack_doc(
        scanned, n_words=col("found.n_words"), notices=col("found.notices")
    )


def _normalize_text(data: bytes) -> str:
    return b" ".join(data.translate(_NORMALIZATION_TABLE).split()).decode(
        errors="replace"
    )


class _Match(NamedTuple):
    """A span of normalized text matching the notice at index ``number``. Matches with fewer edits sort first."""

    edits: int
    start: int
    stop: int
    number: int


class _LicenseScanner:
    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self.phrases = [_normalize_text(notice.phrase.encode()) for notice in notices]
        self.patterns = [
            regex.compile(f"(?b)(?:{regex.escape(phrase)}){{e<={notice.max_edits}}}")
            for notice, phrase in zip(notices, self.phrases)
        ]
        self.seeds = ahocorasick.Automaton()
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self.phrases)):
            boundaries = [
                len(phrase) * i // (notice.max_edits + 1)
                for i in range(notice.max_edits + 2)
            ]
            for start, stop in pairwise(boundaries):
                seed = phrase[start:stop]
                self.seeds.add_word(
                    seed, [*self.seeds.get(seed, ()), (notice_idx, stop - 1)]
                )
        self.seeds.make_automaton()

    def scan(self, data: bytes) -> tuple[int, list[tuple]]:
        normalized = _normalize_text(data)
        text = f" {normalized} "
        hits = self.seeds.iter(text) if self.notices else ()
        candidates = {
            (notice_idx, end - offset)
            for end, seed_offsets in hits
            for notice_idx, offset in seed_offsets
        }
        covered, matches = set(), []
        for match in sorted(
            {
                match
                for notice_idx, start in candidates
                for match in self._verify(text, notice_idx, start)
            }
        ):
            positions = {(match.number, pos) for pos in range(match.start, match.stop)}
            if match.edits == 0 or covered.isdisjoint(positions):
                covered |= positions
                matches.append(match)
        return normalized.count(" ") + bool(normalized), (
            self._describe(data, text, matches) if matches else []
        )

    def _verify(self, text: str, notice_idx: int, start: int) -> Iterator[_Match]:
        """Yield whole-word matches of a notice near the candidate offset ``start``."""
        max_edits = self.notices[notice_idx].max_edits

        def find_spaces_near(pos: int) -> list[int]:
            return [
                i
                for i in range(
                    max(pos - max_edits, 0), min(pos + max_edits + 1, len(text))
                )
                if text[i] == " "
            ]

        for left_space in find_spaces_near(start - 1):
            for stop in find_spaces_near(start + len(self.phrases[notice_idx])):
                if left_space < stop and (
                    match := self.patterns[notice_idx].fullmatch(
                        text[left_space + 1 : stop]
                    )
                ):
                    yield _Match(
                        sum(match.fuzzy_counts), left_space + 1, stop, notice_idx
                    )

    def _describe(self, data: bytes, text: str, matches: list[_Match]) -> list[tuple]:
        """Build result records, mapping normalized offsets to word indices and offsets in the original text."""
        spans = [word.span() for word in _WORD.finditer(data.decode(errors="replace"))]
        space_offsets = np.flatnonzero(
            np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" ")
        )
        records = []
        for match in sorted(matches, key=lambda match: (match.start, match.number)):
            notice = self.notices[match.number]
            similarity = 1 - match.edits / len(self.phrases[match.number])
            first_word, last_word = (
                space_offsets.searchsorted([match.start, match.stop]) - 1
            )
            start = spans[first_word][0]
            stop = spans[last_word][1]
            records.append(
                (
                    notice.label,
                    notice.phrase,
                    match.edits,
                    similarity,
                    first_word,
                    start,
                    stop,
                )
            )
        return records
