"""Short license notices in texts, found exactly and with small errors.

A notice such as "GNU General Public License, version 3" is a few words long, so a changed
letter must not hide it, and a search that allows errors everywhere would be slow. If a phrase
occurs with at most ``k`` edits and is split into ``k + 1`` pieces, one piece occurs unchanged.
These pieces are looked up exactly; only around their places does the regex library match the
whole notice within its error bound and report where it stands and how many edits it took.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that name a license wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Notices searched with errors, and their labels. Words in brackets must stand unchanged: one
# edit there would name another license.
NOTICES = {
    "released under the [mit] license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "apache license version [2]": "apache-2",
    "gnu general public license version [3]": "gpl-3",
    "gnu general public license version [2]": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version [2]": "mpl-2",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "dedicated to the public domain": "public-domain",
}
# One edit is allowed for this many letters of a notice.
LETTERS_PER_EDIT = 10

SPANS = "array<struct<label: string, first_word: long, words: long, edits: int, matched: string>>"
# ASCII letters and digits and all other characters from U+0080 on make words; A-Z read as a-z.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Notice:
    """A notice ready to be searched: exact pieces with their offsets in it, and the pattern that verifies it."""

    label: str
    length: int
    edits: int
    pieces: tuple[tuple[bytes, int], ...]
    pattern: regex.Pattern


def _split(text: bytes, offset: int, pieces: int) -> list[tuple[bytes, int]]:
    bounds = [len(text) * k // pieces for k in range(pieces + 1)]
    return [(text[a:b], offset + a) for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=64)
def prepare(notice: str, label: str) -> Notice:
    """Split a notice at its bracketed words; each part between them has its own share of edits."""
    pattern, offset, total, candidates = b"", 0, 0, []
    for part in re.split(r"(\[[^]]*\])", notice):
        text = part.strip("[]").encode()
        if part.startswith("["):
            pattern += rb"\b" + re.escape(text) + rb"\b"
            if len(text) >= 3:
                candidates.append((1000, [(text, offset)]))  # must occur in any case, so no other piece is needed
        elif text:
            edits = len(text) // LETTERS_PER_EDIT
            pattern += b"(?:" + re.escape(text) + b"){e<=%d}" % edits
            candidates.append((len(text), _split(text, offset, edits + 1)))
            total += edits
        offset += len(text)
    return Notice(label, offset, total, tuple(max(candidates)[1]), regex.compile(pattern, regex.BESTMATCH))


def _places(text: bytes, piece: bytes) -> Iterator[int]:
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


def find_notice(text: bytes, notice: Notice) -> Iterator[tuple[int, int, int]]:
    """Start, end and edits of the places in ``text`` (words parted by single spaces) where ``notice`` stands."""
    windows: list[list[int]] = []
    for at, offset in sorted((at, offset) for piece, offset in notice.pieces for at in _places(text, piece)):
        first, end = max(0, at - offset - notice.edits), at - offset + notice.length + 2 * notice.edits
        if windows and first <= windows[-1][1]:
            windows[-1][1] = max(end, windows[-1][1])
        else:
            windows.append([first, end])
    for first, end in windows:
        # One byte more on each side lets the pattern see whether a word ends there.
        for match in notice.pattern.finditer(text, max(0, first - 1), end + 1):
            yield match.start(), match.end(), sum(match.fuzzy_counts)


def _phrase_words(text: bytes, phrases: dict[str, str]) -> Iterator[tuple[int, str, str]]:
    """Byte, phrase and label of every place where a phrase's words stand, in ``text`` with a space at both ends."""
    for phrase, label in phrases.items():
        for at in _places(text, f" {phrase} ".encode()):
            yield at, phrase, label


def scan_notices(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """All license notices of every row of ``documents`` (doc_id, text): doc_id, n_words, phrases, notices.

    ``phrases`` lists the exact places, ``notices`` those within the error bound; both hold the
    label, the first word (from 0), the number of words touched, the edits and the matched text.

    A NULL text counts as empty and has no words. Repeated rows are scanned alike, texts of any
    length whole; further columns are ignored, and an empty table gives an empty result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepared = [prepare(notice, label) for notice, label in notices.items()]
        for batch in batches:
            counts, exact, near = [], [], []
            for value in batch.column("text"):
                words = value.as_buffer().to_pybytes().translate(_WORD_BYTES).split() if value.is_valid else []
                text = b" %s " % b" ".join(words)
                found = [(at + 1, at + 1 + len(phrase.encode()), 0, label) for at, phrase, label in _phrase_words(text, phrases)]
                fuzzy = [(a, b, edits, notice.label) for notice in prepared for a, b, edits in find_notice(text, notice)]
                counts.append(len(words))
                exact.append(_spans(text, found))
                near.append(_spans(text, fuzzy))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(exact, _SPAN_TYPE), pa.array(near, _SPAN_TYPE)], names=["doc_id", "n_words", "phrases", "notices"])

    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id long, n_words long, phrases {SPANS}, notices {SPANS}")


_SPAN_TYPE = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()), ("edits", pa.int32()), ("matched", pa.string())]))


def _spans(text: bytes, found: list[tuple[int, int, int, str]]) -> list[dict]:
    """The found places in text order, with word positions instead of bytes."""
    if not found:
        return []
    spaces = [m.start() for m in re.finditer(b" ", text)]
    spans = []
    for start, end, edits, label in sorted(found):
        matched = text[start:end]
        start, end = start + len(matched) - len(matched.lstrip()), end - (len(matched) - len(matched.rstrip()))
        first, last = bisect_left(spaces, start) - 1, bisect_left(spaces, end) - 1
        spans.append({"label": label, "first_word": first, "words": last - first + 1, "edits": edits, "matched": matched.strip().decode("utf-8", "replace")})
    return spans


def license_labels(*spans: str) -> Column:
    """Distinct labels of the given span columns, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.transform(s, lambda x: x["label"]) for s in spans)))), ",")


def license_score(phrases: str = "phrases", notices: str = "notices") -> Column:
    """How surely a text names a license: 1 for an exact phrase or notice, less by 0.1 for each edit of the best match, 0 without any."""
    best = F.array_max(F.transform(notices, lambda x: F.greatest(F.lit(0.1), 1 - x["edits"] * F.lit(0.1))))
    return F.when(F.size(phrases) > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).cast("double")
