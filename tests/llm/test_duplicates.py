"""Near and exact duplicates and repeated lines against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trackline.llm.components import connected_components
from trackline.llm.exact_duplicates import exact_duplicates
from trackline.llm.line_dedup import drop_repeated_lines
from trackline.llm.near_duplicates import near_duplicate_components
from tests.llm.conftest import words

SEPARATORS = " \t\n\x0b\x0c\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def shingles(text: str | None) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def near_groups(rows) -> list[tuple]:
    """(doc_id, set size, smallest linked doc_id) of every row, by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                group = [group[b] if g == group[a] else g for g in group]
    smallest: dict = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            smallest[g] = min(i, smallest.get(g, i))
    return sorted(((i, len(s), smallest.get(g)) for (i, _), s, g in zip(rows, sets, group)), key=str)


def test_long_texts_hash_alike_in_pieces(monkeypatch):
    """Made-up texts of many pieces, one of them a single word, among short ones."""
    import pyarrow as pa

    from trackline.llm import words as hashing

    texts = pa.array(["a b", words(3, 20_000), "x" * 50_000, None, " \n" * 9_000 + "end", words(4, 9_000) + " " + "y" * 9_000])
    whole = list(hashing.shingle_sets(texts))
    monkeypatch.setattr(hashing, "CHUNK_BYTES", 1 << 10)
    assert [s.tolist() for s in hashing.shingle_sets(texts)] == [s.tolist() for s in whole]


def test_near_duplicates_match_all_pairs(odd_documents, odd_texts):
    got = [tuple(r) for r in near_duplicate_components(odd_documents).collect()]
    assert sorted(got, key=str) == near_groups(odd_texts)


def test_many_variants_of_one_text_link_like_all_pairs(spark):
    """Made-up copies with random edits: some link only through others, some with nothing."""
    import random

    draw, base = random.Random(5), words(9, 120).split()
    rows = []
    for k in range(150):
        edited = list(base)
        for _ in range(draw.randint(0, 6)):
            edited[draw.randrange(len(edited))] = f"edit{draw.randrange(10_000)}"
        rows.append((k, " ".join(edited)))
    got = [tuple(r) for r in near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got, key=str) == near_groups(rows)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {k: 0 for k in range(61)} | {100: 100, 101: 100}


@pytest.mark.parametrize("poor_hash", [False, True])
def test_exact_duplicates_match_grouping_by_text(odd_documents, odd_texts, poor_hash):
    """A hash with three values puts unequal blocks under one hash everywhere."""
    options = {"block_chars": 40, "block_hash": lambda c: F.pmod(F.xxhash64(c), F.lit(3))} if poor_hash else {}
    groups: dict = {}
    for i, t in odd_texts:
        groups.setdefault(t or "", []).append(i)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = [tuple(r) for r in exact_duplicates(odd_documents, **options).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines_match_counting(odd_documents, odd_texts, keep_first):
    def key(line: str) -> str:
        return lower(line.strip(SEPARATORS))

    counts = Counter(k for _, t in odd_texts for k in {key(x) for x in (t or "").split("\n")} - {""})
    want, seen = [], set()
    for i, t in sorted(odd_texts, key=lambda r: (r[0] is not None, r[0] or 0)):
        lines, kept = (t or "").split("\n"), []
        for line in lines:
            repeated = counts[key(line)] >= 10
            if not repeated or (keep_first and key(line) not in seen):
                kept.append(line)
            if repeated:
                seen.add(key(line))
        want.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    result = drop_repeated_lines(odd_documents, keep_first=keep_first)
    assert set(odd_documents.columns) <= set(result.columns)
    got = [tuple(r) for r in result.select("doc_id", "text", "n_lines", "n_dropped").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(w[3] for w in want)


@pytest.mark.parametrize("operator", [near_duplicate_components, exact_duplicates, drop_repeated_lines])
def test_no_documents_give_no_rows(no_documents, operator):
    assert operator(no_documents).count() == 0
