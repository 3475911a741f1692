"""License notices against a search that allows errors at every place of the text."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from trackline.llm.license_notices import NOTICES, PHRASES, find_notice, license_labels, license_score, prepare, scan_notices
from tests.llm.conftest import words


def edits_to_find(pattern: str, text: str) -> int:
    """Fewest insertions, deletions and changes that turn some part of ``text`` into ``pattern``."""
    row = [0] * (len(text) + 1)
    for k, letter in enumerate(pattern, 1):
        row, before = [k], row
        for j, other in enumerate(text, 1):
            row.append(min(before[j - 1] + (letter != other), before[j] + 1, row[-1] + 1))
    return min(row)


def damaged(draw: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = draw.randrange(len(text))
        text = draw.choice([text[:at] + text[at + 1 :], text[:at] + "q" + text[at:], text[:at] + "q" + text[at + 1 :]])
    return text


def test_pieces_find_what_a_full_search_finds():
    """Made-up texts that hold notices with zero to ten random edits."""
    draw, hits = random.Random(11), 0
    plain = [n for n in NOTICES if "[" not in n]
    for k in range(300):
        notice = draw.choice(plain)
        text = f" {words(k, 12)} {damaged(draw, notice, draw.randint(0, 10))} {words(k + 999, 12)} "
        ready = prepare(notice, NOTICES[notice])
        found = list(find_notice(text.encode(), ready))
        assert bool(found) == (edits_to_find(notice, text) <= ready.edits)
        assert all(edits <= ready.edits and edits_to_find(notice, text[a:b]) <= edits for a, b, edits in found)
        hits += bool(found)
    assert 100 < hits < 290


def phrase_places(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(found)) if found[k : k + len(phrase.split())] == phrase.split()]
    return len(found), sorted(places)


def test_phrases_match_word_by_word_search(spark, odd_texts, no_documents):
    """Made-up texts around real license names."""
    more = [
        "Under the MIT License. under-the mit\nlicense", "CC BY-NC 4.0 cc by nc", "ÉUnder the MIT license", "Apache License, Version 2.0, apache license version 20",
        "under the mit licenses", "é cc by nc É" * 3,
    ]
    rows = odd_texts + [(500 + k, text) for k, text in enumerate(more)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_words string")
    got = [(str(r["doc_id"]), r["n_words"], [(s["first_word"], s["label"]) for s in r["phrases"]]) for r in scan_notices(docs).collect()]
    assert sorted(got) == sorted((str(i), *phrase_places(t)) for i, t in rows)
    assert scan_notices(no_documents).count() == 0


def test_spans_labels_and_scores(spark):
    texts = [
        "licensed under the GNU Genral Public Licence, version 3.", "Released under the MIT license", "GNU General Public License version 4", "no notice", None,
        "Apache Licence, Version 2.0; GNU Lesser General Public License",
    ]
    found = scan_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = found.select("doc_id", "notices", license_labels("phrases", "notices").alias("labels"), license_score().alias("score")).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == ["gpl-3", "mit", "", "", "", "apache-2,lgpl"]
    assert [round(r["score"], 1) for r in rows] == [0.8, 1.0, 0.0, 0.0, 0.0, 1.0]
    assert [tuple(s) for s in rows[0]["notices"]] == [("gpl-3", 3, 6, 2, "gnu genral public licence version 3")]
