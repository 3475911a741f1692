"""Classifiers on held-out rows, quality rules against direct counts, URL verdicts and shards."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trackline.llm.quality_rules import RULES, fit_rules, judge_quality
from trackline.llm.quality_score import quality_scores
from trackline.llm.sharding import place_on_shards, slot_owners
from trackline.llm.toxicity import toxicity_scores
from trackline.llm.url_filter import filter_urls
from tests.llm.conftest import words


def tables(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_toxicity_held_out(spark, data_root):
    """Clean texts are left alone, and most held-out texts with three or more insults are found."""
    documents, labels = tables(spark, f"{data_root}/sf0.1")
    insults = F.size(F.regexp_extract_all(F.lower("text"), F.lit("trash|pathetic|idiot|disgusting|worthless|stupid|clown|loser|scum|moron"), F.lit(0)))
    rows = toxicity_scores(documents, labels).where("held_out").join(labels, "doc_id").join(documents.select("doc_id", insults.alias("insults")), "doc_id").collect()
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1 and r["insults"] >= 3]
    assert sum(clean) <= 0.005 * len(clean) and sum(toxic) >= 0.85 * len(toxic) > 0


def test_quality_held_out(spark, data_root):
    documents, labels = tables(spark, f"{data_root}/sf0.1")
    rows = quality_scores(documents, labels).where("held_out").join(labels, "doc_id").collect()
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.98 * len(rows) > 0


@pytest.mark.parametrize("scorer, label", [(toxicity_scores, "toxic"), (quality_scores, "quality")])
def test_scorers_take_odd_rows_and_no_rows(spark, odd_documents, odd_texts, no_documents, scorer, label):
    labels = spark.createDataFrame([(i, k % 2) for k, (i, _) in enumerate(odd_texts)] + [(None, 1), (11, None)], f"doc_id long, {label} int")
    got = scorer(odd_documents, labels).collect()
    assert len(got) == len(odd_texts) and all(0 <= r["score"] <= 1 for r in got)
    assert scorer(no_documents, labels).count() == 0
    assert scorer(odd_documents, labels.limit(0)).count() == len(odd_texts)


def base_counts(text: str | None) -> tuple:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(found[k : k + 8]) for k in range(len(found) - 7))
    covered = {p for k in range(len(found) - 7) if windows[tuple(found[k : k + 8])] > 1 for p in range(k, k + 8)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_rules_count_right_and_separate_junk(spark, odd_texts, no_documents):
    """Made-up corpus: prose, and texts with one kind of fault each."""
    good = [(1000 + k, words(k, 80)) for k in range(60)]
    faulty = [(2000 + k, words(k, 80).replace(" ", "### ")) for k in range(6)] + [(2100 + k, words(k, 80).upper().replace(" ", "!! ")) for k in range(6)]
    twice = [(3000, "\n".join([words(4, 30)] * 2 + [words(5, 90)])), (3001, words(6, 9) + " " + words(7, 40) + " " + words(6, 9))]
    rows = odd_texts + good + faulty + twice
    result = judge_quality(spark.createDataFrame(rows, "doc_id long, text string"))
    got = result.collect()
    assert sorted((str(r[0]), *r[1:6]) for r in got) == sorted((str(i), *base_counts(t)) for i, t in rows)
    kept = {r["doc_id"] for r in got if r["kept"]}
    assert {i for i, _ in good} <= kept and not kept & {i for i, _ in faulty}
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    assert judge_quality(no_documents).count() == 0


def test_rule_accuracies_do_not_depend_on_the_corpus_size(spark):
    """Made-up votes: most texts are plain, some get one lone bad vote, a few get two."""
    lone, both = (["-"] * len(RULES) for _ in range(2))
    lone[0] = both[0] = both[3] = "B"
    mix = [("-" * (len(RULES) - 1) + "G", 90), ("".join(lone), 6), ("".join(both), 4)]
    fits = []
    for times in (1, 1000):
        votes = spark.createDataFrame(mix, "votes string, n int").select("votes", F.explode(F.sequence(F.lit(1), F.col("n") * times)).alias("k"))
        fits.append(fit_rules(votes.select("votes")))
    (small, share), (large, large_share) = fits
    assert share == pytest.approx(large_share) and small == pytest.approx(large)
    assert all(0.5 <= a < 1 for a in small.values()) and small["symbols"] > 0.9


def test_urls_follow_the_longest_rule_then_trust(spark):
    """Made-up pages: bad.io links to a blocked host, good.io is linked from an allowed one."""
    pages = [
        (1, "https://A.Net/x?q", None), (2, "http://www.example.net/en/1#t", '<a href="https://good.io/a">'), (3, "https://bad.io/", "<a href='//a.net/x'>"),
        (4, "https://good.io", ""), (5, "no url", None), (6, None, None), (7, "ftp://notanet/net/", ""), (1, "https://A.Net/x?q", None),
    ]
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow")], "rule string, verdict string")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit("x"))
    got = sorted(tuple(r) for r in filter_urls(frame, rules).collect())
    assert got == [
        (1, "a.net", "/x", "net/", "block"), (1, "a.net", "/x", "net/", "block"), (2, "www.example.net", "/en/1", "example.net/en/", "allow"),
        (3, "bad.io", "/", None, "block"), (4, "good.io", "", None, "allow"), (5, "", "", None, "allow"), (6, "", "", None, "allow"),
        (7, "notanet", "/net/", None, "allow"),
    ]
    assert filter_urls(frame.limit(0), rules).count() == 0


def test_partly_blocked_hosts_pass_on_distrust_unless_mostly_clean(spark):
    """Made-up pages: rules block two of five pages of half.io and one of five of clean.io."""
    urls = [f"https://half.io/{p}" for p in ("x/1", "x/2", "a", "b", "c")] + [f"https://clean.io/{p}" for p in ("x/1", "a", "b", "c", "d")]
    pages = [(k, url, "") for k, url in enumerate(urls)]
    pages += [(20, "https://to-half.io/", '<a href="https://half.io/a">'), (21, "https://to-clean.io/", '<a href="https://clean.io/a">')]
    rules = spark.createDataFrame([("half.io/x/", "block"), ("clean.io/x/", "block")], "rule string, verdict string")
    judged = filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).where("rule is null")
    got = {(r["host"], r["verdict"]) for r in judged.collect()}
    assert got == {("half.io", "block"), ("to-half.io", "block"), ("clean.io", "allow"), ("to-clean.io", "allow")}


def test_distrust_reaches_the_end_of_a_long_chain_of_links(spark):
    """Made-up pages: each host links to the next one, and the last is blocked."""
    pages = [(k, f"https://h{k}.io/", f'<a href="https://h{k + 1}.io/">') for k in range(20)]
    rules = spark.createDataFrame([("h19.io/", "block")], "rule string, verdict string")
    judged = filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert {r["verdict"] for r in judged.collect()} == {"block"}


def test_slots_match_taking_turns():
    """A plain loop over whole preference lists claims the same slots."""
    import hashlib

    names, slots = ["a", "b", "c"], 101
    lists = {}
    for name in names:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        first, step = int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:], "big") % (slots - 1) + 1
        lists[name] = [(first + k * step) % slots for k in range(slots)]
    owners: dict[int, str] = {}
    while len(owners) < slots:
        for name in names:
            if len(owners) < slots:
                owners[next(s for s in lists[name] if s not in owners)] = name
    assert slot_owners(names, slots) == [owners[s] for s in range(slots)]


def test_shards_are_even_and_stable(spark, odd_documents, odd_texts):
    names = [f"s{k}" for k in range(20)]
    before, after = slot_owners(names, 5003), slot_owners(names[:-1], 5003)
    shares = Counter(before).values()
    assert max(shares) - min(shares) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != "s19")
    assert moved < 0.1 * len(before)
    placed = place_on_shards(odd_documents, names, 5003).collect()
    assert Counter(r["doc_id"] for r in placed) == Counter(i for i, _ in odd_texts)
    assert all(r["shard"] == before[r["slot"]] for r in placed)
    assert len({(r["doc_id"], r["slot"]) for r in placed}) == len({i for i, _ in odd_texts})
    assert place_on_shards(odd_documents.limit(0), names, 5003).count() == 0
    with pytest.raises(ValueError):
        slot_owners(names, 5000)
