"""Document quality by weak supervision: rules vote or abstain, and their accuracies are learned.

Each rule reads one statistic of a text and votes that the text is good, bad, or neither. No
rule has to be right: expectation-maximisation over the votes of the whole corpus estimates
how often each rule votes which way on good and on bad texts, and a text stays when the
posterior probability of being good, given all its votes, reaches one half.

The corpus is read once for its statistics. The estimation then runs on the counts of vote
patterns, of which there are at most three to the power of the number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackline.operators.joins import store

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
ROUNDS = 25

# First beliefs: how often a vote of each rule is right, and the share of good texts. A rule
# sees one kind of fault (or the absence of all) and abstains on every other text.
RULES = {
    "symbols": 0.98,
    "bars": 0.98,
    "shouting": 0.98,
    "marks": 0.98,
    "repeats": 0.98,
    "duplicate_lines": 0.98,
    "variety": 0.98,
    "word_length": 0.95,
    "plain": 0.95,
}
GOOD_SHARE = 0.85
# Weight of the first beliefs, as a multiple of the votes cast, so that a corpus of any size gets the same verdicts.
# Few texts get votes of two rules, and with less weight the estimates would drift apart from what the rules mean.
BELIEF_WEIGHT = 3.0


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def _repeated_words(windows: str) -> Column:
    """Words covered by windows that occur at least twice, from ``windows``: (hash, start) sorted by hash."""
    starts = F.array_sort(
        F.transform(
            F.filter(
                windows,
                lambda w, k: (F.get(F.col(windows), k - 1)["hash"] == w["hash"]) | (F.get(F.col(windows), k + 1)["hash"] == w["hash"]),
            ),
            lambda w: w["start"],
        )
    )
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda seen, start: F.struct(
            (seen["words"] + F.least(F.lit(WINDOW_WORDS), start - seen["last"])).alias("words"), start.alias("last")
        ),
    )
    return covered["words"]


def text_statistics(documents: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every text, with all columns of ``documents`` dropped but doc_id.

    A word is a run of characters other than space and U+0009 to U+000D. ``n_dup_lines``
    counts lines with a word that equal an earlier line; ``n_repeat_words`` counts words
    inside windows of eight words that occur twice or more in the text, the first included.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = documents.select(
        "doc_id",
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.regexp_replace(text, r"[^#*$%&|<>!\p{Lu}]+", "").alias("marks"),
        lines.alias("lines"),
    )
    hashed = read.select(
        "doc_id",
        F.length(F.regexp_replace("marks", r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.length(F.regexp_replace("marks", r"[^|]+", "")).alias("n_bars"),
        F.length(F.regexp_replace("marks", "[^!]+", "")).alias("n_exclamations"),
        F.length(F.regexp_replace("marks", r"\P{Lu}+", "")).alias("n_capitals"),
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # Runs of 2, 4 and then 8 words: each hash combines two neighbouring runs of half the length.
    windowed = hashed.withColumn("n_distinct", F.size(F.array_distinct("hashes"))).withColumnRenamed("hashes", "windows")
    for length in (1, 2, 4):
        runs = F.size("windows") - length
        windowed = windowed.withColumn(
            "windows",
            F.when(
                runs > 0,
                F.zip_with(F.slice("windows", F.lit(1), runs), F.slice("windows", F.lit(length + 1), runs), lambda a, b: F.xxhash64(a, b)),
            ).otherwise(F.array().cast("array<bigint>")),
        )
    sorted_windows = windowed.withColumn(
        "windows",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.array_sort(F.transform("windows", lambda h, k: F.struct(h.alias("hash"), k.alias("start")))),
        ),
    )
    return sorted_windows.select(
        "doc_id",
        *(F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")),
        F.coalesce(F.when(F.col("windows").isNotNull(), _repeated_words("windows")), F.lit(0)).cast("long").alias("n_repeat_words"),
        *(F.col(c).cast("long").alias(c) for c in ("n_lines", "n_bars", "n_exclamations", "n_capitals", "n_distinct")),
    )


def _votes(stats: DataFrame) -> DataFrame:
    """Add ``votes``: one of G(ood), B(ad) or - (abstains) per rule, in the order of ``RULES``."""
    words = F.col("n_words")
    symbols, bars = _share(F.col("n_symbols") - F.col("n_bars"), words), _share(F.col("n_bars"), words)
    exclamations, capitals = _share(F.col("n_exclamations"), words), _share(F.col("n_capitals"), F.col("word_chars"))
    repeated, same_lines = _share(F.col("n_repeat_words"), words), _share(F.col("n_dup_lines"), F.col("n_lines"))
    # Longer texts repeat more of their words, so the share is taken of at most 1,000.
    distinct, word_chars = F.col("n_distinct") / F.least(words, F.lit(1000)), _share(F.col("word_chars"), words)
    bad = {
        "symbols": symbols > 0.10,
        "bars": bars > 0.15,
        "shouting": (exclamations > 0.30) | (capitals > 0.40),
        "marks": symbols + bars + exclamations > 0.25,
        "repeats": repeated > 0.20,
        "duplicate_lines": same_lines > 0.30,
        "variety": (words >= 50) & (distinct < 0.15),
        "word_length": (word_chars > 14) | (word_chars < 2),
    }
    good = {
        "plain": (symbols < 0.02) & (bars < 0.02) & (exclamations < 0.05) & (capitals < 0.15) & (repeated < 0.05) & (same_lines < 0.10),
    }
    cast = [F.when(bad[r], "B").otherwise("-") if r in bad else F.when(good[r], "G").otherwise("-") for r in RULES]
    return stats.withColumn("votes", F.concat(*cast))


def _posterior(accuracy: dict[str, float], good_share: float) -> Column:
    """Probability that a text is good given its votes; abstaining rules say nothing."""
    odds = F.lit(math.log(good_share / (1 - good_share)))
    for k, rule in enumerate(RULES):
        weight, cast = math.log(accuracy[rule] / (1 - accuracy[rule])), F.substring("votes", k + 1, 1)
        odds = odds + F.when(cast == "G", weight).when(cast == "B", -weight).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def _blend(seen: float, belief: float) -> float:
    return (seen + BELIEF_WEIGHT * belief) / (1 + BELIEF_WEIGHT)


def fit_rules(votes: DataFrame, rounds: int = ROUNDS) -> tuple[dict[str, float], float]:
    """Estimate every rule's accuracy and the share of good texts from ``votes`` by expectation-maximisation.

    Both steps are one aggregate over the counts of vote patterns. The first beliefs keep their
    share of the weight, so no estimate reaches 0 or 1. No rule is taken to be wrong more often
    than right: a bad vote never counts as a sign of quality.
    """
    patterns = store(votes.groupBy("votes").count().coalesce(1), "vote-patterns").frame
    accuracy, good_share = dict(RULES), GOOD_SHARE
    for _ in range(rounds):
        weighed = patterns.withColumn("good", _posterior(accuracy, good_share) * F.col("count"))
        sums = [F.sum("good").alias("good"), F.sum("count").alias("texts")]
        for k, rule in enumerate(RULES):
            cast = F.substring("votes", k + 1, 1)
            agreed = F.when(cast == "G", F.col("good")).when(cast == "B", F.col("count") - F.col("good")).otherwise(0.0)
            sums += [F.sum(agreed).alias(f"right_{rule}"), F.sum(F.when(cast != "-", F.col("count")).otherwise(0)).alias(f"cast_{rule}")]
        total = weighed.agg(*sums).first()
        if not total["texts"]:
            break
        before = good_share
        good_share = _blend(total["good"] / total["texts"], GOOD_SHARE)
        cast = {r: total[f"cast_{r}"] for r in RULES}
        accuracy = {r: max(0.5, _blend(total[f"right_{r}"] / cast[r], RULES[r])) if cast[r] else RULES[r] for r in RULES}
        if abs(before - good_share) < 1e-6:
            break
    return accuracy, good_share


def judge_quality(documents: DataFrame) -> DataFrame:
    """Statistics, votes and verdict for every row of ``documents`` (doc_id, text).

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (fewer than 20 words, or over 30 percent of them repeated), kept (false when
    base_failed, else whether the posterior probability of good is at least one half),
    probability, votes. A NULL text counts as empty, so it fails the base rules. Repeated rows
    are judged alike, further columns are ignored, an empty table gives an empty result.
    """
    judged = store(_votes(text_statistics(documents)), "rule-votes").frame
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    accuracy, good_share = fit_rules(judged)
    return (
        judged.withColumn("base_failed", failed)
        .withColumn("probability", _posterior(accuracy, good_share))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (F.col("probability") >= 0.5)).alias("kept"), "probability", "votes",
        )
    )
