"""Small made-up documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, score double, n_lines string, component_id string"


def words(seed: int, n: int) -> str:
    """Made-up prose: ``n`` random syllable words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ter", "us", "en"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: nulls, empties, copies, near copies, shared lines, a long text, accents, repeated rows."""
    base, long = words(1, 60), words(2, 30_000)
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "One"), (6, "a b c d"), (7, "a b c d e")]
    rows += [(10 + k, base) for k in range(5)]
    rows += [(20 + k, base + f" tail{k}") for k in range(5)]
    rows += [(30, long), (31, long + " end"), (32, "É" * 50 + " x"), (33, "emoji \U0001f600 \U0001f600\n\n  x  \r\n")]
    rows += [(40 + k, f"{words(40 + k, 40)}\n Shared LINE \n{words(60 + k, 5)}\nshared line") for k in range(12)]
    return rows + [(7, "a b c d e"), (None, "no id here at all"), (None, "no id here at all")]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The made-up texts with further columns, some of them NULL and some named like the operators' own."""
    return spark.createDataFrame([(i, t, None, 1.0, "x", None) for i, t in odd_texts], COLUMNS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
