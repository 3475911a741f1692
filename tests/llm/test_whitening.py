"""Whitened embeddings against sums in exact fractions."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np

from trackline.llm.whitening import exact_products, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, component string"


def made_up_vectors() -> list[tuple]:
    """Made-up vectors of three dimensions: spread, repeated, tied, and some that can't be used."""
    draw = random.Random(3)
    rows = [(k, [draw.gauss(0, 1), draw.gauss(5, 0.3), draw.gauss(-2, 0.1)], "x") for k in range(60)]
    rows += [(100 + k, rows[0][1], None) for k in range(40)] + [(7, rows[7][1], "x"), (None, [0.5, 0.25, 0.125], "x")]
    bad = [None, [], [1.0, None, 2.0], [1.0, math.nan, 2.0], [math.inf, 0.0, 0.0], [1.0, 2.0]]
    return rows + [(200 + k, v, "x") for k, v in enumerate(bad)]


def test_whitening_matches_exact_fractions(spark):
    rows = made_up_vectors()
    got = whiten_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    grid = [(i, tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v)) for i, v, _ in rows[:102]]
    fitted = sorted({x for _, x in grid})
    n, sums = len(fitted), [sum(x[d] for x in fitted) for d in range(3)]
    centred = [[Fraction(n * x[d] - sums[d], n) for d in range(3)] for x in fitted]
    covariance = np.array([[float(sum(c[a] * c[b] for c in centred) / n) for b in range(3)] for a in range(3)])
    values, basis = np.linalg.eigh(covariance)
    assert len(got) == 3 * len(grid)
    by_row: dict = {}
    for r in got:
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert math.isclose(r["explained"], values[::-1][r["component"] - 1] / values.sum(), rel_tol=1e-9)
        by_row.setdefault(r["vec_id"], {})[r["component"]] = (int(r["deviation"]), r["whitened"])
    signs = {}
    for i, x in grid:
        deviation = sum((n * x[d] - sums[d]) ** 2 for d in range(3))
        for component, (found, whitened) in by_row[i].items():
            want = sum(float(Fraction(n * x[d] - sums[d], n)) * basis[d, 3 - component] for d in range(3)) / math.sqrt(values[3 - component])
            sign = signs.setdefault(component, 1 if want * whitened >= 0 else -1)
            assert found == deviation and abs(whitened - sign * want) < 1e-9


def test_products_are_exact_for_any_longs():
    draw = np.random.default_rng(1)
    for low, high, rows in ((0, 2, 1), (-5, 90, 200), (-(2**63), 2**63 - 1, 70)):
        x = draw.integers(low, high, (rows, 4))
        x[:, 2] = x[0, 2]
        exact = x.astype(object)
        assert (exact_products(x) == exact.T @ exact).all()


def test_vectors_without_variance_and_no_vectors(spark):
    alike = whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in alike] == [(1, 0, None, None)] * 4
    assert whiten_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    flat = whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [3.0, 2.0], "x")], SCHEMA)).collect()
    assert {(r["component"], r["whitened"]) for r in flat} == {(1, -1.0), (1, 1.0), (2, None)}
