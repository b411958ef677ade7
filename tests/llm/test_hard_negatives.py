"""Hard negatives against a scan of all pairs of an anchor and a row. Vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tickflow.llm import hard_negatives as hn

SCHEMA = "id long, label long, vector array<float>, rank int"


def usable(vector) -> bool:
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


def plain(rows: list[tuple], positives: int = 5, negatives: int = 10) -> list[tuple]:
    rows = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, label, v, _ in rows if label is not None and usable(v)]
    width = max([len(v) for *_, v in rows], default=0)
    rows = [(i, label, np.pad(v, (0, width - len(v)))) for i, label, v in rows]
    out = []
    for anchor, own, vector in (r for r in rows if r[0] % 100 == 0):
        scored = sorted((-int(v @ vector), i, label) for i, label, v in rows)
        near = [(i, -s) for s, i, label in scored if label == own and i != anchor][:positives]
        for positive, p in near:
            found = [(i, -s) for s, i, label in scored if label != own and 30 * p <= -100 * s <= 90 * p][:negatives]
            out += [(anchor, positive, k, i, p, s) for k, (i, s) in enumerate(found, 1)]
    return sorted(out)


def mined(spark, rows: list[tuple]) -> list[tuple]:
    table = hn.usable_vectors(spark.createDataFrame(rows, SCHEMA))
    return sorted(map(tuple, hn.hard_negatives(table, table.where("id % 100 = 0")).collect()))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    r = np.random.default_rng(4)
    centres = r.normal(size=(6, 8))
    made = [(k, int(r.integers(3)), (centres[k % 6] + 0.4 * r.normal(size=8)).tolist(), 1) for k in range(1200)]
    # Many equal vectors, so that most scores tie; then rows that can't take part, and a short one.
    made += [(2000 + k, k % 2, [0.5] * 8, 1) for k in range(300)]
    made += [(3000, None, [1.0] * 8, 1), (3100, 1, None, 1), (3200, 1, [float("nan")] * 8, 1), (3300, 1, [None] * 8, 1), (3400, 0, [float("inf")] * 8, 1), (3500, 1, [1.0, 2.0], 1), (3600, 2, [], 1)]
    return made


def test_negatives_equal_a_full_scan(spark, rows):
    assert mined(spark, rows) == plain(rows)


def test_the_search_stops_early_and_stays_exact(rows):
    rows = [r for r in rows if r[1] is not None and usable(r[2]) and len(r[2]) == 8]
    vectors = np.floor(256 * np.array([r[2] for r in rows]))
    words = hn.learn_codebook(vectors[:, :4]), hn.learn_codebook(vectors[:, 4:])
    block = hn.Block.of(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), vectors, words)
    for anchor in vectors[:20]:
        scores = vectors @ anchor
        bounds = list(block.descending(anchor))
        assert [b for b, *_ in bounds] == sorted((b for b, *_ in bounds), reverse=True)
        assert sum(stop - start for _, start, stop in bounds) == len(rows)
        assert all((block.vectors[start:stop] @ anchor).max() <= b for b, start, stop in bounds)
        (ids, best), = block.search(anchor, [(lambda at: np.ones(len(at), bool), 7, -np.inf, np.inf)])
        assert best.tolist() == sorted(scores, reverse=True)[:7]


def test_no_rows_or_anchors(spark, rows):
    assert mined(spark, []) == []
    assert mined(spark, [r for r in rows if r[0] % 100]) == []
    assert mined(spark, [(100, 1, [1.0, 1.0], 1)]) == []
