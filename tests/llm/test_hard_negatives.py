"""Hard negatives against a search of all rows.  All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidewater.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


def plain(rows, every):
    """All (anchor, positive, rank, negative, scores), by comparing everything."""
    ok = [(i, [math.floor(256 * float(np.float32(x))) for x in v], y) for i, v, y, _ in rows
          if i is not None and v is not None and y is not None
          and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, y in [r for r in ok if r[0] % every == 0]:
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, w, z in ok)
        for p, j, _ in [s for s in scored if s[2] == y and s[1] != i][:5]:
            fit = [s for s in scored if s[2] != y and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out += [(i, j, n + 1, k, -p, -s) for n, (s, k, _) in enumerate(fit[:3])]
    return sorted(out)


def vectors(n, width, labels, seed):
    rng = np.random.default_rng(seed)
    v = rng.normal(size=(n, width)) / width ** .5 + rng.normal(size=(labels, width))[
        rng.integers(0, 3, n) % labels] * .3
    v[n // 3: n // 2] = v[n // 3]  # many equal vectors
    return [(i, [float(x) for x in v[i]], int(rng.integers(0, labels)), 0.0) for i in range(n)]


@pytest.mark.parametrize("tree_rows", [32_768, 90])
def test_equal_to_a_search_of_all_rows(spark, docs, monkeypatch, tree_rows):
    monkeypatch.setattr(hn, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", 40)
    rows = vectors(600, 6, 4, 1)
    rows += [(700, None, 1, 0.), (None, [1.] * 6, 1, 0.), (705, [1.] * 6, None, 0.),
             (710, [1., None, 1., 1., 1., 1.], 2, 0.), (715, [math.inf] * 6, 2, 0.),
             (720, [math.nan] * 6, 2, 0.), (725, [2., 1.], 2, 0.), (730, [], 1, 0.)]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 5 = 0")
    expected = plain(rows, 5)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 300


def test_nothing_to_compare(spark, docs):
    for rows in ([], [(0, [1., 0.], 1, 0.)], [(0, [1.], 1, 0.), (1, [1.], 1, 0.)]):
        assert hn.hard_negatives(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_boxes_leave_out_what_cannot_be_better():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 3)) * 2000
    points = np.repeat(centres, 600, 0) + rng.normal(size=(24_000, 3))
    tree = hn.build_tree(np.zeros(len(points), int), points.astype(np.int64))
    assert sorted(np.concatenate(tree.rows)) == list(range(len(points)))
    best, visited = [-np.inf], []
    anchor = centres[:1].astype(np.int64)

    def visit(i, rows):
        visited.append(len(rows))
        best[0] = max(best[0], (points[rows].astype(np.int64) @ anchor[0]).max())

    hn.best_first(tree, anchor, np.float64, lambda i, lo, up, a, b: up >= best[0], visit)
    assert best[0] == (points.astype(np.int64) @ anchor[0]).max()
    assert sum(visited) < len(points) / 5
