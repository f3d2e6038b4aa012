"""Exact, near and line duplicates against brute force, on rows made for the test."""

from __future__ import annotations

import random
from tidewater.llm.common import connected_components
from tidewater.llm.exact_dedup import exact_duplicates
from tidewater.llm.near_dedup import near_duplicates


def made_up_text(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(words)]


def test_exact_duplicates_keep_the_largest_id(docs):
    rows = exact_duplicates(docs("a b", None, "a b", "", "a  b", "x" * 200_000, "a b")).collect()
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in rows}
    assert got == {0: (6, 3, False), 2: (6, 3, False), 6: (6, 3, True), 1: (3, 2, False),
                   3: (3, 2, True), 4: (4, 1, True), 5: (5, 1, True)}


def test_exact_duplicates_of_nothing(docs):
    assert exact_duplicates(docs("a").limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(100, i) for i in range(101, 120)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in found} == (
        dict.fromkeys(range(10, 31), 10) | dict.fromkeys(range(100, 120), 100))


def test_near_duplicates_match_brute_force(docs):
    rng = random.Random(3)
    texts: list[str | None] = [None, "", "one two", "ONE  two", "one"]
    for _ in range(6):
        base = made_up_text(rng, 80)
        for changes in (0, 0, 1, 2, 5, 9):
            words = list(base)
            for at in rng.sample(range(80), changes):
                words[at] = "changed"
            texts.append(" ".join(words))

    def shingles(text: str | None) -> set[tuple[str, ...]]:
        w = (text or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates(docs(*texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == dict(enumerate(map(len, sets)))
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def removed(rows) -> set[int]:
    return {r["doc_id"] for r in rows.collect() if r["n_removed"]}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
