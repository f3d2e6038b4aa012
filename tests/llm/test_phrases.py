"""Collocations against a plain count of every phrase.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidewater.llm import phrases


def plain_collocations(docs, at_least, top):
    """(lang, rank, phrase, a, l, r, n, score) from (lang, text) rows."""
    out = []
    for lang in {d[0] or "und" for d in docs}:
        f = Counter()
        for _, text in [d for d in docs if (d[0] or "und") == lang]:
            text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
                words = re.findall(r"[^\x20\x09]+", piece)
                for k in (1, 2, 3):
                    f.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: c for p, c in f.items() if len(p) > 1 and c >= at_least}
        rows = []
        for p, a in found.items():
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                 for k in range(1, len(p)))
            if not any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * c >= 50 * a
                       for q, c in found.items()):
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s)
                for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def make(spark, rows):
    return spark.createDataFrame([(i, t, lang, "x") for i, (lang, t) in enumerate(rows)],
                                 "doc_id long, text string, lang string, phrase string")


@pytest.fixture
def texts():
    rng = random.Random(5)
    words = ["Of", "the", "new", "York", "city", "é,", "a.", "b", "c!", "\t", "d\x85e", "ÀB", "x\n"]
    weights = [9, 9, 5, 5, 4, 2, 2, 4, 2, 2, 1, 1, 1]
    return [(rng.choice(["en", "en", "fr", None]), " ".join(
        "new york  city" if rng.random() < .1 else w for w in rng.choices(words, weights, k=60)))
        for _ in range(120)] + [("en", None), ("en", ""), ("de", "once only"), ("en", " . ")]


@pytest.mark.parametrize("top", [5, 2000])
def test_equal_to_a_plain_count(spark, docs, texts, top):
    got = phrases.collocations(make(spark, texts), top=top)
    assert sorted(map(tuple, got.collect())) == plain_collocations(texts, 10, top)


def test_phrases_that_the_sample_missed_are_found(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(phrases, "SAMPLE_OF", 10**9)  # proposes nothing
    got = phrases.collocations(make(spark, texts), at_least=7)
    assert sorted(map(tuple, got.collect())) == plain_collocations(texts, 7, 2000)


def test_chunks_of_any_size_give_the_same_counts(spark, docs, texts, monkeypatch):
    whole = {tuple(r) for r in phrases.count_phrases(make(spark, texts)).collect()}
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 100)
    assert {tuple(r) for r in phrases.count_phrases(make(spark, texts)).collect()} == whole


def test_no_documents(spark, docs):
    assert phrases.collocations(make(spark, [])).count() == 0
