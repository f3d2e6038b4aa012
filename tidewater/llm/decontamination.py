"""Finding and removing passages of benchmark items in training documents.

The items form one generalised suffix automaton: it has a path for every run of
words that any item contains.  A document's words are streamed through it once;
the automaton always knows the longest run of item words that ends at the
current word.  Runs of at least a window's length are leaks, and so are whole
items that are shorter than a window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import read_table

BLOCK_WORDS = 100_000  # item words in one automaton, which every worker holds
# Bytes to lower case; ASCII other than digits and letters to spaces.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127
              else 32 for c in range(256))


def fold(text: str | None) -> bytes:
    """The text's bytes with only words and spaces, each at its old place."""
    return (text or "").encode().translate(_FOLD)


class ItemAutomaton:
    """Suffix automaton of many word sequences that knows which items a run is in."""

    def __init__(self, window: int):
        self.window, self.vocabulary = window, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[tuple[str, list[int]]] = []
        self.shortest = window

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, word: int) -> int:
        """The state for exactly the runs of ``p`` followed by ``word``."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def add(self, item: str, words: list[bytes]) -> None:
        ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
        if not ids:
            return
        self.items.append((item, ids))
        self.shortest = min(self.shortest, len(ids))
        last = 0
        for word in ids:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, p = self._state(self.length[last] + 1, {}, 0), last
            while p >= 0 and word not in self.next[p]:
                self.next[p][word] = new
                p = self.link[p]
            if p >= 0:
                self.link[new] = self._split(p, word)
            last = new

    def finish(self) -> ItemAutomaton:
        """Note at each state the items whose windows, or which as a whole, end there."""
        n = len(self.next)
        self.found: list[set[str] | None] = [None] * n
        self.whole: list[dict[int, set[str]] | None] = [None] * n
        order = sorted(range(1, n), key=self.length.__getitem__)
        for v in order:
            if self.length[v] >= self.window:
                up = self.link[v]
                self.found[v] = self.found[up] if self.length[up] >= self.window else set()
        for item, ids in self.items:
            v = 0
            for word in ids:
                v = self.next[v][word]
                if self.found[v] is not None:
                    self.found[v].add(item)
            if len(ids) < self.window:
                self.whole[v] = self.whole[v] or {}
                self.whole[v].setdefault(len(ids), set()).add(item)
        self.above = [0] * n  # nearest state at or above with whole items
        for v in order:
            self.above[v] = v if self.whole[v] else self.above[self.link[v]]
        del self.items
        return self

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words (from, to) inside leaks, and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False]))))
        for a, b in edges.reshape(-1, 2):
            if b - a >= self.shortest:  # other runs of known words can't hold a leak
                self._stream(ids[a:b].tolist(), int(a), spans, items)
        return spans, items

    def _stream(self, ids: list[int], start: int, spans: list, items: set[str]) -> None:
        v = matched = 0
        for at, word in enumerate(ids, start + 1):
            while v and word not in self.next[v]:
                v = self.link[v]
                matched = self.length[v]
            if word in self.next[v]:
                v, matched = self.next[v][word], matched + 1
            if matched >= self.window:
                spans.append((at - matched, at))
                items |= self.found[v]
            whole = self.above[v]
            while whole:
                for n, names in self.whole[whole].items():
                    if n <= matched:
                        spans.append((at - n, at))
                        items |= names
                whole = self.above[self.link[whole]]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(b, merged[-1][1])
        else:
            merged.append((a, b))
    return merged


def automata(items: DataFrame, window: int) -> Iterator[ItemAutomaton]:
    """Automata that together hold all items, each of bounded size."""
    rows = items.where("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    size, block = 0, ItemAutomaton(window)
    for item, text in rows.toLocalIterator():
        words = fold(text).split()
        if size and size + len(words) > BLOCK_WORDS:
            yield block.finish()
            size, block = 0, ItemAutomaton(window)
        block.add(item, words)
        size += len(words)
    yield block.finish()


ADDED = ("n_words", "leaks", "leaked_items")


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Add to documents, or replace, ``n_words``, ``leaks`` and ``leaked_items``.

    ``leaks`` lists word positions from, to, from, to, ... of the merged spans
    that are in ``items`` (columns ``item_id``, ``text``); ``leaked_items``
    lists the ids as text.  Words are runs of digits, letters and characters
    beyond ASCII, without regard to the case of A to Z.  Null and empty texts
    have no words.  Items without words match nothing.
    """
    docs = docs.drop(*ADDED)
    out, columns = docs.select("*", F.lit(0).cast("long").alias("n_words"),
                               F.array().cast("array<int>").alias("leaks"),
                               F.array().cast("array<string>").alias("leaked_items")), docs.columns
    schema = out.schema
    for block in automata(items, window):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                counts, leaks, names = [], [], []
                for text, old, had in zip(batch["text"], batch["leaks"], batch["leaked_items"],
                                          strict=True):
                    words = fold(text).split()
                    spans, items = shared.value.scan(words)
                    spans += zip(old[::2], old[1::2], strict=True)
                    counts.append(len(words))
                    leaks.append([x for span in merge_spans(spans) for x in span])
                    names.append(sorted(items.union(had)))
                yield batch[columns].assign(n_words=counts, leaks=leaks, leaked_items=names)

        out = out.mapInPandas(scan, schema)
    return out


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = 10,
                 max_coverage: float = 0.5) -> DataFrame:
    """Documents without their leaked passages; those of which more than
    ``max_coverage`` of the words leaked go as a whole.

    Other documents, null and empty texts among them, and all columns stay as they are.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, leaks: pd.Series) -> pd.Series:
        cleaned = []
        for text, spans in zip(texts, leaks, strict=True):
            if not len(spans):
                cleaned.append(text)
                continue
            raw, at, kept = text.encode(), 0, []
            places = [m.span() for m in re.finditer(rb"[^ ]+", fold(text))]
            for a, b in zip(spans[::2], spans[1::2], strict=True):
                kept.append(raw[at:places[a][0]])
                at = places[b - 1][1]
            cleaned.append(b"".join([*kept, raw[at:]]).decode())
        return pd.Series(cleaned, dtype=object)

    # Columns of the documents that have the names of added ones step aside meanwhile.
    aside = {c: f"_own_{c}" for c in ADDED if c in docs.columns}
    found = find_leaks(docs.withColumnsRenamed(aside), items, window)
    leaked = F.aggregate(F.transform("leaks", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
                         F.lit(0), lambda a, b: a + b)
    return found.where((F.size("leaks") == 0) | (leaked <= max_coverage * F.col("n_words"))
                       ).withColumn("text", cut("text", "leaks")).drop(*ADDED).withColumnsRenamed(
        {own: c for c, own in aside.items()})


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = find_leaks(read_table(spark, folder, "documents").select("doc_id", "text"),
                       read_table(spark, folder, "benchmark"))
    hits = F.aggregate(F.transform("leaks", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
                       F.lit(0).cast("long"), lambda a, b: a + b)
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"),
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
        (F.size("leaks") > 0).alias("contaminated"))
