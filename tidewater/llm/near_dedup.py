"""Near-duplicate documents by a chosen-path set similarity join.

Every document is a set of word shingles, sketched by 64 minwise tokens.  A tree
sends documents down branches: each node chooses a few of the 64 positions, and
documents with the same token there share a branch.  Similar documents share
most tokens, so they stay together; others part after a step or two.  Nodes with
few documents are compared exhaustively.  Several independent trees make it
unlikely that a similar pair is parted in all of them.

Sketches only find clusters of documents that may be linked.  Within these, the
links are confirmed on the full sets.  Documents with equal sets travel as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import (attach, attach_checked, connected_components, read_table,
                                  stored)

POSITIONS = 64
TREES = 10
#: Branches of a document at a node, on average.  Of a pair with similarity s, s
#: times as many stay together; above 1 / s, pairs are rarely parted for good.
BRANCHING = 1.5
NODE_LIMIT = 2000  # documents that one comparison holds
#: Share of equal minwise tokens from which a pair is looked at: 0.8 less more
#: than three standard deviations of an estimate from 64 tokens.
MAYBE = 0.62
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """Hashed word shingles of texts; remembers the hashes of words."""

    def __init__(self, size: int):
        self.size, self.words = size, {}

    def sets(self, texts: list[str | None]) -> list[np.ndarray]:
        """Sorted distinct shingle hashes of each text.  A text with fewer words
        than a shingle is one shingle as a whole; one without words has none."""
        if len(self.words) > 300_000:
            self.words.clear()
        known, out = self.words, []
        for text in texts:
            words = (text or "").encode().lower().split()
            for word in set(words).difference(known):
                known[word] = xxhash.xxh3_64_intdigest(word)
            h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
            n = min(self.size, len(h))
            total = np.full(len(h) - n + 1 if n else 0, n, np.uint64)
            for j in range(n):
                total = (total ^ h[j:len(h) - n + 1 + j]) * _MIX
                total ^= total >> np.uint64(29)
            out.append(np.unique(total))
        return out


def minwise(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each non-empty set under each of 64 hash functions."""
    rng = np.random.default_rng(7)
    odd = rng.integers(0, 2**63, POSITIONS, np.uint64) * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 2**63, POSITIONS, np.uint64)
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(((values ^ s) * a) >> np.uint64(33), starts)
                     for a, s in zip(odd, shift, strict=True)], axis=1).astype(np.int32)


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, set_hash, tokens`` (minwise; null for an empty set)."""
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(shingle_words)
        for batch in batches:
            for i in range(0, len(batch), 200):
                part = batch[i:i + 200]
                sets = shingler.sets(part["text"].tolist())
                full, tokens = [s for s in sets if len(s)], [None] * len(sets)
                if full:
                    rows = iter(minwise(full))
                    tokens = [next(rows).tobytes() if len(s) else None for s in sets]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"], "n_shingles": list(map(len, sets)),
                    "set_hash": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "tokens": tokens})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        make, f"doc_id {kind}, n_shingles long, set_hash binary, tokens binary")


def _branches(rows: DataFrame, trees: int) -> DataFrame:
    """Children of nodes: ``rows`` has ``node`` and ``id, tokens``.

    A node's own hash chooses its positions, the same for all its documents.
    """
    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(POSITIONS, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
        for batch in batches:
            if not len(batch):
                continue
            tokens = np.frombuffer(b"".join(batch["tokens"].to_pylist()), np.int32).reshape(
                -1, POSITIONS)
            nodes = batch["node"].to_numpy().view(np.uint64)
            for tree in range(trees):
                draw = (nodes[:, None] + np.array([tree + 1], np.uint64) * _MIX) ^ places
                draw = (draw ^ (draw >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
                draw = (draw ^ (draw >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
                row, at = np.nonzero((draw >> np.uint64(40)) < int(
                    BRANCHING / POSITIONS * (1 << 24)))
                child = (draw[row, at] ^ tokens[row, at].astype(np.uint64)) * _MIX
                child ^= child >> np.uint64(32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(child.view(np.int64)), batch["node"].take(pa.array(row)),
                     batch["id"].take(pa.array(row))], names=["node", "parent", "id"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("node", "id", "tokens").mapInArrow(
        branch, f"node long, parent long, id {kind}")


def _compare(members: DataFrame, payload: str, link: Callable[[list], np.ndarray]) -> DataFrame:
    """Links ``a, b`` within groups: ``members`` has ``node, size, id`` and ``payload``.

    ``link`` gets the payloads of a group and returns for each the position of
    the first one it is connected with.  A group beyond ``NODE_LIMIT`` is dealt
    into blocks, and every two blocks are compared by a task of their own.
    """
    blocks = F.ceil(F.col("size") / (NODE_LIMIT // 2)).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = members.withColumn("blocks", F.when(F.col("size") > NODE_LIMIT, blocks).otherwise(1)
                               ).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keyed = dealt.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other"))
                         .alias("task"), "id", payload)
    kind = members.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: pd.DataFrame | None = None
        for batch in batches:
            for i in range(0, len(batch), 2000):
                part = batch[i:i + 2000]
                rest = part if rest is None else pd.concat([rest, part])
                task = rest["task"].to_numpy()
                last = np.searchsorted(task, task[-1])  # this group may go on
                yield links(rest[:last])
                rest = rest[last:]
        if rest is not None:
            yield links(rest)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        task, ids, values = rows["task"].to_numpy(), rows["id"].to_numpy(), rows[payload].tolist()
        ends = np.flatnonzero(np.diff(task)) + 1
        a, b = [], []
        for start, end in zip([0, *ends], [*ends, len(rows)], strict=True):
            if end - start > 1:
                to = link(values[start:end])
                apart = np.flatnonzero(to != np.arange(end - start))
                a.append(ids[start + apart])
                b.append(ids[start + to[apart]])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)} if a else
                            {"a": [], "b": []})

    return keyed.repartition("task").sortWithinPartitions("task").mapInPandas(
        run, f"a {kind}, b {kind}").distinct()


def _reach(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """First member of each member's component; ``similar(i, others)`` tells
    which others are linked with i.  Each is asked only about those not reached."""
    first, open_ = np.arange(n), np.arange(n)
    while len(open_):
        root, queue, open_ = open_[0], [open_[0]], open_[1:]
        while queue and len(open_):
            hit = similar(queue.pop(), open_)
            queue.extend(open_[hit])
            first[open_[hit]] = root
            open_ = open_[~hit]
    return first


def _maybe_linked(tokens: list[bytes]) -> np.ndarray:
    table = np.frombuffer(b"".join(tokens), np.int32).reshape(-1, POSITIONS)
    return _reach(len(table), lambda i, others: (table[others] == table[i]).mean(axis=1) >= MAYBE)


def _linked(shingle_words: int, percent: int) -> Callable[[list], np.ndarray]:
    def link(texts: list[str]) -> np.ndarray:
        sets = Shingler(shingle_words).sets(texts)
        sizes = np.array([len(s) for s in sets])
        values, flat = np.unique(np.concatenate(sets), return_inverse=True)
        starts, marked = np.cumsum(sizes) - sizes, np.zeros(len(values), bool)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            marked[flat[starts[i]:starts[i] + sizes[i]]] = True
            both = np.add.reduceat(marked[flat], starts, dtype=np.int64)[others]
            marked[:] = False
            return 100 * both >= percent * (sizes[i] + sizes[others] - both)

        return _reach(len(sets), similar)

    return link


def _candidates(sketches: DataFrame) -> DataFrame:
    """Links between documents whose sketches agree, found in all trees."""
    found, level, trees = [], sketches.withColumn("node", F.lit(0).cast("long")), TREES
    parents = None
    while True:
        children = stored(_branches(level, trees), "nodes")
        sizes = children.groupBy("node").agg(
            F.count(F.lit(1)).alias("size"), F.first("parent").alias("parent")).where("size > 1")
        if parents is None:
            sizes = sizes.withColumn("split", F.col("size") > NODE_LIMIT)
        else:
            # A node that keeps most of its parent holds copies that no branch parts.
            sizes = attach(sizes, parents, ["parent"]).withColumn(
                "split", (F.col("size") > NODE_LIMIT) & (F.col("size") < 0.7 * F.col("above")))
        sizes = stored(sizes.select("node", "size", "split"), "node-sizes")
        members = attach(children.select("node", "id"), sizes, ["node"])
        members = stored(attach(members, sketches.select("id", "tokens"), ["id"]), "members")
        found.append(stored(_compare(members.where("not split"), "tokens", _maybe_linked), "maybe"))
        level, trees = members.where("split"), 1
        if level.isEmpty():
            break
        parents = sizes.where("split").select(F.col("node").alias("parent"),
                                              F.col("size").alias("above"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` similarity.

    Takes ``doc_id`` (unique) and ``text``; returns one row per document:
    ``doc_id, n_shingles, component_id`` (the smallest id of the group) and
    ``kept`` (it is that document).  Words are separated by ASCII white space,
    and A to Z count as a to z.  Similarity is the share of common shingles in
    all distinct shingles of both.  Null texts and texts without words are
    linked with nothing.
    """
    sketches = stored(sketch(docs, shingle_words), "sketches")
    filled = sketches.where("n_shingles > 0")
    classes = stored(filled.groupBy("set_hash").agg(
        F.min("doc_id").alias("id"), F.first("tokens").alias("tokens")), "classes")

    clusters = connected_components(_candidates(classes.select("id", "tokens")))
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = stored(attach(clusters, sizes, ["component"]), "cluster-members")
    texts = attach_checked(docs.select(F.col("doc_id").alias("id"), "text"), members,
                           "id").withColumn("node", F.xxhash64("component"))
    links = stored(_compare(texts, "text", _linked(shingle_words, percent)), "confirmed")

    groups = connected_components(links)
    named = classes.select("set_hash", "id").join(groups, "id", "left").select(
        "set_hash", F.coalesce("component", "id").alias("component_id"))
    rows = attach(filled.select("doc_id", "n_shingles", "set_hash"), named, ["set_hash"]).drop(
        "set_hash").union(sketches.where("n_shingles = 0").select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    return rows.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents, on shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)
