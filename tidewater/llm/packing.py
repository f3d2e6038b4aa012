"""Packing tokenised documents into sequences of fixed capacity.

Best fit in bulk steps.  Pieces are sorted by length, longest first, and so are
the gaps left in open sequences.  One step takes all pieces of one length: the
smallest gap that is long enough (its successor in the sorted gaps) takes as
many as fit, then the next gap, until pieces or gaps run out; the k-th piece of
a length gets the k-th place, which settles every conflict.  Gaps are updated
and the next length follows.

Pieces of equal length are interchangeable, so a step works on counts: there
are never more lengths or kinds of gaps than tokens in a sequence, whatever
the size of the corpus.  Spark counts the lengths, ranks the pieces of each
length, and gives every piece the place that its rank won.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import attach, hash_unit, rank_within, read_table, stored

CACHED_WORDS = 600_000
LEARNED_TOGETHER = 4_000  # words that are encoded at a time
MARKS = ".,;:!?*#&"  # after a letter or digit, they have ids of their own
_ODD_SPACE = re.compile("[\x1c-\x1f]")  # white space to Python, not to the tokenizer


class WordTokenizer:
    """Token ids of texts for tokenizers that treat each word, and the marks after it, apart.

    Words repeat, so their ids are kept (as little-endian 32-bit values) and a
    text's ids are those of its words in a row.
    """

    def __init__(self, path: str):
        # Spark's tasks are the parallelism; threads in each would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocab.values()) + 1, bool)
        if suffix:
            self._ends[[i for token, i in vocab.items() if token.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words of letters by the hundred, cut after tokens that end a word."""
        plain = [w for w in words if w.isalpha()] if self._ends.any() else []
        odd = [w for w in words if not w.isalpha()] if self._ends.any() else list(words)
        for i, ids in enumerate(self._encode(
                [" ".join(plain[i:i + 100]) for i in range(0, len(plain), 100)])):
            some = plain[i * 100:i * 100 + 100]
            ends = np.flatnonzero(self._ends[np.frombuffer(ids, "<u4")]) * 4 + 4
            if len(ends) != len(some):
                odd += some
                continue
            start = 0
            for word, end in zip(some, ends.tolist(), strict=True):
                self._words[word] = ids[start:end]
                start = end
        self._words.update(zip(odd, self._encode(odd), strict=True))

    def _meet(self, words: set[str]) -> None:
        """Have the ids of all these words in ``_words``."""
        new, marked = [], {}
        for word in words.difference(self._words):
            if word in self._older:
                self._words[word] = self._older[word]
                continue
            bare = word.rstrip(MARKS)
            # Some capitals end in an accent when lowered, which would join the marks.
            if bare != word and bare[-1:].lower().isalnum():
                marked[word] = bare
            else:
                new.append(word)
        for i in range(0, len(new), LEARNED_TOGETHER):
            self._learn(new[i:i + LEARNED_TOGETHER])
        if marked:
            self._meet({*marked.values(), *(w[len(bare):] for w, bare in marked.items())})
            for word, bare in marked.items():
                self._words[word] = self._words[bare] + self._words[word[len(bare):]]

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text; words that weren't seen before are learned first."""
        if len(self._words) > CACHED_WORDS // 2:
            # Words still in use move back when they are met again; the others go next time.
            self._older, self._words = self._words, {}
        # Split once: the same string objects also keep their hashes.
        split = list(map(str.split, texts))
        self._meet(set().union(*split))
        for text, words in zip(texts, split, strict=True):
            if _ODD_SPACE.search(text):
                yield self._encode([text])[0]
            else:
                yield b"".join(map(self._words.__getitem__, words))


_tokenizers: dict[str, WordTokenizer] = {}  # one per worker process and file


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 1,
                 keep_ids: bool = True) -> DataFrame:
    """Cut every document into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, with ``keep_ids``,
    ``ids``.  A document's tokens are those of its text and ``end_id``; a null
    text counts as empty and gives one piece of one token.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if tokenizer_path not in _tokenizers:
            _tokenizers[tokenizer_path] = WordTokenizer(tokenizer_path)
        tokenizer, end = _tokenizers[tokenizer_path], np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for i in range(0, len(batch), 100):
                part, rows = batch[i:i + 100], []
                texts = [t or "" for t in part["text"]]
                for doc, tokens in zip(part["doc_id"], tokenizer.ids(texts), strict=True):
                    ids = tokens + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        rows.append((doc, piece, at // 4, len(own) // 4, zlib.crc32(own),
                                     *([np.frombuffer(own, "<i4")] if keep_ids else [])))
                yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * keep_ids)


def best_fit_places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    A row of the result says: from the ``rank``-th piece of ``length`` on, put
    ``per`` pieces into each sequence from ``first`` on, beginning at
    ``offset``.  Columns: length, rank, first, offset, per.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, how many)
    free_sizes: list[int] = []  # keys of gaps, sorted
    opened = 0

    def leave(free: int, first: int, n: int) -> None:
        if free and n:
            if free not in gaps:
                gaps[free] = []
                bisect.insort(free_sizes, free)
            gaps[free].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(free_sizes, length)
            if at < len(free_sizes):
                free = free_sizes[at]
                first, n = gaps[free].pop()
                if not gaps[free]:
                    del gaps[free], free_sizes[at]
            else:
                free, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            per = free // length
            full = min(n, left // per)
            over = left - full * per if full < n else 0
            rows.append((length, rank, first, capacity - free, per))
            leave(free - per * length, first, full)
            if over:
                leave(free - over * length, first + full, 1)
            used = full + bool(over)
            leave(free, first + used, n - used)
            rank, left = rank + full * per + over, left - full * per - over
    return np.array(rows, np.int64).reshape(-1, 5)


def best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).  Sequences
    are filled without holes and never beyond ``capacity``.  Equal rows are
    packed like any others; an empty table stays empty.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = best_fit_places(counts, capacity)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    keys = (places[:, 0] << 48) + places[:, 1]
    shared = pieces.sparkSession.sparkContext.broadcast((places, keys))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        places, keys = shared.value
        size, at = length.to_numpy(), rank.to_numpy()
        own = places[np.searchsorted(keys, (size << 48) + at, "right") - 1]
        k = at - own[:, 1]
        return pd.DataFrame({"sequence_id": own[:, 2] + k // own[:, 4],
                             "offset": own[:, 3] + k % own[:, 4] * size})

    ranked = rank_within(pieces.withColumn("_unit", hash_unit("doc_id", "piece")), ["length"],
                         "_unit", ["doc_id", "piece"], "_rank", "_total")
    return ranked.withColumn("_place", place("length", "_rank")).select(
        *pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096,
                   keep_ids: bool = True) -> DataFrame:
    """Tokenise documents and pack them: the columns of ``token_pieces`` with
    ``sequence_id`` and ``offset``."""
    pieces = token_pieces(docs, tokenizer_path, capacity, keep_ids=keep_ids)
    if not keep_ids:
        return best_fit(stored(pieces, "pieces"), capacity)
    # Packing shuffles its rows several times; the ids, most of the data, join them at the end.
    numbered = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    placed = best_fit(numbered.drop("ids"), capacity)
    return attach(placed, numbered.select("_row", "ids"), ["_row"]).select(
        *pieces.columns, "sequence_id", "offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 4096."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer(),
                          keep_ids=False)
