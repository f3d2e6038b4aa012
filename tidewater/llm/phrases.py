"""Collocations: phrases whose words occur together more often than apart.

Frequent phrases are found by Toivonen's method.  A phrase can only be frequent
if its parts are.  A sample of the documents proposes frequent words and pairs;
one pass over all documents then counts these exactly, and with them the border:
the phrases that weren't proposed but whose parts were.  If one of the border
turns out to be frequent, phrases made of it were left out, and another pass
counts them.  This ends when a pass brings up no such phrase, so the counts of
frequent phrases are whole whatever the sample was.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import attach, crc_mod, read_table, stored

#: One document in so many proposes phrases, if they occur so often in the sample.
SAMPLE_OF, PROPOSED_FROM = 8, 2
# Promising phrases are sent to the tasks as a set of this many bits, whatever
# their number.  Two phrases may share a bit; then one is counted needlessly.
BITS = 1 << 26
_SPREAD = (0x2545F491, 0x1B873593)  # odd, and small enough for 64-bit products
_BUCKET_BITS = 32_768  # of Spark's bitmap functions
# Text that a worker splits into words at a time (a single text may be longer).
CHUNK_BYTES = 2_000_000
# Rows that it hands to Spark at a time.
_BATCH_ROWS = 50_000
_COUNTS = "lang string, phrase string, words int, n long"


def _slot(words: Column) -> Column:
    """The bit that stands for a phrase of one or two words."""
    parts = [F.crc32(F.element_at(words, i + 1).cast("binary")) * k % BITS
             for i, k in enumerate(_SPREAD)]
    return F.when(F.size(words) == 1, parts[0]).otherwise((parts[0] + parts[1]) % BITS)


def phrase_bits(phrases: DataFrame) -> np.ndarray:
    """Phrases of one or two words as a set of ``BITS`` bits (8 MB)."""
    slot = _slot(F.split("phrase", " ")) + 1
    rows = phrases.where("words < 3").groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    found = np.zeros((BITS // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for row in rows:
        found[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def _has(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of texts, the words as numbers, and whether each follows
    the one before it within a piece."""
    texts = pc.ascii_lower(texts.cast(pa.large_string()).fill_null(""))
    texts = pc.replace_substring_regex(texts, r"[.,;:!?\n-\r]+", " \n ")
    lists = pc.split_pattern(pc.replace_substring(texts, "\t", " "), " ")
    coded = lists.flatten().dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    starts = np.zeros(len(codes) + 1, bool)
    starts[lists.offsets.to_numpy()] = True
    breaks = starts[:-1].copy()
    newline = pc.index(words, "\n").as_py()
    breaks |= codes == newline
    # A break counts for the next word, also across the empty strings between spaces.
    real = (codes != newline) & (codes != pc.index(words, "").as_py())
    piece = np.cumsum(breaks, dtype=np.int32)[real]
    follows = np.zeros(len(piece), bool)
    follows[1:] = piece[1:] == piece[:-1]
    return words, codes[real], follows


def _count_chunk(lang, texts: pa.Array, promising: np.ndarray | None,
                 before: list[np.ndarray], longest: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of the chunk's phrases that this pass counts."""
    words, codes, follows = _split(texts)

    def rows(parts: list[np.ndarray], n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(n), _BATCH_ROWS):
            some = slice(start, start + _BATCH_ROWS)
            text = [words.take(pa.array(p[some])) for p in parts]
            phrase = text[0] if len(text) == 1 else pc.binary_join_element_wise(
                *text, pa.scalar(" ", words.type))
            size = len(phrase)
            yield pa.record_batch([
                pa.repeat(pa.scalar(lang, pa.string()), size), phrase.cast(pa.string()),
                pa.repeat(pa.scalar(len(parts), pa.int32()), size),
                pa.array(n[some].astype(np.int64))], names=["lang", "phrase", "words", "n"])

    if not before:
        n = np.bincount(codes, minlength=len(words))
        used = np.flatnonzero(n)
        yield from rows([used], n[used])
    crc = np.array([zlib.crc32(w.encode()) for w in words.to_pylist()], np.int64)
    first, second = crc * _SPREAD[0] % BITS, crc * _SPREAD[1] % BITS

    def chosen(ends: np.ndarray, slots: list[np.ndarray]) -> np.ndarray:
        """Of the phrases that end there, those with promising parts that no
        earlier pass counted."""
        if promising is None:
            return ends
        take = np.logical_and.reduce([_has(promising, s) for s in slots])
        for bits in before:
            take &= ~np.logical_and.reduce([_has(bits, s) for s in slots])
        return ends[take]

    pairs = np.flatnonzero(follows)
    a, b = codes[pairs - 1], codes[pairs]
    ends = chosen(pairs, [first[a], first[b]])
    keys, n = np.unique(codes[ends - 1] * len(words) + codes[ends], return_counts=True)
    yield from rows([keys // len(words), keys % len(words)], n)
    if longest < 3:
        return
    triples = pairs[follows[pairs - 1]]
    a, b, c = codes[triples - 2], codes[triples - 1], codes[triples]
    ends = chosen(triples, [(first[a] + second[b]) % BITS, (first[b] + second[c]) % BITS])
    heads, number = np.unique(codes[ends - 2] * len(words) + codes[ends - 1], return_inverse=True)
    keys, n = np.unique(number * len(words) + codes[ends], return_counts=True)
    heads = heads[keys // len(words)]
    yield from rows([heads // len(words), heads % len(words), keys % len(words)], n)


def count_phrases(docs: DataFrame, promising: np.ndarray | None = None,
                  before: list[np.ndarray] = (), longest: int = 3) -> DataFrame:
    """Exact counts, by language, of phrases of up to ``longest`` words.

    Longer phrases count if their words (for pairs) or their pairs (for three
    words) are in the set ``promising`` (None: all are) and weren't all in a set
    of an earlier pass.  Single words are counted by the first pass.
    """
    before = list(before)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for lang in pc.unique(rows["lang"]).to_pylist():
                texts = rows["text"].filter(pc.equal(rows["lang"], lang))
                sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(False))
                cuts = np.flatnonzero(np.diff(sizes // CHUNK_BYTES, prepend=0)) if len(sizes) else []
                for start, end in zip([0, *cuts], [*cuts, len(texts)]):
                    if end > start:
                        # Taken, not sliced: some of Arrow's text functions misread slices.
                        chunk = texts.take(pa.array(range(start, end)))
                        yield from _count_chunk(lang, chunk, promising, before, longest)
                        del chunk
                        pa.default_memory_pool().release_unused()

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return rows.mapInArrow(count, _COUNTS).groupBy("lang", "phrase", "words").agg(
        F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, at_least: int = 10) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to three words that occur ``at_least`` so often in a
    language, with their counts, and the number of words of each language."""
    sample = docs.where(crc_mod(F.coalesce("doc_id", F.lit(0)), SAMPLE_OF) == 0)
    proposed = stored(count_phrases(sample, longest=2).where(F.col("n") >= PROPOSED_FROM)
                      .select("phrase", "words").distinct(), "phrases-proposed")
    sets = [phrase_bits(proposed)]
    counted = stored(count_phrases(docs, sets[0]).where(
        (F.col("words") == 1) | (F.col("n") >= at_least)), "phrases-counted")
    totals = counted.where("words = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    found = known = counted.where(F.col("n") >= at_least)
    while True:
        missed = known.where("words < 3").join(proposed, ["phrase", "words"], "left_anti")
        if missed.isEmpty():
            return found, totals
        sets.append(phrase_bits(found))
        proposed = found.select("phrase", "words").distinct()
        known = stored(count_phrases(docs, sets[-1], sets[:-1]).where(F.col("n") >= at_least),
                       "phrases-counted")
        found = found.unionByName(known)


def collocations(docs: DataFrame, at_least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language.

    A phrase scores by its weakest cut into two parts: its count squared over
    the product of the parts' counts, in millionths, rounded down.  A phrase
    that mostly occurs inside a longer frequent one (half the time or more) is
    left out.  Texts are split into pieces at punctuation and line ends, and
    phrases don't cross pieces.  Null texts are empty, a null language is
    ``und``; repeated documents count each time; without frequent phrases the
    result is empty.  Extra columns are ignored.
    """
    found, totals = frequent_phrases(docs, at_least)
    words = F.split("phrase", " ")
    phrases = found.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    def part(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("*", part(1, F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = attach(cuts, found.select("lang", F.col("phrase").alias(side),
                                         F.col("n").alias(count)), ["lang", side])
    a, l, r = [F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r")]
    cuts = cuts.withColumn("parts", l * r).withColumn("square", a * a * F.lit(1_000_000))
    scored = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(
        F.expr("square div parts").alias("score"), "k", "l", "r")).alias("cut"))
    inside = found.where("words = 3").select(
        "lang", F.explode(F.array(part(1, 2), part(2, 2))).alias("phrase"), F.col("n").alias("longer")
    ).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < 50 * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(
        F.col("rank") <= top)
    # One row per language.
    return ranked.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of all documents of a folder."""
    return collocations(read_table(spark, folder, "documents"))
