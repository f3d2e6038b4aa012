"""Language identification with error-correcting output codes.

Every language gets a codeword of plus and minus signs.  One binary classifier
per position tells the languages with a plus from those with a minus, using
log-odds of letter pairs and triples.  A text gets the language whose codeword
loses least against all classifiers together, so a few wrong bits do no harm.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import crc_mod, read_table

BUCKETS = 1 << 14  # hashed letter pairs and triples share these
CHUNK_CHARS = 1 << 20  # characters held as arrays at a time
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, +1 or -1
    log_odds: np.ndarray  # buckets x bits
    trust: np.ndarray  # by bit: how well its two sides can be told apart


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def text_chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``CHUNK_CHARS`` together (a longer one stands
    alone), each list with the position of its first text."""
    first, size, chunk = 0, 0, []
    for i, text in enumerate(texts):
        if chunk and size + len(text or "") > CHUNK_CHARS:
            yield first, chunk
            first, size, chunk = i, 0, []
        chunk.append(text or "")
        size += len(text or "")
    if chunk:
        yield first, chunk


def letter_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the pairs and triples that start with a letter, and per text
    where its characters begin and how many letters it has.

    Bucket 0 stands for positions without a letter.
    """
    lower = [t.lower() for t in texts]
    points = np.frombuffer("  ".join([*lower, "", ""]).encode("utf-32-le"), np.uint32)
    letter = _letters()[points]
    c = np.where(letter, points, 32).astype(np.uint32)
    pair = c[:-2] * np.uint32(2654435761) + c[1:-1] * np.uint32(2246822519)
    triple = (pair ^ (pair >> 15)) * np.uint32(3266489917) + c[2:] * np.uint32(668265263)
    grams = np.stack([pair, triple]) >> np.uint32(18)
    grams[:, ~letter[:-2]] = 0
    starts = np.cumsum([0, *(len(t) + 2 for t in lower[:-1])])
    return grams, starts, np.add.reduceat(letter[:-2], starts, dtype=np.int64)


def codewords(n: int, seed: int = 0) -> np.ndarray:
    """``n`` codewords that differ in many positions: all splits of up to five
    languages; beyond that, the best of 200 random codes."""
    if n <= 5:
        splits = [(1, *s) for s in itertools.product((1, -1), repeat=max(n - 1, 0)) if -1 in s]
        return np.array(splits, np.float32).T.reshape(n, len(splits))
    rng, bits = np.random.default_rng(seed), int(np.ceil(8 * np.log2(n)))
    draws = rng.choice(np.array([-1, 1], np.float32), (200, n, bits))
    apart = [(bits - (d @ d.T - 2 * bits * np.eye(n)).max()) for d in draws]
    return draws[int(np.argmax(apart))]


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows without either are
    skipped.  All rows count; only a table of languages by buckets reaches the
    driver."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                total = seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for _, chunk in text_chunks(part["text"].tolist()):
                    grams, _, _ = letter_grams(chunk)
                    total += np.bincount(grams.ravel(), minlength=BUCKETS)
        for lang, total in seen.items():
            total[0] = 0
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": total[at]})

    counts = (docs.where("text is not null and lang is not null").select("text", "lang")
              .mapInPandas(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[np.searchsorted(languages, counts["lang"]) if languages else [], counts["bucket"]] = (
        counts["n"])
    # Languages count alike, however many texts each has.
    shares = (table + 0.05) / (table + 0.05).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    plus = ((codes > 0).T @ shares) / np.maximum((codes > 0).sum(axis=0), 1)[:, None]
    minus = ((codes < 0).T @ shares) / np.maximum((codes < 0).sum(axis=0), 1)[:, None]
    log_odds = np.log(plus / minus).T
    log_odds[0] = 0
    trust = ((plus - minus) * np.log(plus / minus)).sum(axis=1)
    return LanguageModel(languages, codes, log_odds.astype(np.float32),
                         trust / max(trust.mean(), 1e-9) if len(trust) else trust)


def predict_languages(model: LanguageModel, texts: list[str | None]) -> tuple[
        np.ndarray, np.ndarray, np.ndarray]:
    """For each text the language, a score from 0 to 1, and whether a second
    language is nearly as likely."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    best = np.full(len(texts), len(names) - 1)
    score, doubt = np.zeros(len(texts)), np.ones(len(texts), bool)
    if not model.languages:
        return names[best], score, doubt
    for first, chunk in text_chunks(texts):
        grams, starts, letters = letter_grams(chunk)
        odds = model.log_odds[grams[0]] + model.log_odds[grams[1]]
        margin = np.add.reduceat(odds, starts, axis=0) / np.sqrt(np.maximum(letters, 1))[:, None]
        loss = np.logaddexp(0, -margin[:, None, :] * model.codes[None]) @ model.trust
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        order = np.sort(chance, axis=1)
        at, known = slice(first, first + len(chunk)), letters > 0
        best[at] = np.where(known, chance.argmax(axis=1), len(names) - 1)
        score[at] = np.where(known, order[:, -1].clip(0, 1), 0.0)
        doubt[at] = ~known | (order[:, -1] - (order[:, -2] if len(names) > 2 else 0) < 0.2)
    return names[best], score, doubt


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score, ambiguous``.

    Only ``text`` decides.  Null texts and texts without letters get ``und``
    with score 0, as does every text if the model knows no language.
    """
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lang, score, doubt = predict_languages(model, batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": lang, "score": score,
                                "ambiguous": doubt})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        predict, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(crc_mod(F.col("doc_id"), 5) != 0))
    return detect_language(docs, model).select(
        "doc_id", (crc_mod(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score",
        "ambiguous")
