"""Toxicity scores from a small convolutional text classifier.

A word's embedding is the sum of hashed embeddings of the word and its
beginnings, so unseen inflections of a known insult still resemble it.  Filters
of one to three words run over the text, the strongest response of each counts,
and a logistic layer combines them.  The network is trained in numpy on a
bounded sample of labelled texts.  Thresholds are set for each language, as
predicted from the text, on all labelled texts that it wasn't trained on, and
scores are shifted so that 0.5 is the threshold.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import crc_mod, hash_unit, read_table, stored
from tidewater.llm.language_id import (LanguageModel, predict_languages, text_chunks,
                                       train_language_model)

SAMPLE = 2500  # most texts of either label that the network is trained on
BUCKETS, DIM, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
PARTS = 4  # a word's hashed parts: itself and its first 3, 4 and 5 letters
CACHED_WORDS = 200_000
_WORD = re.compile(r"\w+")


@dataclass
class ToxicityModel:
    embedding: np.ndarray  # buckets x DIM
    filters: list[np.ndarray]  # by width: width x DIM x FILTERS
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: float
    languages: LanguageModel
    fitted: list[int] = field(default_factory=list)  # ids of the texts it was trained on


def word_parts(words: list[str]) -> np.ndarray:
    """Buckets of each word's parts; parts that a short word lacks get bucket 0."""
    rows = np.zeros((len(words), PARTS), np.int64)
    for row, word in zip(rows, words, strict=True):
        raw = word.encode()
        row[0] = zlib.crc32(raw) % (BUCKETS - 1) + 1
        for j in range(1, PARTS):
            if len(word) > j + 2:
                row[j] = zlib.crc32(b"%d" % j + word[:j + 2].encode()) % (BUCKETS - 1) + 1
    return rows


class Scorer:
    """Applies a model to texts; keeps what its filters make of known words."""

    def __init__(self, model: ToxicityModel):
        self.model, self.words = model, {}
        # All places of all filters side by side: one row serves every width.
        self.kernel = np.concatenate([f[j] for f in model.filters for j in range(len(f))], axis=1)
        self.table = np.zeros((1, self.kernel.shape[1]), np.float32)  # row 0: no word

    def _rows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Table rows of all words in order, two blanks after each text; starts."""
        found = [_WORD.findall(t.lower()) for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words, self.table = {}, self.table[:1]
        new = list(set().union(*found).difference(self.words))
        if new:
            self.words.update(zip(new, range(len(self.table), len(self.table) + len(new)),
                                  strict=True))
            vectors = self.model.embedding[word_parts(new)].sum(axis=1)
            self.table = np.concatenate([self.table, vectors @ self.kernel])
        size = np.array([len(w) + 2 for w in found])
        starts, rows = np.cumsum(size) - size, np.zeros(size.sum() + 2, np.int64)
        for at, words in zip(starts.tolist(), found, strict=True):
            rows[at:at + len(words)] = list(map(self.words.__getitem__, words))
        return rows, starts

    def logits(self, texts: list[str]) -> np.ndarray:
        rows, starts = self._rows(texts)
        n, at, pooled = len(rows) - 2, 0, []
        for width in WIDTHS:
            response = np.zeros((n, FILTERS), np.float32)
            for j in range(width):
                response += self.table[rows[j:n + j], at:at + FILTERS]
                at += FILTERS
            pooled.append(np.maximum.reduceat(response, starts, axis=0))
        hidden = np.maximum(np.concatenate(pooled, axis=1) + self.model.filter_bias, 0)
        return hidden @ self.model.weights + self.model.bias


def _fit_network(texts: list[str], toxic: np.ndarray, model: ToxicityModel, epochs: int = 3,
                 rate: float = 0.05, seed: int = 0) -> None:
    """Stochastic gradient descent with AdaGrad steps, in place.

    The first dimension of the embedding starts as evidence: how much more
    often than expected a part occurs in toxic texts.  The first filter reads it.
    """
    found = [_WORD.findall(t.lower()) for t in texts]
    words = {w: i for i, w in enumerate(sorted(set().union(*found)))}
    parts = word_parts(list(words))
    docs = [np.fromiter(map(words.__getitem__, w), np.int64, len(w)) for w in found]
    inside, overall = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for words_in, label in zip(docs, toxic, strict=True):
        present = np.unique(parts[words_in])
        overall[present] += 1
        inside[present] += label
    expected = overall * toxic.mean()
    rng = np.random.default_rng(seed)
    model.embedding[:] = rng.normal(0, 0.02, model.embedding.shape) * (overall > 0)[:, None]
    model.embedding[:, 0] = (inside - expected) / np.sqrt(expected + 1) / 4
    model.embedding[0] = 0

    values = [model.embedding, *model.filters, model.filter_bias, model.weights]
    power = [np.full(v.shape, 0.1, np.float32) for v in values]

    def step(k: int, grad: np.ndarray, at: np.ndarray | slice = slice(None)) -> None:
        power[k][at] += grad * grad
        values[k][at] -= rate * grad / np.sqrt(power[k][at])

    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            own = np.concatenate([docs[i], [-1, -1]])
            rows = np.where((own < 0)[:, None], 0, parts[own])
            vectors, n = model.embedding[rows].sum(axis=1), len(docs[i])
            if not n:
                continue
            best, response = [], []
            for f in model.filters:
                out = sum(vectors[j:n + j] @ f[j] for j in range(len(f)))
                best.append(out.argmax(axis=0))
                response.append(out.max(axis=0))
            hidden = np.maximum(np.concatenate(response) + model.filter_bias, 0)
            error = 1 / (1 + np.exp(-(hidden @ model.weights + model.bias))) - toxic[i]
            back = np.where(hidden > 0, error * model.weights, 0).astype(np.float32)
            step(len(values) - 1, error * hidden)
            model.bias -= rate * 0.2 * error
            step(len(values) - 2, back)
            for k, (f, at) in enumerate(zip(model.filters, best, strict=True)):
                g = back[k * FILTERS:(k + 1) * FILTERS]
                for j in range(len(f)):
                    touched = rows[at + j]
                    to_words = np.repeat(g[:, None] * f[j].T, PARTS, axis=0)
                    step(k + 1, (vectors[at + j] * g[:, None]).T, j)
                    keys, back_to = np.unique(touched.ravel(), return_inverse=True)
                    total = np.zeros((len(keys), DIM), np.float32)
                    np.add.at(total, back_to, to_words)
                    total[keys == 0] = 0
                    step(0, total, keys)


def _threshold(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The middle of the widest gap among the cuts with the best F1.

    There are so many toxic and clean texts at each of the ``logits``.
    """
    order = np.argsort(-logits)
    hits, called = np.cumsum(toxic[order]), np.cumsum((toxic + clean)[order])
    f1 = 2 * hits / (called + toxic.sum())
    ranked = np.append(logits[order], logits.min() - 1)
    cuts = np.flatnonzero(f1 >= f1.max() - 1e-9)
    at = cuts[np.argmax(ranked[cuts] - ranked[cuts + 1])]
    return float(ranked[at] + ranked[at + 1]) / 2


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from documents (``doc_id, text, lang``) and ``doc_id, toxic`` (0 or 1;
    other labels are skipped).

    The network is fitted to at most ``SAMPLE`` texts of either label.  They are
    drawn by a hash of their id before any text is moved.  Without texts of both
    labels the model calls nothing toxic.
    """
    known = docs.select("doc_id").join(
        labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id").withColumn(
        "draw", hash_unit(F.col("doc_id")))
    drawn = known.where("toxic = 1").orderBy("draw", "doc_id").limit(SAMPLE).union(
        known.where("toxic = 0").orderBy("draw", "doc_id").limit(SAMPLE))
    # At most twice SAMPLE ids.
    sample = docs.select("doc_id", "text", "lang").join(
        F.broadcast(drawn), "doc_id").where("text is not null").toPandas().sort_values(
        ["toxic", "draw", "doc_id"])
    rng = np.random.default_rng(1)
    model = ToxicityModel(
        np.zeros((BUCKETS, DIM), np.float32),
        [rng.normal(0, 0.3, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(FILTERS * len(WIDTHS), np.float32),
        rng.normal(0, 0.1, FILTERS * len(WIDTHS)).astype(np.float32), -1.0,
        train_language_model(docs.sparkSession.createDataFrame(
            sample[["text", "lang"]], "text string, lang string")))
    toxic = sample["toxic"].to_numpy(np.float32)
    if len(set(toxic)) < 2:
        model.weights[:] = 0
        return model
    model.filters[0][0, :, 0] = np.eye(DIM)[0]
    model.weights[0] = 1
    aside = np.arange(len(sample)) % 5 == 0  # thresholds need texts that weren't learned by heart
    model.fitted = sample["doc_id"][~aside].tolist()
    _fit_network(sample["text"][~aside].tolist(), toxic[~aside], model)
    return model


def toxicity_logits(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``_toxic_lang`` and ``_toxic_logit``: the text's language as the model
    sees it, and how much speaks for toxic.  Only ``text`` decides, and all of it."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for batch in batches:
            languages, logits = [], []
            for _, texts in text_chunks(batch["text"].tolist()):
                languages.append(predict_languages(model.languages, texts)[0])
                logits.append(scorer.logits(texts))
            yield batch.assign(_toxic_lang=np.concatenate(languages) if languages else [],
                               _toxic_logit=np.concatenate(logits) if logits else [])

    schema = docs.select("*", F.lit("").alias("_toxic_lang"), F.lit(0.0).alias("_toxic_logit")).schema
    return docs.mapInPandas(score, schema)


def find_thresholds(scored: DataFrame, labels: DataFrame, fitted: list[int],
                    least: int = 20) -> dict[str, float]:
    """The logit from which texts count as toxic, by language (``""`` for others).

    All labelled texts count but those the model was trained on.  The rest of
    each label stands for all of it, so the cut doesn't depend on how large a
    part the training sample was.  A language needs ``least`` texts of either
    label for a cut of its own.
    """
    ids = scored.sparkSession.createDataFrame([(i,) for i in fitted], "doc_id long").withColumn(
        "known", F.lit(1))
    # Only counts by language, label and hundredth leave Spark.
    bins = scored.join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id").join(
        F.broadcast(ids), "doc_id", "left").groupBy(
        F.col("_toxic_lang").alias("lang"), "toxic",
        F.round(F.greatest(F.least("_toxic_logit", F.lit(40.0)), F.lit(-40.0)), 2).alias("logit")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("known").isNull()).alias("new")).toPandas()

    def cut(rows: pd.DataFrame, fewest: int) -> float | None:
        rows = rows.astype({"n": float, "new": float})
        both = rows.groupby("toxic")[["n", "new"]].sum().reindex([0, 1], fill_value=0)
        if both["new"].min() < fewest:
            return None
        weight = rows["new"] * (both["n"] / both["new"]).loc[rows["toxic"]].to_numpy()
        at = weight.groupby([rows["logit"], rows["toxic"]]).sum().unstack(fill_value=0).reindex(
            columns=[0, 1], fill_value=0)
        at = at[at.sum(axis=1) > 0]
        return _threshold(at.index.to_numpy(), at[1].to_numpy(), at[0].to_numpy())

    found = {lang: cut(rows, least) for lang, rows in bins.groupby("lang")}
    # A corpus with hardly any labels has to do with the texts learned from.
    overall = cut(bins, 1)
    found[""] = cut(bins.assign(new=bins["n"]), 1) if overall is None else overall
    return {lang: c for lang, c in found.items() if c is not None}


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``toxicity`` (0 to 1; from 0.5 on, the text counts as toxic), learned
    from the labels of some of the documents (``doc_id, toxic``).

    Null texts and texts without words are scored like a text in which no filter
    finds anything; repeated documents score alike.  Without labels of both
    kinds nothing is toxic.  A column ``toxicity`` is replaced, others stay.
    """
    model = train_toxicity(docs, labels)
    rows = docs.drop("toxicity", "_toxic_lang", "_toxic_logit")
    scored = stored(toxicity_logits(rows, model), "toxicity")
    cuts = find_thresholds(scored, labels, model.fitted)
    by_lang = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair] or [
        F.lit(""), F.lit(0.0)])
    default = F.lit(cuts.get("", 0.0))
    above = F.col("_toxic_logit") - F.coalesce(F.try_element_at(by_lang, "_toxic_lang"), default)
    return scored.withColumn(
        "toxicity", 1 / (1 + F.exp(-F.greatest(F.least(above, F.lit(30.0)), F.lit(-30.0))))).drop(
        "_toxic_lang", "_toxic_logit")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of four fifths of a folder's documents."""
    return read_table(spark, folder, "labels").where(crc_mod(F.col("doc_id"), 5) != 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return score_toxicity(docs, training_labels(spark, folder)).select(
        "doc_id", (crc_mod(F.col("doc_id"), 5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
