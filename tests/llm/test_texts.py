"""Packing, sharding, models, leaks and URLs on small rows made for the test."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.decontamination import find_leaks, remove_leaks
from tidewater.llm.language_id import codewords, detect_language, train_language_model
from tidewater.llm.packing import (WordTokenizer, best_fit_places, default_tokenizer,
                                   pack_documents)
from tidewater.llm.sharding import interleaved_shards
from tidewater.llm.toxicity import find_thresholds, score_toxicity
from tidewater.llm.url_filter import LISTED, judge_urls


def test_packed_ids_are_the_tokenizers_and_fill_sequences_without_holes(docs):
    from tokenizers import Tokenizer

    texts = ["It's a small | test||, isn't it?", None, "", "word " * 500, "a\x1cb <|endoftext|> é",
             *("n%d" % i * (i % 7) for i in range(40))]
    rows = pack_documents(docs(*texts), default_tokenizer(), capacity=64).collect()
    tokenizer, ids = Tokenizer.from_file(default_tokenizer()), {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids.setdefault(r["doc_id"], []))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        ids[r["doc_id"]] += r["ids"]
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
                   for i, t in enumerate(texts)}
    filled: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 64


def test_best_fit_is_tight():
    places = best_fit_places({7: 10, 3: 10, 1: 5}, 10)
    assert places[:, 2].max() + 1 <= 11


def test_shards_are_equal_and_share_each_source(docs):
    shards = interleaved_shards(docs(*["x"] * 101), 10).collect()
    sizes = Counter(r["shard"] for r in shards)
    assert set(sizes.values()) == {10, 11}
    assert {(r["shard"], r["slot"]) for r in shards} == {(s, i) for s in sizes
                                                         for i in range(sizes[s])}
    assert set(Counter(r["shard"] for r in shards if r["source"] is None).values()) <= {2, 3, 4, 5}


def test_codewords_are_far_apart():
    for n in (2, 4, 30):
        codes = codewords(n)
        assert min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i]) >= len(codes[0]) / 4


def test_languages_are_told_apart(spark, docs):
    train = spark.createDataFrame([("the cat is on the mat with that hat", "en"),
                                   ("der Hund ist nicht auf dem Stuhl und schläft", "de")] * 5,
                                  "text string, lang string")
    rows = detect_language(docs("that is the hat", "Hund und Stuhl", None, "123 !"),
                           train_language_model(train)).collect()
    assert [r["lang_pred"] for r in sorted(rows)] == ["en", "de", "und", "und"]
    nothing = detect_language(docs("abc"), train_language_model(train.limit(0))).first()
    assert nothing["lang_pred"] == "und" and nothing["score"] == 0


def test_words_are_encoded_once_whatever_marks_follow(monkeypatch):
    monkeypatch.setattr("tidewater.llm.packing.CACHED_WORDS", 8)
    tokenizer, encoded = WordTokenizer(default_tokenizer()), []
    encode = tokenizer._encode
    monkeypatch.setattr(tokenizer, "_encode", lambda texts: encoded.extend(texts) or encode(texts))
    texts = ["ofheedblesh ofheedblesh, (ofheedblesh!)", "ofheedblesh. one two three",
             "ofheedblesh?! four five", "İ.. don'!! it's, 7th; e\u0301, Ω. <|endoftext|>, ..."]
    found = [next(tokenizer.ids([t])) for t in texts]
    assert found == encode(texts)
    assert sum(t.split().count("ofheedblesh") for t in encoded) == 1


def test_token_ids_are_not_shuffled_while_pieces_are_ranked(docs):
    table = docs((1, "one two three"), (1, "one two three"), (1, "four five six"), (2, None))
    packed = pack_documents(table, default_tokenizer(), capacity=8)

    def nodes(plan):
        yield plan
        for i in range(plan.children().size()):
            yield from nodes(plan.children().apply(i))

    ranks = [n for n in nodes(packed._jdf.queryExecution().optimizedPlan())
             if n.nodeName() == "Window"]
    assert ranks and not any("ids#" in n.output().toString() for n in ranks)
    rows = packed.collect()
    assert sorted(r["length"] for r in rows) == [1, 4, 4, 4]
    assert all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in rows)


def test_toxic_word_is_learned_from_made_up_labels(spark, docs):
    texts = [f"w{i} w{i + 1} {'grumblefits' if i % 4 == 0 else 'fine'} w{i + 2}" for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(200, 7)],
                                   "doc_id long, toxic int")
    rows = docs(*texts, "q grumblefitting r", "q fine r", None, "").withColumn("toxicity", F.lit("x"))
    scored = {r["doc_id"]: r["toxicity"] for r in score_toxicity(rows, labels).collect()}
    assert [scored[i] >= 0.5 for i in range(204)] == [i % 4 == 0 for i in range(200)] + [
        True, False, False, False]
    assert max(r["toxicity"] for r in score_toxicity(
        rows, labels.where("toxic = 0")).collect()) < 0.5
    assert score_toxicity(rows.limit(0), labels).count() == 0


def test_thresholds_do_not_depend_on_how_much_was_learned_from(spark):
    # Clean texts reach 1, toxic ones start at 0, and there are ten times as many clean ones.
    scores = [(i, "en", (i % 100) / 50 - 1) for i in range(1000)] + [
        (1000 + i, "en", (i % 100) / 50) for i in range(100)]
    scored = spark.createDataFrame(scores, "doc_id long, _toxic_lang string, _toxic_logit double")
    labels = scored.selectExpr("doc_id", "cast(doc_id >= 1000 as int) as toxic")
    whole = find_thresholds(scored, labels, [])
    assert whole["en"] == whole[""] and 0.9 < whole["en"] < 1.1
    part = find_thresholds(scored, labels, [i for i in range(1000, 1100) if i % 2])
    assert abs(part["en"] - whole["en"]) < 0.05


def test_leaks_are_found_and_cut(spark, docs):
    items = spark.createDataFrame(
        [(1, " ".join(f"q{i}" for i in range(15))), (2, "tiny item"), (3, None), (4, "...")],
        "item_id long, text string")
    passage = ", ".join(f"Q{i}" for i in range(2, 13))
    filler = " ".join(f"f{i}" for i in range(20))
    table = docs(f"{filler} {passage} end", "a TINY-item here now", "tiny", None, passage)
    rows = {r["doc_id"]: r for r in find_leaks(table, items).collect()}
    assert rows[0]["leaks"] == [20, 31] and rows[0]["leaked_items"] == ["1"]
    assert rows[1]["leaks"] == [1, 3] and rows[1]["leaked_items"] == ["2"]
    assert rows[2]["leaks"] == [] and rows[3]["n_words"] == 0
    cleaned = {r["doc_id"]: r["text"] for r in remove_leaks(table, items).collect()}
    assert cleaned == {0: f"{filler}  end", 1: "a  here now", 2: "tiny", 3: None}


def test_columns_with_the_names_of_added_ones(spark, docs):
    items = spark.createDataFrame([(1, "tiny item")], "item_id long, text string")
    table = docs("one tiny item of many", None, "clean").withColumns(
        {c: F.lit("mine") for c in ("n_words", "leaks", "shard", "slot")})
    assert [r["n_words"] for r in sorted(find_leaks(table, items).collect())] == [5, 0, 1]
    cleaned = remove_leaks(table, items)
    assert cleaned.columns == table.columns
    assert [(r["text"], r["leaks"]) for r in sorted(cleaned.collect())] == [
        ("one  of many", "mine"), (None, "mine"), ("clean", "mine")]
    assert {r["slot"] for r in interleaved_shards(table, 1).collect()} == {0, 1, 2}


def test_listed_rules_and_odd_urls(spark):
    urls = ["http://WWW.Example.com/en/1", "https://a.example.com/en/2?x", "http://b.net/es/3#y",
            "http://example.com/EN/", None, "no scheme", "http://example.org/1", "http://xcom/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: r for r in judge_urls(pages, LISTED).collect()}
    assert [rows[i]["rule"] for i in range(8)] == [
        "www.example.com/en/", "example.com/en/", "net/es/", "com/", None, None, None, None]
    assert [rows[i]["verdict"] for i in range(4)] == ["allow", "block", "block", "allow"]
    assert (rows[4]["host"], rows[5]["path"], rows[1]["path"]) == ("", "", "/en/2")


def test_mined_rules_learn_what_blocked_urls_share(spark):
    listed = [("block", "bad.com", "/"), ("block", "net", "/es/"), ("allow", "good.org", "/")]
    words = "/".join(f"w{i}" for i in range(30))
    urls = [f"http://{sub}.bad.com/casino/{i}" for i in range(20) for sub in ("a", "b")]
    urls += [f"http://x{i}.net/es/casino/{i}" for i in range(10)]
    urls += [f"http://good.org/news/{i}" for i in range(40)] + ["http://bad.com/" + words] * 9
    asked = {"http://new.info/casino/7": "block", "http://new.info/news/7": "allow",
             "http://x1.net/en/news": "allow", "http://other.net/de/1": "allow",
             "http://new.info/w3/w4": "block", "http://new.com/a": "allow"}
    pages = spark.createDataFrame(list(enumerate([*urls, *asked])), "page_id long, url string")
    rows = {r["page_id"]: r["verdict"] for r in judge_urls(pages, listed, 0.05).collect()}
    assert {u: rows[len(urls) + i] for i, u in enumerate(asked)} == asked


def test_no_urls(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), LISTED).count() == 0


def test_tokenizer_folder_is_named_by_the_environment():
    assert default_tokenizer().startswith(os.environ["TOKENIZER_DIR"])
