"""URL filtering by listed rules, and by rules mined from what they decide.

A hand-written list settles the URLs it covers.  Those verdicts are labels:
frequent-pattern mining finds combinations of URL tokens that nearly always come
with a block, and these rules judge the URLs that the list leaves open.  What a
listed rule looked at is taken out of its URLs first; otherwise mining would only
repeat which hosts the list blocks.  Rules
are found by an index on their rarest token, so a URL meets only rules it may
match.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import attach, read_table, stored

#: verdict, host, start of the path
LISTED = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
BLOCKED = "verdict=block"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A to Z) and path; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Index of the longest rule that fits, or null."""
    fits = F.lit(None).cast("int")
    for i in sorted(range(len(rules)), key=lambda i: len(rules[i][1] + rules[i][2])):
        _, name, start = rules[i]
        fits = F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
                      F.lit(i)).otherwise(fits)
    return fits


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct names in the host and words in the path; numbers count alike."""
    names = F.transform(F.split(host, r"[.:@]"), lambda x: F.concat(F.lit("host="), x))
    words = F.transform(F.split(F.regexp_replace(path, r"\d+", "0"), r"[/._-]+"),
                        lambda x: F.concat(F.lit("path="), x))
    return F.array_distinct(F.filter(F.concat(names, words), lambda x: ~x.endswith("=")))


def left_to_learn(fits: Column, tokens: Column, rules: list[tuple[str, str, str]]) -> Column:
    """A labelled URL's tokens without those that its listed rule names."""
    named = F.array(*[url_tokens(F.lit(name), F.lit(start)) for _, name, start in rules])
    return F.array_except(tokens, F.get(named, fits))


def token_groups(labelled: DataFrame) -> DataFrame:
    """Tokens that occur in exactly the same URLs, as ``token, item``.

    ``item`` is the first token of the group.  Mined as one item, a long path
    doesn't give a rule for every selection of its words.
    """
    # URLs are told apart by two hashes of all their tokens, tokens by their sums.
    marks = [F.sum(h.cast("decimal(38,0)")) for h in (F.xxhash64("tokens"), F.hash("tokens"))]
    where = labelled.select("tokens", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), *[m.alias(f"mark{i}") for i, m in enumerate(marks)])
    same = ["n", "mark0", "mark1"]
    return attach(where, where.groupBy(*same).agg(F.min("token").alias("item")), same).select(
        "token", "item")


def as_items(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Replace tokens by the groups they belong to; those without one go."""
    found = attach(rows.select(*keys, F.explode("tokens").alias("token")), groups, ["token"])
    return found.groupBy(*keys).agg(F.collect_set("item").alias("tokens"))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations that imply a block: ``tokens, confidence``.

    ``labelled`` has ``tokens`` and ``blocked``.  Combinations that contain
    another rule are dropped, since that rule fires wherever they do.
    """
    baskets = labelled.select(F.when(F.col("blocked"), F.array_append("tokens", BLOCKED))
                              .otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support,
                     minConfidence=min_confidence).fit(baskets)
    rules = stored(model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED)))
                   .select(F.array_sort("antecedent").alias("tokens"), "confidence"), "url-rules")
    part = rules.select(F.explode("tokens").alias("token"), F.col("tokens").alias("inner"))
    wider = (rules.select("tokens", F.explode("tokens").alias("token")).join(part, "token")
             .where((F.size("inner") < F.size("tokens"))
                    & (F.size(F.array_except("inner", "tokens")) == 0)).select("tokens"))
    return rules.join(wider.distinct(), "tokens", "left_anti")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], min_support: float = 0.005,
               min_confidence: float = 0.9) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``rule`` is the listed rule that fits, as host and path; where none does,
    it is null and the verdict is ``block`` if a mined rule matches, else
    ``allow``.  Of tokens that always came together in labelled URLs, one is
    enough for a rule to match.  Null URLs and URLs without ``://`` are allowed.
    Equal URLs are judged once.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = rows.withColumn("fits", listed_rule(F.col("host"), F.col("path"), rules))
    names = F.array(*(F.lit(name + start) for _, name, start in rules))
    verdicts = F.array(*(F.lit(verdict) for verdict, _, _ in rules))
    tokens = url_tokens(F.col("host"), F.col("path"))
    judged = known.where("fits is not null").select(
        F.array_sort(left_to_learn(F.col("fits"), tokens, rules)).alias("tokens"),
        (F.get(verdicts, F.col("fits")) == "block").alias("blocked"))
    groups = stored(token_groups(judged), "url-tokens")
    # Equal sets of tokens are replaced once; every URL still counts.
    judged = judged.withColumnRenamed("tokens", "all")
    items = as_items(judged.select("all", F.col("all").alias("tokens")).distinct(), groups, ["all"])
    labelled = attach(judged, items, ["all"], "left").select(
        F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"), "blocked")
    mined = mine_rules(labelled, min_support, min_confidence)

    open_urls = as_items(known.where("fits is null").select("host", "path").distinct().withColumn(
        "tokens", tokens), groups, ["host", "path"])
    seen = open_urls.select(F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"))
    index = (mined.select("tokens", F.explode("tokens").alias("token")).join(seen, "token", "left")
             .groupBy("tokens").agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token"))
                                    .alias("token"))
             .groupBy("token").agg(F.collect_list("tokens").alias("rules")))
    matched = attach(open_urls.select("host", "path", "tokens", F.explode("tokens").alias("token")),
                     index, ["token"]).where(F.exists(
                         "rules", lambda r: F.size(F.array_except(r, F.col("tokens"))) == 0))
    blocked = matched.select("host", "path").distinct().withColumn("mined", F.lit(True))
    return attach(known, blocked, ["host", "path"], "left").select(
        "page_id", "host", "path", F.get(names, F.col("fits")).alias("rule"),
        F.coalesce(F.get(verdicts, F.col("fits")),
                   F.when(F.col("mined"), "block").otherwise("allow")).alias("verdict"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages"), LISTED)
