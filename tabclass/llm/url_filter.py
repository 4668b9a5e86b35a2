"""URL filtering by fixed rules and by rules mined from labelled pages.

Fixed rules decide what they fit. For the other URLs, FP-growth finds the
combinations of host and path tokens that go with unwanted pages; rules with
enough support and confidence are kept and looked up by one of their tokens, as
in an inverted index. Everything runs on Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.common import read_table, whole_text
from tabclass.session import reliable_checkpoint

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UNWANTED = "unwanted page"

#: Verdict, host and path; the host's subdomains are included.
SITE_RULES = (
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
)


def with_host_and_path(pages: DataFrame, *keep: str | None) -> DataFrame:
    """page_id, host, path and the columns to keep; host and path are empty for a URL that is null or has no ``://``."""
    url = whole_text(F.col("url"))
    return pages.select("page_id", F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER).alias("host"),
                        F.regexp_extract(url, URL, 2).alias("path"), *filter(None, keep))


def fitting_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``: struct of size, rule and verdict, or null."""
    fits = [F.when(((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path),
                   F.struct(F.lit(len(host + path)).alias("size"), F.lit(host + path).alias("rule"),
                            F.lit(verdict).alias("verdict"))) for verdict, host, path in rules]
    return F.array_max(F.array_compact(F.array(*fits).cast("array<struct<size: int, rule: string, verdict: string>>")))


def url_tokens() -> Column:
    """Distinct tokens of a URL: each domain that the host belongs to, and the
    path's parts that aren't numbers."""
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat(
        F.lit("host "), F.array_join(F.slice(parts, i, F.size(parts)), ".")))
    words = F.transform(F.regexp_extract_all(F.lower("path"), F.lit(r"[^/._\-\d][^/._\-]*"), F.lit(0)),
                        lambda w: F.concat(F.lit("path "), w))
    return F.array_distinct(F.concat(domains, words))


def token_groups(labelled: DataFrame, min_count: float) -> DataFrame:
    """Tokens of at least ``min_count`` pages, by group: (token, name, pages).

    Tokens that occur on the very same pages tell the same about them and form one
    group, so a long path that recurs as a whole counts as one token. Sets of
    pages are compared by their size and two hashes.
    """
    tokens = labelled.select("page", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page")).alias("x"), F.bit_xor(F.xxhash64("page", F.lit(1))).alias("y"))
    tokens = tokens.filter(F.col("pages") >= min_count)
    names = tokens.groupBy("pages", "x", "y").agg(F.min("token").alias("name"))
    return tokens.join(names, ["pages", "x", "y"]).select("token", "name", "pages")


def mine_rules(labelled: DataFrame, groups: DataFrame, min_support: float, min_confidence: float,
               most_tokens: int = 10) -> DataFrame:
    """Combinations of token groups that go with unwanted pages: (names, confidence).

    ``labelled`` has ``page``, ``tokens`` and ``unwanted``. A combination needs
    ``min_support`` as a share of the labelled pages. The number of combinations doubles with
    each group of a page, so where pages have more than ``most_tokens``, they are first
    divided by the rarest group of a combination, as FP-growth does for its conditional trees.
    Combinations are left out only if a part of them matches the same pages, or no wanted ones.
    """
    least = math.ceil(min_support * labelled.count())
    groups_of_page = F.array_sort(F.collect_set(F.struct("pages", "name")))
    baskets = labelled.select("page", "unwanted", F.explode("tokens").alias("token")).join(groups, "token").groupBy(
        "page", "unwanted").agg(F.transform(groups_of_page, lambda g: g["name"]).alias("names"))
    short, rules = short_baskets(baskets.select("unwanted", F.array().cast("array<string>").alias("head"), "names"), least, most_tokens)
    items = F.transform("names", lambda name: F.struct("head", name.alias("name")))
    unwanted = F.struct(F.array().cast("array<string>").alias("head"), F.lit(UNWANTED).alias("name"))
    short = reliable_checkpoint(short.select(F.when(F.col("unwanted"), F.array_append(items, unwanted)).otherwise(items).alias("items")))
    # Half a page less than needed, so that rounding can't ask for one more.
    support = max(least - 0.5, 0.0) / max(short.count(), 1)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(short)
    found = model.associationRules.filter(F.col("consequent")[0]["name"] == UNWANTED).select(
        F.concat(F.col("antecedent")[0]["head"], F.transform("antecedent", lambda item: item["name"])).alias("names"), "confidence")
    return reduce(DataFrame.unionByName, [r.filter(F.col("confidence") >= min_confidence) for r in rules], found)


def short_baskets(baskets: DataFrame, least: int, most_tokens: int) -> tuple[DataFrame, list[DataFrame]]:
    """Baskets (unwanted, head, names) of at most ``most_tokens`` names, and the rules found on the way.

    A basket says which ``names``, rarest first, a page has besides those of ``head``. Where a
    head has a longer one, each of its baskets gives way to one per name, which joins the head
    and keeps the names after it. ``least`` unwanted pages make a rule.
    """
    short, rules = [], []
    while True:
        baskets = reliable_checkpoint(baskets)
        long = baskets.groupBy("head").agg(F.max(F.size("names")).alias("most")).filter(F.col("most") > most_tokens).select("head")
        short.append(baskets.join(long, "head", "left_anti"))
        baskets = baskets.join(long, "head", "left_semi")
        if baskets.isEmpty():
            return reduce(DataFrame.unionByName, short), rules
        divided = baskets.select("unwanted", "head", "names", F.posexplode("names").alias("at", "name")).select(
            "unwanted", F.array_append("head", F.col("name")).alias("head"), F.expr("slice(names, at + 2, size(names))").alias("names"))
        counts = (F.count("*").alias("n"), F.count_if("unwanted").alias("n_unwanted"))
        heads = reliable_checkpoint(divided.groupBy("head").agg(*counts).filter(F.col("n_unwanted") >= least))
        rules.append(heads.select(F.col("head").alias("names"), (F.col("n_unwanted") / F.col("n")).alias("confidence")))
        # A head without wanted pages can't get better, and a name that all its pages have changes nothing.
        mixed = heads.filter("n_unwanted < n").select("head", F.col("n").alias("n_head"))
        telling = divided.select("unwanted", "head", F.explode("names").alias("name")).groupBy("head", "name").agg(*counts).join(
            mixed, "head").filter((F.col("n_unwanted") >= least) & (F.col("n") < F.col("n_head"))).groupBy("head").agg(
            F.collect_set("name").alias("telling"))
        baskets = divided.join(telling, "head").select(
            "unwanted", "head", F.array_intersect("names", "telling").alias("names")).filter(F.size("names") > 0)


def judge_urls(pages: DataFrame, unwanted: Column | None = None, rules: Sequence[tuple[str, str, str]] = SITE_RULES,
               min_support: float = 0.001, min_confidence: float = 0.8) -> DataFrame:
    """Verdict for every page: (page_id, host, path, rule, verdict, confidence).

    ``rule`` and ``verdict`` are the fixed rule's where one fits. The other pages are
    blocked when a mined rule matches, and ``confidence`` is that of the best one.
    ``unwanted`` is a condition on ``pages`` from which the rules are mined; rows where
    it is null are left out. By default the pages that fixed rules decide are
    learned from. Repeated pages get the same verdict, and other columns are ignored.
    """
    if unwanted is not None:
        pages = pages.select("page_id", "url", unwanted.alias("unwanted"))
    urls = with_host_and_path(pages, "unwanted" if unwanted is not None else None).withColumn("fixed", fitting_rule(rules))
    urls = urls.withColumn("tokens", url_tokens())
    teaches = F.col("unwanted") if unwanted is not None else F.col("fixed.verdict") == "block"
    labelled = reliable_checkpoint(urls.select(F.monotonically_increasing_id().alias("page"), "tokens", teaches.alias("unwanted"))
                                   .filter("unwanted is not null"))
    groups = reliable_checkpoint(token_groups(labelled, min_support * labelled.count()))
    mined = mine_rules(labelled, groups, min_support, min_confidence)
    index = mined.select(F.array_max("names").alias("name"), F.col("names").alias("needed"), "confidence")
    known = urls.filter("fixed is null").select("page_id", F.explode("tokens").alias("token")).join(groups, "token").groupBy(
        "page_id").agg(F.collect_set("name").alias("names"))
    matches = (known.withColumn("name", F.explode("names")).join(index, "name")
               .filter(F.size(F.array_except("needed", "names")) == 0)
               .groupBy("page_id").agg(F.max("confidence").alias("confidence")))
    found = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return urls.join(matches, "page_id", "left").select(
        "page_id", "host", "path", F.col("fixed.rule").alias("rule"),
        F.coalesce("fixed.verdict", found).alias("verdict"), F.when(F.col("fixed").isNull(), F.col("confidence")).alias("confidence"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages, by the fixed rules and by what those teach about the rest."""
    return judge_urls(read_table(spark, folder, "pages"))
