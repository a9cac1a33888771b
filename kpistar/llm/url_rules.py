"""Judging web addresses by given rules and by rules mined from them.

Given rules name a host and a path prefix; the longest that fits decides.  Where
none fits, association rules do: frequent combinations of address tokens among
labelled addresses, kept if enough of the addresses that hold them were blocked.
Mined rules are matched through an inverted index from token to rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpistar.llm.components import broadcast_if_small, stored

#: Share of the labelled addresses that a mined combination must be in, and share of those that must be blocked.
MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.9
#: Labelled addresses that must hold a combination, however few there are in all.
MIN_COUNT = 20
_BLOCKED = "verdict:block"


def _upper_to_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://`` or for null."""
    part = [F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return _upper_to_lower(part[0]), part[1]


def _tokens(host: Column, path: Column) -> Column:
    """The host's labels and the path's folders, marked by what they are."""
    labels = F.transform(F.filter(F.split(host, r"\."), lambda x: x != ""), lambda x: F.concat(F.lit("host:"), x))
    folders = F.regexp_extract(path, r"(?s)\A(.*)/", 1)
    folders = F.transform(F.filter(F.split(folders, "/"), lambda x: x != ""), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.concat(labels, folders))


def given_verdicts(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of every (host, path) that has one: host, path,
    rule, verdict.  ``rules`` has rule (host and path prefix, as ``example.com/en/``)
    and verdict.  Each address looks up its host and the domains above it."""
    split = rules.select("rule", "verdict", F.substring_index("rule", "/", 1).alias("domain"),
                         F.expr("substr(rule, instr(rule, '/'))").alias("prefix"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    looked = addresses.select("host", "path", F.explode(domains).alias("domain"))
    fitting = looked.join(broadcast_if_small(split), "domain").where(F.startswith("path", "prefix"))
    best = F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("best")
    return fitting.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict")


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(id, tokens, confidence): token combinations that block.

    ``labelled`` has host, path and verdict.  A combination that holds a smaller one
    of at least its confidence adds nothing and is pruned.
    """
    baskets = labelled.select(F.concat(_tokens(F.col("host"), F.col("path")), F.when(F.col("verdict") == "block", F.array(F.lit(_BLOCKED)))
                                       .otherwise(F.array().cast("array<string>"))).alias("items"))
    baskets = stored(baskets)
    support = min(1.0, max(min_support, MIN_COUNT / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    found = (model.associationRules.where(F.col("consequent") == F.array(F.lit(_BLOCKED)))
             .select(F.array_sort("antecedent").alias("tokens"), "confidence"))
    found = stored(found.withColumn("id", F.xxhash64("tokens")))
    # A smaller rule shares each of its tokens with the larger: count them over the index.
    index = found.select("id", F.size("tokens").alias("size"), "confidence", F.explode("tokens").alias("token"))
    small = index.toDF("small", "small_size", "small_confidence", "token")
    covered = (index.join(small, "token").where("small_size < size and small_confidence >= confidence")
               .groupBy("id", "small", "small_size").count().where("count = small_size").select("id").distinct())
    return found.join(covered, "id", "left_anti").select("id", "tokens", "confidence")


def judge_urls(pages: DataFrame, rules: DataFrame, labelled: DataFrame, url_column: str = "url",
               min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """All rows and columns of ``pages`` with host, path, rule (the given rule that
    decided, else null) and verdict (allow or block).

    ``labelled`` (url, verdict) is what new rules are mined from; the tokens are the
    host's labels and the path's folders.  What no rule blocks is allowed.  Null
    urls and those without a host have an empty host and path and are allowed unless
    a rule says otherwise.  Columns of the result's names are replaced.
    """
    host, path = split_url(F.col(url_column))
    pages = pages.drop(*{"host", "path", "rule", "verdict"} - {url_column}).withColumns({"host": host, "path": path})
    addresses = stored(pages.select("host", "path").distinct())
    given = stored(given_verdicts(addresses, rules))
    host, path = split_url(F.col("url"))
    mined = mine_rules(labelled.select(host.alias("host"), path.alias("path"), "verdict"), min_support, min_confidence)
    index = mined.select("id", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    rest = addresses.join(given, ["host", "path"], "left_anti")
    blocked = (rest.select("host", "path", F.explode(_tokens(F.col("host"), F.col("path"))).alias("token"))
               .join(broadcast_if_small(index), "token").groupBy("host", "path", "id", "size").count().where("count = size")
               .select("host", "path", F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict")).distinct())
    return (pages.join(given.unionByName(blocked), ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit("allow"))))
