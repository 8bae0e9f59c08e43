"""URL verdicts: fixed rules by host and path, and learned combinations of URL tokens."""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch

# verdict, host, start of the path
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
BLOCKED = "verdict=block"


def lowered(value: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)


def fixed_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """(rule, verdict) of the longest rule for this host or a domain above it; null where none fits."""
    found = F.lit(None)
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def tokens(url: Column, host: Column, path: Column) -> Column:
    """What a URL consists of, as a set: domain, host labels, path parts and query keys."""
    labels = F.split(host, r"\.")
    tagged = lambda tag, parts: F.transform(parts, lambda x: F.concat(F.lit(tag), x))
    return F.array_distinct(F.concat(
        tagged("label:", labels),
        F.array(F.concat(F.lit("domain:"), F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), F.lit(2)), "."))),
        tagged("part:", F.filter(F.split(path, "/"), lambda x: x != "")),
        tagged("key:", F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), F.lit(1))),
    ))


def mine_rules(urls: DataFrame, support: float, confidence: float) -> DataFrame:
    """Token combinations (rule_id, token, size) that imply a blocked URL.

    ``urls`` has ``tokens`` and ``verdict``.  Frequent-pattern growth finds the
    combinations; those with less support or confidence go.
    """
    items = F.when(F.col("verdict") == "block", F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(urls.select(items.alias("items")))
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED)))
    rules = rules.select(F.array_sort("antecedent").alias("tokens"))
    return rules.select(F.xxhash64("tokens").alias("rule_id"), F.size("tokens").alias("size"), F.explode("tokens").alias("token"))


def judge_urls(pages: DataFrame, rules: tuple = RULES, support: float = 0.01, confidence: float = 0.9) -> DataFrame:
    """Judge each row's ``url``; returns page_id, host, path, rule, verdict.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, A-Z lower-cased; the path follows up to ``?``, ``#`` or the end.  A null
    URL, or one without ``://``, has both empty.  The longest of ``rules`` that
    fits decides.  URLs with such a verdict are the labelled examples from which
    ``mine_rules`` learns; any other URL is blocked if it has all tokens of a
    learned combination, else allowed.  Without labelled URLs all others are
    allowed.  Repeated rows each get their verdict.
    """
    scratch = Scratch(pages.sparkSession, "url-verdicts")
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"))
    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    pages = pages.withColumns({"host": lowered(part(1)), "path": part(2)}).withColumn("fixed", fixed_rule(F.col("host"), F.col("path"), rules))
    pages = scratch.keep(pages.select("page_id", "url", "host", "path", "fixed.rule", "fixed.verdict"), "pages")

    items = pages.where("host <> ''").select("url", "verdict", tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"))
    labelled, open_ = items.where("verdict IS NOT NULL"), items.where("verdict IS NULL").select("url", "tokens").distinct()
    blocked = pages.select("url").limit(0)
    if not labelled.isEmpty():
        learned = scratch.keep(mine_rules(scratch.keep(labelled, "labelled"), support, confidence), "rules")
        hits = open_.select("url", F.explode("tokens").alias("token")).join(learned, "token")
        hits = hits.groupBy("url", "rule_id", "size").agg(F.count("token").alias("n")).where("n = size")
        blocked = hits.select("url").distinct()
    judged = pages.join(blocked.withColumn("learned", F.lit("block")), "url", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", "learned", F.lit("allow")).alias("verdict"))
