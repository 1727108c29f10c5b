"""Allow or block URLs by host and path rules, and the rest by how they are spelt.

URLs that a rule decides teach two character models, one of allowed and one of
blocked URLs, which read all that follows ``://``.  A model is a smoothed Markov chain of variable order: contexts
of up to ``ORDER`` characters, each order mixed with the next lower one by how
many different characters have followed the context.  The score of a URL is the
difference of its two log-likelihoods by its length; the limit is calibrated on
decided URLs that are kept from the models.

A null URL or one without ``://`` has an empty host and path and scores 0.
Repeated URLs are judged alike. Without decided URLs of both sorts every score
is 0, which allows. An empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowflow.llm.storage import stored

ORDER = 4
ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A host with all its subdomains, and the start of the path."""

    verdict: str
    host: str
    path: str


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    scheme = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1)).otherwise(None)
    return F.coalesce(F.substring(url, F.length(scheme) + 4, F.length(url)), F.lit(""))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path without query and fragment; both empty without ``://``."""
    rest = after_scheme(url)
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(orders: list[int]) -> Column:
    """Each character of ``spelt`` with up to so many before it. Texts begin with ``ORDER`` line feeds."""
    places = F.sequence(F.lit(ORDER + 1), F.length("spelt"))
    return F.flatten(F.transform(places, lambda i: F.array(*(F.substring(F.col("spelt"), i - k, F.lit(k + 1)) for k in orders))))


def log_ratios(urls: DataFrame) -> DataFrame:
    """For each ``ORDER`` + 1 characters that occur: gram, and ratio, the log of its last one's probability if allowed over that if blocked.

    ``urls``: spelt; label, the verdict to learn from or null.
    """
    longest = urls.filter(F.length("spelt") > ORDER).select(F.explode(_grams([ORDER])).alias("gram"), "label")
    seen = lambda label: F.sum(F.when(F.col("label") == label, 1).otherwise(0))
    counts = longest.groupBy("gram").agg(seen(ALLOW).alias("allow"), seen(BLOCK).alias("block"))
    counts = stored(counts, "url-grams")
    below = None
    for k in range(ORDER + 1):
        level = counts.groupBy(F.substring("gram", ORDER + 1 - k, k + 1).alias("gram")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        context = Window.partitionBy("context")
        level = level.withColumn("context", F.substring("gram", 1, k))
        level = level.join(below, F.substring(level.gram, 2, k) == below.shorter) if below is not None else level.withColumns({"low_allow": F.lit(1 / 256), "low_block": F.lit(1 / 256)})
        shares = []
        for side in (ALLOW, BLOCK):
            total, kinds = F.sum(side).over(context), F.sum(F.when(F.col(side) > 0, 1).otherwise(0)).over(context)
            # One more kind keeps contexts that were never seen at the lower order's estimate.
            shares.append(((F.col(side) + (kinds + 1) * F.col(f"low_{side}")) / (total + kinds + 1)).alias(f"low_{side}"))
        below = level.select(F.col("gram").alias("shorter"), *shares)
    return below.select(F.col("shorter").alias("gram"), F.log(F.col("low_allow") / F.col("low_block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict, score, limit."""
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), after_scheme(F.col("url")).alias("rest")).withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    spelt = F.concat(F.lit("\n" * ORDER), F.translate("rest", _UPPER + "123456789", _LOWER + "0" * 9), F.lit("\n"))
    parsed = stored(parsed.select("page_id", "host", "path", "found.rule", "found.verdict", spelt.alias("spelt")), "urls")

    # Equal spellings are scored once.
    kinds = parsed.groupBy("spelt").agg(F.min("verdict").alias("label"))
    kinds = stored(kinds.withColumn("learnt", F.pmod(F.xxhash64("spelt"), F.lit(5)) != 0), "url-spellings")
    ratios = log_ratios(kinds.select("spelt", F.when(F.col("learnt"), F.col("label")).alias("label")))
    scored = kinds.select("spelt", "label", "learnt", F.explode(_grams([ORDER])).alias("gram")).join(ratios, "gram")
    scores = stored(scored.groupBy("spelt", "label", "learnt").agg(F.avg("ratio").alias("score")), "url-scores")

    # The limit lies as many standard deviations below the allowed as above the blocked.
    part = {side: scores.filter(~F.col("learnt") & (F.col("label") == side)).agg(F.avg("score"), F.stddev_pop("score")).first() for side in (ALLOW, BLOCK)}
    (a, da), (b, db) = part[ALLOW], part[BLOCK]
    limit = 0.0 if a is None or b is None else (a * (db + 1e-9) + b * (da + 1e-9)) / (da + db + 2e-9)
    judged = parsed.join(scores.select("spelt", "score"), "spelt", "left").withColumn("score", F.when(F.col("spelt") == "\n" * (ORDER + 1), 0.0).otherwise(F.coalesce("score", F.lit(0.0))))
    own = F.when(F.col("score") >= limit, ALLOW).otherwise(BLOCK)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "score", F.lit(limit).alias("limit"))
