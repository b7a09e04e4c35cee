"""Url filtering: explicit rules first, then the reputation of the host.

Reputation is empirical Bayes over three levels. Outcomes of labelled pages are
counted per host, registered domain and suffix. Each level's good share is shrunk
towards the level above by a beta prior whose weight comes from how much the shares
at that level differ, so a host with few labelled pages is judged mostly by its
domain and one with many by its own. A host is blocked when even the upper bound of
its good share is too low; one without labelled pages takes the bound of the first
level above that has some.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.session import freeze

#: Weight of a prior, in pages, where the data can't tell it, and its largest value.
DEFAULT_WEIGHT, LARGEST_WEIGHT = 10.0, 10_000.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of the ``(verdict, host, path)`` rules that fits, as ``struct(rule, verdict)``, or null.

    A rule fits its host and every subdomain if the path starts with the rule's. Of
    equally long rules the one with the longer host wins.
    """
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        chosen = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _domain(host: Column, labels: int) -> Column:
    return F.substring_index(host, ".", -labels)


def _weight(groups: DataFrame, total: Column) -> Column:
    """The prior's weight by the method of moments, from ``good`` of ``n`` pages per group.

    ``total`` is the shared mean. Differences between groups beyond those of chance
    make the prior light, their absence makes it heavy.
    """
    spread = F.sum(F.col("n") * (F.col("good") / F.col("n") - total) ** 2)
    noise = F.max(total * (1 - total)) * (F.count("*") - 1)
    scale = F.sum("n") - F.sum(F.col("n") ** 2) / F.sum("n")
    between = (spread - noise) / F.when(scale > 0, scale)
    weight = F.max(total * (1 - total)) / F.when(between > 0, between) - 1
    settled = F.when(between <= 0, LARGEST_WEIGHT).otherwise(F.coalesce(weight, F.lit(DEFAULT_WEIGHT)))
    return F.greatest(F.lit(1.0), F.least(F.lit(LARGEST_WEIGHT), settled))


def host_reputation(outcomes: DataFrame, suffix_labels: int = 1, bound: float = 2.0) -> DataFrame:
    """``(host, pages, good_share, upper)`` for each host of ``outcomes(host, good)``.

    ``good`` is 1 or 0, or null for a page without a label; ``pages`` counts the labelled
    ones. ``upper`` lies ``bound`` posterior standard deviations above the shrunk good
    share. A host without labels has both from its registered domain, else from its
    suffix, else from all hosts together; they are null if nothing is labelled. A suffix
    is the last ``suffix_labels`` labels of a host, a registered domain has one more.
    """
    # Every level and its prior read the counts again.
    counts = freeze(outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")))
    hosts = counts.withColumns({"suffix": _domain(F.col("host"), suffix_labels), "domain": _domain(F.col("host"), suffix_labels + 1)})
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))

    def upper(share: Column, held: Column) -> Column:
        return share + bound * F.sqrt(share * (1 - share) / (held + 1))

    total = F.sum("n") + 2
    mean = F.when(F.sum("n") > 0, (F.sum("good") + 1) / total)
    overall = suffixes.agg(mean.alias("mean"), upper(mean, total).alias("limit"))  # one row

    def shrunk(groups: DataFrame, above: DataFrame, key: str | None) -> DataFrame:
        """``groups`` with their posterior ``share`` and its ``upper`` bound, given those of the level above as ``mean`` and ``limit``."""
        met = groups.join(above, key) if key else groups.join(F.broadcast(above))
        weight = met.filter("n > 0").agg(_weight(met, F.col("mean")).alias("weight"))  # one row
        share = (F.col("good") + F.col("weight") * F.col("mean")) / (F.col("n") + F.col("weight"))
        return met.join(F.broadcast(weight)).withColumn("share", F.when(F.col("n") > 0, share).otherwise(F.col("mean"))).withColumn(
            "upper", F.when(F.col("n") > 0, upper(F.col("share"), F.col("n") + F.col("weight"))).otherwise(F.col("limit")))

    by_suffix = shrunk(suffixes, overall, None).select("suffix", F.col("share").alias("mean"), F.col("upper").alias("limit"))
    by_domain = shrunk(domains, by_suffix, "suffix").select("domain", F.col("share").alias("mean"), F.col("upper").alias("limit"))
    return shrunk(hosts, by_domain, "domain").select("host", F.col("n").alias("pages"), F.col("share").alias("good_share"), "upper")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]], least_good: float = 0.5,
               suffix_labels: int = 1) -> DataFrame:
    """``(page_id, host, path, rule, verdict, good_share)`` for every row of ``pages(page_id, url)``.

    ``outcomes(page_id, good)`` labels some pages 1 (good) or 0. ``verdict`` is that of
    the longest fitting rule, else ``block`` if the host's good share is below
    ``least_good`` by its upper bound, else ``allow``. A host without labelled pages is
    judged by its registered domain, else its suffix, else all hosts, and ``good_share``
    is theirs; without any label it is null and all are allowed. Null or malformed urls
    have an empty host and are judged alike. Further columns are ignored; no pages give no rows.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = parts.join(outcomes.select("page_id", "good"), "page_id").select("host", "good")
    reputation = host_reputation(labelled.union(parts.select("host", F.lit(None))), suffix_labels)
    chosen = parts.withColumn("chosen", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("chosen.verdict", F.when(F.col("upper") < least_good, "block").otherwise("allow"))
    return chosen.join(reputation, "host", "left").select("page_id", "host", "path", F.col("chosen.rule").alias("rule"), verdict.alias("verdict"), "good_share")
