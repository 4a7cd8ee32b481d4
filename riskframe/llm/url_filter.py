"""Judge web addresses by rules, and hosts without a rule by the company they keep.

Rules name hosts or sections of hosts that are allowed or blocked.  Where none
fits, the link graph between hosts decides: trust starts at hosts whose pages
the rules allow and follows the links, distrust starts at hosts whose pages they
block and goes back to the hosts that link there.  A host is blocked if its
distrust exceeds its trust by a threshold.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.plans.strategy import bounded_broadcast, materialize

# Share of a score that passes on over the links of a host.
DAMPING = 0.85
# A host is blocked if distrust is greater than trust by more than this.
THRESHOLD = 0.5
# Propagation ends when nothing above this is passed on.
TOLERANCE = 0.001

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Addresses in the links of a page.  Links within a site may lack scheme and host.
LINK = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?([^"'\s<>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both are empty for null or without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, HOST_AND_PATH, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column
                  ) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, or nulls.

    A rule is a verdict and an address such as ``example.com/news/``.  It fits
    its host and all subdomains, where the path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decides, address in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, section = address.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(
            path, F.lit(slash + section))
        rule = F.when(fits, F.lit(address)).otherwise(rule)
        verdict = F.when(fits, F.lit(decides)).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, share): links between different hosts, as shares of the source's links."""
    url = F.when(F.startswith("link", F.lit("//")), F.concat(F.lit(":"), "link")).otherwise(
        F.col("link"))
    links = (pages.select(host_and_path(F.col("url"))[0].alias("source"),
                          F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("link"))
             .select("source", host_and_path(url)[0].alias("target"))
             .where("source != '' AND target != '' AND source != target")
             .groupBy("source", "target").agg(F.count("*").alias("n")))
    totals = links.groupBy("source").agg(F.sum("n").alias("total"))
    return links.join(totals, "source").select(
        "source", "target", (F.col("n") / F.col("total")).alias("share"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = DAMPING,
              tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank over host links: (host, trust, distrust) from seeds of that form.

    Trust is passed on over the links, distrust against them: a host takes on
    the distrust of the hosts it links to, by their share of its links.  Scores
    are relative to the restart, so a host without links keeps its seed.  Each
    round passes on only what arrived in the round before, so the work ends
    early where the graph does.  Every round is checkpointed.
    """
    forward = links.select(F.col("source").alias("host"), F.col("target").alias("to"),
                           F.col("share").alias("trust_share"), F.lit(0.0).alias("distrust_share"))
    backward = links.select(F.col("target").alias("host"), F.col("source").alias("to"),
                            F.lit(0.0).alias("trust_share"), F.col("share").alias("distrust_share"))
    ways = materialize(forward.union(backward))
    scores = arrived = materialize(seeds)
    for _ in range(math.ceil(math.log(tolerance) / math.log(damping))):
        arrived = materialize(
            ways.join(arrived, "host").groupBy(F.col("to").alias("host")).agg(
                *(F.sum(damping * F.col(f"{score}_share") * F.col(score)).alias(score)
                  for score in ("trust", "distrust"))))
        scores = scores.union(arrived)
        if not arrived.where(F.greatest("trust", "distrust") > tolerance).head(1):
            break
    return scores.groupBy("host").agg(F.sum("trust").alias("trust"),
                                      F.sum("distrust").alias("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], damping: float = DAMPING,
               threshold: float = THRESHOLD) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict (allow or block).

    The longest rule that fits decides.  Without one, the page's host is judged
    by the links of all pages: its seeds are the shares of its pages that rules
    allow and block.  So a blocked section condemns the rest of a host only if
    it is the larger part, and a host with neither rules nor links is allowed,
    as is a page whose url is null or has no host.  Every rule costs one
    comparison a page: meant for hundreds of rules.  Null html has no links,
    repeated pages count each time, other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    judged = judged.withColumn("rule", rule).withColumn("verdict", verdict)
    seeds = judged.where("host != ''").groupBy("host").agg(*(
        (F.count(F.when(F.col("verdict") == decides, 1)) / F.count("*")).alias(score)
        for score, decides in (("trust", "allow"), ("distrust", "block"))))
    scores = propagate(host_links(pages), seeds, damping)
    blocked = bounded_broadcast(
        scores.where(F.round(F.col("distrust") - F.col("trust"), 6) > threshold)
        .select("host", F.lit("block").alias("by_host")))
    return judged.join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", "by_host", F.lit("allow")).alias("verdict"))
