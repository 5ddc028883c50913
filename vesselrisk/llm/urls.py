"""URL filter: explicit rules first, then trust and distrust that spread over the links between hosts.

Hosts with allowed urls are seeds of trust, which follows links forward as a personalised PageRank;
hosts with blocked urls are seeds of distrust, which follows links backward to those who point at them. A
host is blocked if more distrust than trust reaches it; a host that neither reaches is allowed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselrisk.llm.storage import checkpointed, written

DAMPING = 0.85
#: Share of the seeds' score that may still be moving at the end. Each step moves at most `DAMPING` times as much as the last.
TOLERANCE = 1e-4
STEPS = math.ceil(math.log(TOLERANCE) / math.log(DAMPING))
#: Steps between checkpoints, which keep the lineage short.
STEPS_AT_ONCE = 10
#: Links whose scores one task passes on; small graphs would otherwise spend most of their time and disk on tiny files.
LINKS_PER_TASK = 500_000

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Host between the first `://` and the path, A-Z lower-cased; empty for null or without `://`."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column | str) -> Column:
    """Path up to a query or fragment; empty for null or without `://`."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the `rules` (verdict, "host/path") that fits, as a struct of rule and verdict, or null.

    A rule fits its host and all subdomains if the path starts with the rule's. `rules` is a short list;
    it becomes part of the plan.
    """
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links (source, target) of pages to absolute urls. Relative links stay on their host and are left out."""
    targets = F.regexp_extract_all(html, F.lit(r"""(?i)\bhref\s*=\s*["']?\s*(https?://[^"'\s>]+)"""), F.lit(1))
    return pages.select(F.col(url).alias("source"), F.explode(targets).alias("target"))


def host_trust(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust) of every host that either reaches.

    `seeds` has a host's allowed and blocked urls as n_allow and n_block; `links` has urls source and target.
    """
    edges = (links.select(url_host("source").alias("a"), url_host("target").alias("b"))
             .where("a != b and a != '' and b != ''").distinct())
    both = edges.select(F.lit("trust").alias("kind"), F.col("a").alias("host"), F.col("b").alias("to")).union(
        edges.select(F.lit("distrust"), "b", "a"))
    degrees = both.groupBy("kind", "host").agg((DAMPING / F.count("*")).alias("share"))
    steps = written(both.join(degrees, ["kind", "host"]))
    tasks = steps.count() // LINKS_PER_TASK + 1
    weights = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "n_allow", F.lit("distrust"), "n_block")).alias("kind", "n"))
    totals = weights.groupBy("kind").agg(F.sum("n").alias("total"))  # two rows
    start = checkpointed(weights.where("n > 0").join(F.broadcast(totals), "kind")
                         .select("kind", "host", (F.col("n") / F.col("total")).alias("score")).coalesce(tasks))
    scores = start
    for step in range(1, STEPS + 1):
        passed = scores.join(steps, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        scores = (passed.union(start.withColumn("score", (1 - DAMPING) * F.col("score")))
                  .groupBy("kind", "host").agg(F.sum("score").alias("score")).coalesce(tasks))
        if step % STEPS_AT_ONCE == 0:
            scores = checkpointed(scores)
    return scores.groupBy("host").agg(*[
        F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")])


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]], *, key: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict for every page's url: its key, host, path, rule, verdict, and the host's trust and distrust."""
    parsed = pages.select(F.col(key).alias("key"), url_host(url).alias("host"), url_path(url).alias("path"))
    ruled = parsed.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    counts = [F.count_if(F.col("found.verdict") == v).alias(f"n_{v}") for v in ("allow", "block")]
    trusted = host_trust(ruled.where("found is not null").groupBy("host").agg(*counts), links)
    spread = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return (ruled.join(trusted, "host", "left")
            .select(F.col("key").alias(key), "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", spread).alias("verdict"),
                    *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("trust", "distrust")]))
