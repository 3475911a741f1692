"""Allow or block page URLs by host and path rules, and by trust that spreads over host links.

A rule decides the URLs it fits. For the rest, every host is a seed of trust by the share of
its pages that rules allow, and of distrust by the share that they block. Personalised PageRank
sends trust along links (a trusted host links to good ones) and distrust against them (a host
that links to bad ones is suspect). The other pages of partly blocked hosts send ``clean`` the
same way as distrust. A host is blocked when it has more distrust than trust and distrust is
more than ``BLOCKED_SHARE`` of its distrust and clean together, which spares mostly clean hosts.

Hosts, links and ranks are Spark tables throughout; a host's many pages or links are summed
before they meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackline.operators.joins import store

DAMPING = 0.85
# Ranks are final when none changes by more than this part of itself from one check to the next.
TOLERANCE = 0.01
ROUNDS_PER_CHECK = 4
BLOCKED_SHARE = 1 / 3
RANKS = ("trust", "distrust", "clean")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ABSOLUTE_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` of ``url``; both are empty when it is NULL or has no ``://``."""
    start = F.instr("url", "://")
    rest = F.when(start > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return (
        pages.withColumn("rest", rest)
        .withColumn("host", F.regexp_extract("rest", r"^[^/?#]*", 0))
        .withColumn("path", F.regexp_extract(F.expr("substring(rest, length(host) + 1)"), r"^[^?#]*", 0))
        .withColumn("host", _lower(F.col("host")))
        .drop("rest")
    )


def _domains(host: str) -> Column:
    """The host and every domain above it: a.b.c, b.c, c."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))


def _host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per host, the rules of it and of the domains above it, longest first."""
    split = rules.select(
        F.regexp_extract("rule", r"^[^/]*", 0).alias("domain"),
        F.struct(F.length("rule").alias("length"), "rule", "verdict", F.regexp_extract("rule", "/.*$", 0).alias("path")).alias("one"),
    )
    return (
        hosts.select("host", F.explode(_domains("host")).alias("domain"))
        .join(split, "domain")
        .groupBy("host")
        .agg(F.reverse(F.array_sort(F.collect_list("one"))).alias("rules"))
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: (source, target, pages). ``pages`` needs host and html.

    Absolute links of the pages count once per page. A host and the domain right above it
    link to each other once, since they share an owner.
    """
    linked = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_ABSOLUTE_LINK), F.lit(1)))).alias("target"))
    linked = linked.select(F.col("host").alias("source"), _lower(F.col("target")).alias("target"))
    above = pages.select("host").distinct().select(F.col("host").alias("low"), F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("high"))
    both = above.select(F.col("low").alias("source"), F.col("high").alias("target")).unionByName(
        above.select(F.col("high").alias("source"), F.col("low").alias("target"))
    )
    usable = (F.col("source") != "") & (F.col("target") != "") & (F.col("source") != F.col("target"))
    return linked.unionByName(both).where(usable).groupBy("source", "target").agg(F.count(F.lit(1)).alias("pages"))


def propagate(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Trust, distrust and clean of every host: (host, trust, distrust, clean).

    ``links`` is (source, target, pages), ``seeds`` (host, trust, distrust, clean) with one row
    per host. Trust flows from a source to its targets, distrust and clean from a target to its
    sources, all in proportion to the linking pages. Rounds go on until no rank changes by more
    than ``tolerance`` of itself; a newly reached host is such a change, so none is left out.
    """
    given = links.groupBy("source").agg(F.sum("pages").alias("given"))
    taken = links.groupBy("target").agg(F.sum("pages").alias("taken"))
    forward, back = F.col("pages") / F.col("given"), F.col("pages") / F.col("taken")
    both_ways = F.array(
        F.struct(F.col("source").alias("host"), F.col("target").alias("to"), forward.alias("forward"), F.lit(0.0).alias("back")),
        F.struct(F.col("target").alias("host"), F.col("source").alias("to"), F.lit(0.0).alias("forward"), back.alias("back")),
    )
    shares = store(links.join(given, "source").join(taken, "target").select(F.inline(both_ways)), "host-links").frame
    start = store(seeds, "host-seeds").frame
    kept = start.select("host", *(((1 - damping) * F.col(c)).alias(c) for c in RANKS))
    ways = dict(zip(RANKS, ("forward", "back", "back")))
    ranks = start
    while True:
        checked = ranks.select("host", *(F.col(c).alias(f"old_{c}") for c in RANKS))
        for _ in range(ROUNDS_PER_CHECK):
            passed = shares.join(ranks, "host").select(F.col("to").alias("host"), *((damping * F.col(w) * F.col(c)).alias(c) for c, w in ways.items()))
            ranks = store(kept.unionByName(passed).groupBy("host").agg(*(F.sum(c).alias(c) for c in RANKS)), "host-ranks").frame
        changes = [F.abs(F.col(c) - F.coalesce(f"old_{c}", F.lit(0.0))) > tolerance * F.col(c) for c in RANKS]
        if ranks.join(checked, "host", "left").where(changes[0] | changes[1] | changes[2]).isEmpty():
            return ranks


def filter_urls(pages: DataFrame, rules: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url, html): page_id, host, path, rule, verdict.

    ``rules`` is (rule, verdict): a host followed by a path, such as ``example.com/de/``, and
    'allow' or 'block'. A rule fits its host and all subdomains when the URL's path starts
    with the rule's; the longest fitting rule decides. Elsewhere ``rule`` is NULL and the
    host's propagated trust decides: 'block' when distrust exceeds trust and its share
    ``BLOCKED_SHARE``, else 'allow'. URLs without a host are allowed, repeated rows are judged alike, further columns are ignored,
    an empty table gives an empty result.
    """
    parsed = with_host_and_path(pages.select("page_id", "url", "html"))
    urls = parsed.select("page_id", "host", "path")
    by_host = store(_host_rules(urls.select("host").distinct(), rules), "host-rules").frame
    fitting = F.get(F.filter("rules", lambda r: F.col("path").startswith(r["path"])), F.lit(0))
    ruled = store(urls.join(by_host, "host", "left").select("page_id", "host", "path", fitting.alias("one")), "ruled-urls").frame
    share = {v: F.avg(F.when(F.col("one.verdict") == v, 1.0).otherwise(0.0)) for v in ("allow", "block")}
    seeds = ruled.groupBy("host").agg(share["allow"].alias("allowed"), share["block"].alias("blocked")).select(
        "host", F.col("allowed").alias("trust"), F.col("blocked").alias("distrust"),
        F.when(F.col("blocked") > 0, 1 - F.col("blocked")).otherwise(0.0).alias("clean"),
    )
    ranks = propagate(host_links(parsed), seeds, tolerance, damping)
    mostly = F.col("distrust") > BLOCKED_SHARE * (F.col("distrust") + F.col("clean"))
    suspect = store(ranks.where("distrust > trust").where(mostly).select("host", F.lit(True).alias("suspect")), "suspect-hosts").frame
    by_trust = F.when(F.col("suspect"), "block").otherwise("allow")
    return ruled.join(suspect, "host", "left").select(
        "page_id", "host", "path", F.col("one.rule").alias("rule"), F.coalesce("one.verdict", by_trust).alias("verdict")
    )
