"""URL filter: host rules, and trust spread over the link graph where no rule fits.

Hosts whose pages the rules mostly allow or mostly block are seeds.  Trust flows
from the allowed seeds along links (personalised PageRank); distrust flows from
the blocked seeds against the links, to hosts that link to them.  Hosts are
linked by absolute links in their pages, and a subdomain and its parent host
link to each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examrank.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"^(?s).*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""

# (verdict, host, start of the path)
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z in lower case; empty for NULL or a text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """struct<rule, verdict> of the longest rule that fits, else NULL.

    A rule fits its host and all subdomains, for paths that start with its own."""
    found = None
    for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        what = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, what) if found is None else found.when(fits, what)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if found is None else found


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (src, dst) between different hosts; ``pages`` has host and html."""
    out = pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(
        F.regexp_extract_all("html", F.lit(LINK), 1))).alias("dst"))
    out = out.select("src", F.translate("dst", UPPER, LOWER).alias("dst"))
    known = pages.select("host").distinct()
    up = known.select(F.col("host").alias("src"), F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("dst"))
    up = up.join(known.withColumnRenamed("host", "dst"), "dst", "left_semi").select("src", "dst")
    both = out.unionByName(up).unionByName(up.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where("src <> dst and src <> '' and dst <> ''").distinct()


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.7, tolerance: float = 0.01) -> DataFrame:
    """Personalised PageRank (host, score) from ``seeds`` (host, weight summing to 1).

    A host passes ``damping`` of its score on in equal parts.  What hosts
    without links would pass on leaves the walk, so scores sum to 1 at most.
    Four steps at a time are taken, until they reach no new host and change the
    scores by less than ``tolerance`` in all."""
    degree = links.groupBy("src").agg(F.count("*").alias("degree"))
    links = stored(links.join(degree, "src").select("src", "dst", (damping / F.col("degree")).alias("part")))
    start = stored(seeds.select("host", ((1 - damping) * F.col("weight")).alias("score")))
    scores = start.withColumn("old", F.lit(None).cast("double"))
    while True:
        new = scores.select("host", "score")
        for _ in range(4):
            passed = links.join(new, links.src == new.host).select(F.col("dst").alias("host"), (F.col("part") * F.col("score")).alias("score"))
            new = passed.unionByName(start).groupBy("host").agg(F.sum("score").alias("score"))
        scores = stored(new.join(scores.select("host", F.col("score").alias("old")), "host", "left"))
        reached, change = scores.agg(F.count_if(F.col("old").isNull()), F.sum(F.abs(F.col("score") - F.col("old")))).first()
        if not reached and (change or 0) < tolerance:
            return scores.drop("old")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], threshold: float = 1.0) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``trust``, ``distrust`` and ``verdict``.

    A fitting rule decides.  Without one, a page is blocked if its host's
    distrust is above ``threshold`` times its trust.  Hosts that no seed
    reaches, and URLs without a host, are allowed.  NULL html has no links.
    Input columns with the names of the results are replaced; rows stay."""
    new = {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    named = pages.drop("rule", "trust", "distrust", "verdict").withColumns(new) \
        .withColumn("_found", matching_rule(F.col("host"), F.col("path"), rules))
    found = F.col("_found.verdict")
    hosts = stored(named.groupBy("host").agg(
        F.count("*").alias("n"), F.count_if(found == "allow").alias("allowed"), F.count_if(found == "block").alias("blocked")))
    links = stored(host_links(named.select("host", "html")))

    def seeds(which):
        chosen = hosts.where((F.col(which) * 2 > F.col("n")) & (F.col("host") != ""))
        total = chosen.agg(F.count("*").alias("all"))
        return chosen.join(F.broadcast(total), F.lit(True)).select("host", (1 / F.col("all")).alias("weight"))  # one row

    trust = spread(links, seeds("allowed")).withColumnRenamed("score", "trust")
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    distrust = spread(back, seeds("blocked")).withColumnRenamed("score", "distrust")
    scores = stored(hosts.select("host").join(trust, "host", "left").join(distrust, "host", "left").na.fill(0.0))
    out = named.join(scores, "host", "left")
    own = F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow")
    return out.withColumns({"rule": F.col("_found.rule"), "verdict": F.coalesce(found, own)}).drop("_found")
