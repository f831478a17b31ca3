"""Page filtering by explicit rules and host reputation.

Rules decide the pages they fit.  These pages are also the labelled outcomes
from which the reputation of hosts is learned; pages without a rule count as
good until shown otherwise, since a rule on one path says little about the
others.  The share of blocked pages of a host is shrunk towards that of its
registered domain, this towards that of its suffix, and this towards the share
over all pages, each by a beta-binomial prior whose strength comes from how much
the groups of the level differ.  A page without a rule is blocked only if even the lower bound
of its host's share is above a threshold.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from follownet.session import new_run_folder, write_and_reload

#: (verdict, host, path)
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Labels that, below a country's domain, are a suffix under which anyone can register: "com.br", "co.in", "ac.uk".
SHARED_LABELS = ("ac", "co", "com", "edu", "gob", "gouv", "gov", "ltd", "mil", "ne", "net", "nom", "or", "org", "plc", "sch")
SPREAD = 16  # parts into which the pages of one host are dealt
LEVELS = ("suffix", "domain", "host")


def host_of(url: Column) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; null if none does."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        chosen = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def with_levels(hosts: DataFrame, suffixes: tuple[str, ...] = ()) -> DataFrame:
    """Add the suffix and the registered domain of each host.

    A suffix is the last label, or the last two where the first of them is one
    of ``SHARED_LABELS`` under a country's two letters or where ``suffixes``
    lists the pair, such as "github.io".
    """
    labels = F.split("host", r"\.")
    pair = F.substring_index("host", ".", -2)
    shared = pair.rlike(rf"^({'|'.join(SHARED_LABELS)})\.[a-z][a-z]$")
    last = F.when(shared | pair.isin(*suffixes) if suffixes else shared, 2).otherwise(1)
    tail = lambda n: F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - n + 1), n), ".")
    return hosts.withColumn("suffix", tail(last)).withColumn("domain", tail(last + 1))


def prior_strength(groups: DataFrame) -> float:
    """How many pages the prior mean weighs, from the spread of ``bad / pages`` around ``mean`` (method of moments)."""
    share = F.col("bad") / F.col("pages")
    spread, noise, binomial = groups.select(
        F.sum(F.col("pages") * F.pow(share - F.col("mean"), 2)) / F.sum("pages"),
        F.sum(F.col("mean") * (1 - F.col("mean"))) / F.sum("pages"),
        F.sum(F.col("pages") * F.col("mean") * (1 - F.col("mean"))) / F.sum("pages"),
    ).first()
    if not binomial:
        return 1.0
    between = max((spread or 0) - noise, 1e-6)
    return float(min(1000.0, max(1.0, binomial / between - 1)))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host, mean, deviation`` of the share of bad pages, for ``host, suffix, domain, pages, bad`` rows.

    Hosts with few pages get about what their domain, suffix or the whole web
    suggests.
    """
    total = outcomes.agg(F.sum("bad"), F.sum("pages")).first()
    known = outcomes.withColumn("mean", F.lit((total[0] or 0) / total[1] if total[1] else 0.5))
    for level in LEVELS:
        groups = known.groupBy(level).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"), F.first("mean").alias("mean"))
        strength = prior_strength(groups.where("pages > 0"))
        good, bad = (1 - F.col("mean")) * strength + F.col("pages") - F.col("bad"), F.col("mean") * strength + F.col("bad")
        posterior = groups.select(level, (bad / (bad + good)).alias("mean"), (bad + good).alias("weight"))
        known = known.drop("mean", "weight").join(posterior, level)
    return known.select("host", "mean", F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1)).alias("deviation"))


def judge_pages(
    pages: DataFrame, rules=RULES, threshold: float = 0.5, deviations: float = 2.0, suffixes: tuple[str, ...] = ()
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    A null url, or one without ``://``, has an empty host and path and is
    judged like the other pages of that empty host.  Repeated rows are kept.
    ``suffixes`` lists further suffixes of two labels.  Pages are read twice: to
    count the outcomes of hosts, and to judge.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    outcomes = judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("found.verdict") == "block").alias("bad")
    )
    counted, _ = write_and_reload(with_levels(outcomes, suffixes), f"{new_run_folder(pages.sparkSession, 'hosts')}/outcomes")
    reputation = host_reputation(counted).select(
        "host",
        F.when(F.col("mean") - deviations * F.col("deviation") > threshold, "block").otherwise("allow").alias("reputation"),
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"),
    )
    return (
        judged.withColumn("part", F.pmod(F.xxhash64("page_id", "path"), F.lit(SPREAD)).cast("int"))
        .join(reputation, ["host", "part"], "left")
        .select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "reputation").alias("verdict"))
    )
