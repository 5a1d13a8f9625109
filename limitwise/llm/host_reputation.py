"""Filtering urls by curated rules and by the reputation of their hosts.

Rules name hosts with a path prefix and settle the urls they fit. These
settled urls are also labelled outcomes of their hosts: a share of allowed
pages with an uncertainty. Few pages say little about a host, so its share is
drawn towards that of its registered domain, the domain's towards that of its
suffix and the suffix's towards that of all hosts, each by a beta-binomial
prior whose strength is estimated from how much the shares differ. Other urls
are blocked when even the upper bound of their host's share is low.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limitwise.session import stored


UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Suffixes of two labels under which names are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "co.jp", "co.in", "com.br", "co.nz", "co.za")
# Blocked when the share of allowed pages lies below this with 95 % probability.
MIN_SHARE = 0.5
DEVIATIONS = 1.645
MAX_PRIOR_PAGES = 1000


@dataclass(frozen=True)
class Rule:
    """Settles urls of `host` and its subdomains whose path starts with `path`."""

    host: str
    path: str
    verdict: str


DEFAULT_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def host_of(url: Column) -> Column:
    """What stands between :// and the next / ? # or the end, A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to the next ? # or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def suffix_of(host: Column) -> Column:
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*LONG_SUFFIXES), last_two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    """The registered domain: one label more than the suffix."""
    long_suffix = F.substring_index(host, ".", -2).isin(*LONG_SUFFIXES)
    return F.when(long_suffix, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    fitting = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    nothing = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*fitting, nothing)


def _shrunk(level: DataFrame, key: str, above: DataFrame, link: str) -> DataFrame:
    """Adds to each `key` of (key, link, allowed, pages) its share and the pages that back it.

    above: (link, prior_share). The prior is worth as many pages as fits the
    spread of the shares: few where siblings differ, many where they agree.
    """
    joined = stored(level.join(above, link), "host-level")
    pages, prior = F.col("pages"), F.col("prior_share")
    chance = prior * (1 - prior)
    labelled = joined.filter(pages > 0).agg(
        F.sum(pages * F.pow(F.col("allowed") / pages - prior, 2) - chance).alias("excess"), F.sum((pages - 1) * chance).alias("scale")
    )
    row = labelled.first()
    likeness = row["excess"] / row["scale"] if row["scale"] else 0.0
    strength = 1 / min(max(likeness, 1 / MAX_PRIOR_PAGES), 0.5) - 1
    backing = pages + strength
    return joined.select(key, ((F.col("allowed") + strength * prior) / backing).alias("share"), backing.alias("backing"))


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """(host, share, backing) from (host, allowed, pages): the posterior mean and the pages it is worth.

    Hosts without labelled pages take over what is known of their domain.
    """
    hosts = stored(
        outcomes.select("host", domain_of(F.col("host")).alias("domain"), suffix_of(F.col("host")).alias("suffix"), "allowed", "pages"),
        "hosts",
    )
    sums = F.sum("allowed").alias("allowed"), F.sum("pages").alias("pages")
    overall = hosts.agg(((F.sum("allowed") + 1) / (F.sum("pages") + 2)).alias("share")).first()["share"]
    everything = F.lit(float(overall if overall is not None else 0.5))
    suffixes = hosts.groupBy("suffix").agg(*sums)
    by_suffix = _shrunk(suffixes, "suffix", suffixes.select("suffix", everything.alias("prior_share")), "suffix")
    by_domain = _shrunk(
        hosts.groupBy("domain", "suffix").agg(*sums), "domain", by_suffix.select("suffix", F.col("share").alias("prior_share")), "suffix"
    )
    return _shrunk(hosts, "host", by_domain.select("domain", F.col("share").alias("prior_share")), "domain")


def judge_urls(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: Sequence[Rule] = DEFAULT_RULES, min_share: float = MIN_SHARE,
    labels: DataFrame | None = None,
) -> DataFrame:
    """(id, host, path, rule, verdict, share) per page; verdict is allow or block.

    The longest fitting rule decides. Without one, the page is blocked if the
    upper bound of its host's share of allowed pages is below `min_share`.
    `labels` (url, allowed), for one from reviewers, count as outcomes beside
    the pages that the rules settle; NULL in `allowed` counts as no label. A null url, or one without ://, has an empty host, which is a host like any
    other. Repeated rows come back as often as they occur; other columns are
    ignored.
    """
    url = F.col(url_col)
    judged = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    outcomes = judged.groupBy("host").agg(F.count_if(F.col("fit.verdict") == "allow").alias("allowed"), F.count("fit.verdict").alias("pages"))
    if labels is not None:
        allowed = F.count_if("allowed").alias("allowed"), F.count("allowed").alias("pages")
        labelled = labels.select(host_of(F.col("url")).alias("host"), "allowed").groupBy("host").agg(*allowed)
        outcomes = outcomes.unionByName(labelled).groupBy("host").agg(F.sum("allowed").alias("allowed"), F.sum("pages").alias("pages"))
    known = host_reputations(outcomes)
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("backing") + 1))
    bound = F.col("share") + DEVIATIONS * deviation
    return judged.join(known, "host", "left").select(
        "id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(bound < min_share, "block").otherwise("allow")).alias("verdict"),
        "share",
    )
