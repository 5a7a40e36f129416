"""Filters page urls by rules and by the reputation of their hosts.

Where no rule decides, a host is judged by its pages with a known outcome.
Few hosts have many, so each host's share of good pages is drawn towards that
of its registered domain, which is drawn towards that of its suffix, which is
drawn towards the share of all pages (beta-binomial priors).  How strongly
each level is drawn is estimated from how much its members differ beyond
chance.  A page is blocked when even the upper bound of its host's posterior
stays under the least share of good pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host with path, verdict).  A rule fits its host and all subdomains where the url's path starts with its own.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Suffixes of two parts, under which domains are registered.
TWO_PART_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.kr", "or.kr", "com.br", "co.in", "com.cn")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, rule_path = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _strength(groups: DataFrame) -> float:
    """Weight of the prior, in pages, from how much the groups' shares differ beyond chance (method of moments)."""
    n, good = F.col("n"), F.col("good")
    t = groups.agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.count("*").alias("groups"),
                   F.sum(n * n).alias("squares"), F.sum(good * good / n).alias("between")).first()
    if not t["n"] or t["groups"] < 2:
        return 10.0
    share = t["good"] / t["n"]
    chance = share * (1 - share)
    spread = (t["between"] - t["n"] * share ** 2 - (t["groups"] - 1) * chance) / (t["n"] - t["squares"] / t["n"] or 1)
    return min(1000.0, max(2.0, chance / spread - 1)) if spread > 0 else 1000.0


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES, least_good: float = 0.5, z: float = 1.645) -> DataFrame:
    """Verdict for every page: one row per input row.

    Takes pages (page_id, url) and outcomes (page_id, good: boolean); other
    columns are ignored, and outcomes without page_id or value don't count.
    Returns page_id, host, path, rule (the rule that decided, else null),
    verdict (allow or block), n_known (host's pages with an outcome),
    good_share (posterior mean) and good_bound (its upper bound).  Urls without
    ``://`` have an empty host and path and are judged by all pages together.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parts = F.split("host", r"\.")
    two = F.array_join(F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), 2), ".")
    suffix = F.when(two.isin(*TWO_PART_SUFFIXES), two).otherwise(F.element_at(parts, -1))
    n_parts = F.when(two.isin(*TWO_PART_SUFFIXES), 3).otherwise(2)
    domain = F.array_join(F.slice(parts, F.greatest(F.size(parts) - n_parts + 1, F.lit(1)), n_parts), ".")

    known = outcomes.filter("page_id IS NOT NULL AND good IS NOT NULL").groupBy("page_id") \
        .agg(F.count("*").alias("n"), F.count_if("good").alias("good"))
    tallies = pages.select("page_id", host.alias("host")).join(known, "page_id", "left").groupBy("host") \
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")) \
        .withColumn("domain", domain).withColumn("suffix", suffix)

    total = tallies.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    posterior = tallies.select("host", "domain", "suffix", "n", "good",
                               F.lit((1 + (total["good"] or 0)) / (2 + (total["n"] or 0))).alias("share"))
    for level in ("suffix", "domain", "host"):
        groups = tallies.groupBy(level).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        weight = F.lit(_strength(groups.filter("n > 0")))
        seen = groups.select(level, F.col("n").alias("seen"), F.col("good").alias("seen_good"))
        posterior = posterior.join(seen, level).withColumn("pages", F.col("seen") + weight) \
            .withColumn("share", (F.col("seen_good") + F.col("share") * weight) / F.col("pages")).drop("seen", "seen_good")

    bound = F.least(F.lit(1.0), F.col("share") + z * F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("pages") + 1)))
    reputation = posterior.select("host", F.col("n").alias("n_known"), F.col("share").alias("good_share"), bound.alias("good_bound"))
    rule, decided = _rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("good_bound") < least_good, "block").otherwise("allow")
    return pages.select("page_id", host.alias("host"), path.alias("path")).join(reputation, "host", "left") \
        .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(decided, by_host).alias("verdict"),
                "n_known", "good_share", "good_bound")
