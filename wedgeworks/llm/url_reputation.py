"""URL filter: explicit rules first, then the reputation of the host.

Reputation is the rate of good pages among a host's labelled ones. Few labels say little, so the
rate is shrunk towards that of the registered domain, which is shrunk towards that of its suffix,
which is shrunk towards the overall rate. How strongly is read off the data: the more the units
of a level differ beyond chance, the less they are shrunk. A host is blocked only if even the
upper bound of its rate is below the floor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Public suffixes of two labels; any other suffix is the last label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.nz", "co.jp", "co.kr", "com.br", "com.cn", "co.in", "co.za")
#: A host is blocked if its rate of good pages is below this with the certainty of ``BOUND`` deviations.
LEAST_GOOD_RATE = 0.5
BOUND = 1.64


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of a short list of ``host/path`` rules that fits; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_suffix(host: Column) -> Column:
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*TWO_LABEL_SUFFIXES), last_two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The suffix and one label more; an IPv4 address is its own domain."""
    short = F.substring_index(host, ".", -2)
    return (F.when(host.rlike(r"^[0-9.]+(:[0-9]+)?$"), host)
            .when(short.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(short))


def _strength(units: DataFrame) -> float:
    """Prior strength, in pages, from how far units' rates spread around their priors.

    ``units`` has n, good and prior per unit. The moment estimate of the correlation between two
    pages of one unit is kept within 0.001 and 0.9.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    row = units.agg(F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), 2) - F.col("n") * spread).alias("extra"),
                    F.sum(F.col("n") * (F.col("n") - 1) * spread).alias("room")).first()
    correlation = min(0.9, max(0.001, row["extra"] / row["room"])) if row["room"] else 0.5
    return (1 - correlation) / correlation


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Posterior of every host's rate of good pages: rows (host, rate, upper_bound).

    ``hosts`` lists the hosts to judge; ``outcomes`` has one row (host, good) per labelled page,
    ``good`` 0 or 1. A host's prior is the rate of its domain's other hosts, whose prior is the rate of the
    suffix's other domains, and so on: no outcome counts both in a prior and beside it. How strong each
    prior is follows from how far units lie from it. Hosts without a labelled page get their prior.
    """
    sums = (F.sum("n").alias("n"), F.sum("good").alias("good"))
    by_host = (outcomes.where("host is not null and good is not null").groupBy("host")
               .agg(F.count("*").alias("n"), F.sum("good").alias("good"))
               .withColumn("domain", registered_domain(F.col("host"))).withColumn("suffix", url_suffix(F.col("host"))).checkpoint())
    total = by_host.agg(*sums).first()
    by_domain, by_suffix = by_host.groupBy("domain", "suffix").agg(*sums), by_host.groupBy("suffix").agg(*sums)

    def with_prior(units: DataFrame, parents: DataFrame, key: str, strength: float) -> DataFrame:
        """Add the rate of each unit's siblings, shrunk towards the parent's own prior."""
        parents = parents.select(key, *(F.col(c).alias(f"all_{c}") for c in ("n", "good", "prior")))
        rest = F.col("all_n") - F.col("n") + strength
        return units.join(parents, key).withColumn(
            "prior", (F.col("all_good") - F.col("good") + strength * F.col("all_prior")) / rest).drop("all_n", "all_good", "all_prior")

    overall = ((total["good"] or 0) - F.col("good") + 1) / ((total["n"] or 0) - F.col("n") + 2)
    suffixes = by_suffix.withColumn("prior", overall)
    of_suffix = _strength(suffixes)
    domains = with_prior(by_domain, suffixes, "suffix", of_suffix)
    of_domain = _strength(domains)
    of_host = _strength(with_prior(by_host, domains, "domain", of_domain))

    # The same again for the hosts to judge; whoever has no outcomes has counts of 0.
    def counted(units: DataFrame, known: DataFrame, key: str) -> DataFrame:
        return units.join(known.select(key, "n", "good"), key, "left").na.fill(0, ["n", "good"])

    judged = hosts.select("host").where("host is not null").distinct()
    judged = judged.withColumn("domain", registered_domain(F.col("host"))).withColumn("suffix", url_suffix(F.col("host")))
    suffixes = counted(judged.select("suffix").distinct(), by_suffix, "suffix").withColumn("prior", overall)
    domains = with_prior(counted(judged.select("domain", "suffix").distinct(), by_domain, "domain"), suffixes, "suffix", of_suffix)
    judged = with_prior(counted(judged, by_host, "host"), domains, "domain", of_domain)
    size, rate = F.col("n") + of_host, F.col("rate")
    judged = judged.withColumn("rate", (F.col("good") + of_host * F.col("prior")) / size)
    return judged.select("host", "rate", F.least(
        F.lit(1.0), rate + BOUND * F.sqrt(rate * (1 - rate) / (size + 1))).alias("upper_bound"))


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], outcomes: DataFrame) -> DataFrame:
    """Verdict on every url: rows (page_id, host, path, rule, verdict, good_rate).

    The longest fitting rule decides; else the host's reputation does. A null url, or one without
    ``://``, has an empty host and path, fits no rule and is judged by the overall rate.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = host_reputation(parts, outcomes)
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    good = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*allow)).otherwise(F.col("upper_bound") >= LEAST_GOOD_RATE)
    return ruled.join(known, "host", "left").select(
        "page_id", "host", "path", "rule", F.when(good, "allow").otherwise("block").alias("verdict"), F.col("rate").alias("good_rate"))
