"""Posteriors of made-up hosts against a direct computation."""

import random

import pytest

from wedgeworks.llm.url_reputation import BOUND, host_reputation


def strength(units):
    extra = sum((g - n * p) ** 2 - n * p * (1 - p) for n, g, p in units)
    room = sum(n * (n - 1) * p * (1 - p) for n, g, p in units)
    correlation = min(0.9, max(0.001, extra / room)) if room else 0.5
    return (1 - correlation) / correlation


def direct(outcomes, hosts):
    def counts(under, without=None):
        rows = [good for host, good in outcomes if (host == under or host.endswith("." + under) or not under) and not (
            without and (host == without or host.endswith("." + without)))]
        return len(rows), sum(rows)

    def prior(name, strengths):
        """Rate of all that shares the parent of ``name`` but not ``name``."""
        parent = name.partition(".")[2]
        n, good = counts(parent, name)
        if not parent:
            return (good + 1) / (n + 2)
        s = strengths[parent.count(".")]
        return (good + s * prior(parent, strengths)) / (n + s)

    strengths = []
    for depth in range(3):
        units = {".".join(host.split(".")[2 - depth:]) for host, _ in outcomes}
        strengths.append(strength([(*counts(u), prior(u, strengths)) for u in units]))
    found = {}
    for host in hosts:
        n, good = counts(host)
        size = n + strengths[2]
        rate = (good + strengths[2] * prior(host, strengths)) / size
        found[host] = rate, min(1.0, rate + BOUND * (rate * (1 - rate) / (size + 1)) ** 0.5)
    return found


def test_rates_and_bounds(spark):
    rng = random.Random(4)
    outcomes = []
    for suffix in ("com", "net", "org"):
        for domain in range(8):
            quality = rng.random()
            outcomes += [(f"h{rng.randrange(4)}.d{domain}.{suffix}", int(rng.random() < quality)) for _ in range(rng.randint(1, 25))]
    outcomes.append(("single.fresh.com", 0))
    hosts = sorted({h for h, _ in outcomes}) + ["new.d1.com", "new.unknown.net", "new.unknown.io"]
    known = spark.createDataFrame(outcomes + [(None, 1)], "host string, good int")
    found = {r.host: (r.rate, r.upper_bound) for r in host_reputation(spark.createDataFrame([(h,) for h in hosts + hosts + [None]], "host string"), known).collect()}
    expected = direct(outcomes, hosts)
    assert found.keys() == expected.keys()
    for host, values in expected.items():
        assert found[host] == pytest.approx(values), host
    assert found["single.fresh.com"][1] > 0.35  # one bad page says little
