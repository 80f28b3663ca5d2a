"""Plain-Python reference answers for small graphs, by enumerating vertex triples."""

from collections import Counter
from itertools import product


def multiplicity(edges):
    return Counter(edges)


def counters(edges):
    m = multiplicity(edges)
    ids = sorted({v for e in edges for v in e})
    t1 = t2 = 0
    for a, b, c in product(ids, repeat=3):
        w = m[(a, b)] * m[(b, c)]
        if not w:
            continue
        if a != c:
            t1 += w * m[(c, a)]
        if m[(c, a)] > 0:
            t2 += w
    return t1, t2


def simple(edges):
    return {(a, b) for a, b in edges if a != b}


def triangles(edges):
    s = simple(edges)
    out = set()
    for a, b in s:
        for c in {d for x, d in s if x == b}:
            if c not in (a, b) and (c, a) in s:
                low = min(a, b, c)
                cyc = [a, b, c]
                i = cyc.index(low)
                out.add(tuple(cyc[i:] + cyc[:i]))
    return out


def walks(edges):
    return Counter((a, b, d) for a, b in edges for c, d in edges if b == c)


def transitive(edges):
    s = simple(edges)
    ids = {v for e in s for v in e}
    return sum(1 for a, b, c in product(ids, repeat=3)
               if len({a, b, c}) == 3 and (a, b) in s and (b, c) in s and (a, c) in s)


def reach(edges):
    s = simple(edges)
    out = {}
    for a, b in s:
        for c, d in s:
            if c == b and d != a:
                out.setdefault(a, set()).add(d)
    return {a: len(v) for a, v in out.items()}


def suggestions(edges, k=10):
    s = simple(edges)
    common = Counter((a, d) for a, b in s for c, d in s if c == b and d != a and d >= 0 and (a, d) not in s)
    per = {}
    for (a, c), n in common.items():
        per.setdefault(a, []).append((-n, c))
    rows = set()
    for a, cands in per.items():
        for rank, (neg, c) in enumerate(sorted(cands)[:k], start=1):
            rows.add((a, rank, c, -neg))
    return rows
