"""Plain-Python statements of the ranking and parsing rules, for cross-checks."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np

DAMPING = 0.85


def power_iteration(edges, threshold=None, max_iterations=None, vertices=None, damping=DAMPING):
    """Weighted PageRank by dense numpy steps; returns (ranks per id, steps, trace of rank dicts)."""
    kept = [(s, d, w) for s, d, w in edges if s is not None and d is not None and w is not None and w >= 0]
    ids = sorted({x for s, d, _ in kept for x in (s, d)} if vertices is None else set(vertices))
    index = {v: i for i, v in enumerate(ids)}
    kept = [(s, d, w) for s, d, w in kept if s in index and d in index]
    out = defaultdict(float)
    for s, _, w in kept:
        out[s] += w
    m = np.zeros((len(ids), len(ids)))
    for s, d, w in kept:
        if out[s] > 0:
            m[index[d], index[s]] += w / out[s]
    rank = np.ones(len(ids))
    trace = [dict(zip(ids, rank))]
    k = 0
    while True:
        new = (1 - damping) + damping * (m @ rank)
        delta = float(np.abs(new - rank).sum())
        rank, k = new, k + 1
        trace.append(dict(zip(ids, rank)))
        if threshold is not None and delta < threshold:
            break
        if max_iterations and k >= max_iterations:
            break
    return dict(zip(ids, rank)), k, trace


_INT = re.compile(r"[+-]?\d+")


def read_int(text: str):
    """A signed decimal integer (any Unicode decimal digits) with outer white space, else None."""
    t = text.strip()
    if not _INT.fullmatch(t):
        return None
    value = int(t)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


def parse_line(line: str):
    """('ok', email, repo, count), ('bad_count', ...) or ('dropped',) for one link-file line."""
    raw, stripped = line.split("\t"), line.strip().split("\t")
    if len(raw) != 3 or len(stripped) != 3:
        return ("dropped",)
    count = read_int(stripped[2])
    return ("ok" if count is not None else "bad_count", stripped[0], stripped[1], count)
