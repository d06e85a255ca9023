"""Textbook similarity scores over all pairs, to check the pruned joins."""

from __future__ import annotations


def lcs(a: str, b: str) -> int:
    if not a or not b:
        return 0
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    return 100.0 if total == 0 else 200.0 * lcs(a, b) / total


def token_sort(a: str, b: str) -> float:
    return ratio(" ".join(sorted(a.split())), " ".join(sorted(b.split())))


def token_set(a: str, b: str) -> float:
    ta, tb = set(a.split()), set(b.split())
    if not ta or not tb:
        return 0.0
    inter = ta & tb
    if inter and (not ta - tb or not tb - ta):
        return 100.0
    i = " ".join(sorted(inter))
    x = (i + " " + " ".join(sorted(ta - tb))).strip()
    y = (i + " " + " ".join(sorted(tb - ta))).strip()
    return max(ratio(x, y), ratio(i, x), ratio(i, y))


def top_k(probe, cands, scorer, k, threshold):
    """Best ``k`` of ``cands`` = [(order, text, payload)] with score >= threshold; ties to lower order."""
    if probe is None:
        return []
    scored = [(-s, o, p, s) for o, t, p in cands if t is not None
              for s in [scorer(probe, t)] if s >= threshold]
    return sorted(scored)[:k]
