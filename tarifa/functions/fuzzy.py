"""Weighted string similarity for matching column names to taxonomy synonyms.

``ratio(a, b) = 200 * LCS(a, b) / (|a| + |b|)`` (0 when either is empty), where LCS is the
longest common subsequence. ``weighted_ratio`` combines it with token-sorted, token-set and
partial (best window) variants, scaled down by how different the lengths are.
"""

from __future__ import annotations

from collections.abc import Sequence


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence (bit-parallel, one pass over ``b``)."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def ratio(a: str, b: str) -> float:
    if not a or not b:
        return 0.0
    return 200.0 * lcs_length(a, b) / (len(a) + len(b))


def partial_ratio(a: str, b: str) -> float:
    """Best ratio of the shorter string against every window of the longer of its length."""
    if not a or not b:
        return 0.0
    short, long_ = (a, b) if len(a) <= len(b) else (b, a)
    n = len(short)
    masks: dict[str, int] = {}
    for i, ch in enumerate(short):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << n) - 1
    places = [masks.get(ch, 0) for ch in long_]
    best, usable = 0, n - places[:n].count(0)
    for start in range(len(long_) - n + 1):
        if start:
            usable += (places[start + n - 1] != 0) - (places[start - 1] != 0)
        if usable <= best:  # too few characters in common to beat the best window
            continue
        v = full
        for m in places[start : start + n]:
            u = v & m
            v = ((v + u) | (v - u)) & full
        best = max(best, n - v.bit_count())
        if best == n:
            break
    return 100.0 * best / n


def _sorted_tokens(s: str) -> str:
    return " ".join(sorted(s.split()))


def _token_set_forms(a: str, b: str) -> list[tuple[str, str]]:
    ta, tb = set(a.split()), set(b.split())
    inter = " ".join(sorted(ta & tb))
    d1 = " ".join(sorted(ta - tb))
    d2 = " ".join(sorted(tb - ta))
    with1 = " ".join(p for p in (inter, d1) if p)
    with2 = " ".join(p for p in (inter, d2) if p)
    return [(inter, with1), (inter, with2), (with1, with2)]


def weighted_ratio(a: str, b: str) -> float:
    """Similarity in [0, 100] between two names."""
    if not a or not b:
        return 0.0
    la, lb = len(a), len(b)
    r = max(la, lb) / min(la, lb)
    base = ratio(a, b)
    if r < 1.5:
        token = ratio(_sorted_tokens(a), _sorted_tokens(b))
        for x, y in _token_set_forms(a, b):
            token = max(token, ratio(x, y))
        return max(base, 0.95 * token)
    scale = 0.6 if r > 8 else 0.9
    partial = partial_ratio(a, b)
    ptoken = partial_ratio(_sorted_tokens(a), _sorted_tokens(b))
    for x, y in _token_set_forms(a, b):
        ptoken = max(ptoken, partial_ratio(x, y))
    return max(base, scale * partial, 0.95 * scale * ptoken)


def score_bound(la: int, lb: int) -> float:
    """The highest ``weighted_ratio`` that strings of these lengths can have."""
    if not la or not lb:
        return 0.0
    r = max(la, lb) / min(la, lb)
    if r < 1.5:
        return 100.0
    return max(200.0 * min(la, lb) / (la + lb), 60.0 if r > 8 else 90.0)


def best_match(query: str, synonyms: Sequence[tuple[str, str]], threshold: float):
    """Best synonym for ``query`` (stripped, lower-cased by the caller).

    Returns ``(field, score, below_field, below_score)``: the highest score at or above
    ``threshold`` (earliest synonym on ties), and separately the highest score below it.
    """
    best = (None, -1.0)
    below = (None, -1.0)
    for synonym, fld in synonyms:
        most = score_bound(len(query), len(synonym))
        if most <= best[1] and min(most, threshold) <= below[1]:
            continue
        score = weighted_ratio(query, synonym)
        if score >= threshold:
            if score > best[1]:
                best = (fld, score)
        elif score > below[1]:
            below = (fld, score)
    field, score = best if best[0] is not None else (None, 0.0)
    bfield, bscore = below if below[0] is not None else (None, 0.0)
    return field, score, bfield, bscore
