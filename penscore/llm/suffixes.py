"""Suffix arrays by two-stage sorting, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a byte array in order of their first ``depth`` bytes.

    Only suffixes smaller than their successor are sorted directly. The others
    follow from one scan over the buckets of equal first bytes in ascending order:
    each suffix found puts the one before it at the next free place of its bucket.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    change = np.flatnonzero(np.append(text[:-1] != text[1:], True))
    # A run of equal bytes is smaller than its successors if the byte after it is larger.
    rises = np.append(text[change[:-1]] < text[change[:-1] + 1], False)
    smaller = np.repeat(rises, np.diff(change, prepend=-1))
    direct = np.flatnonzero(smaller)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(keys.view(f"S{depth}").ravel(), kind="stable")]
    edges = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        level = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(level):
            bucket.append(level)
            before = level[level > 0] - 1
            level = before[text[before] == byte]
        bucket.append(direct[edges[byte] : edges[byte + 1]])
        found = np.concatenate(bucket)
        out.append(found)
        before = found[found > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        ends = np.flatnonzero(np.diff(text[before], append=-1 if len(before) else None)) + 1 if len(before) else []
        for part in np.split(before, ends[:-1]) if len(before) else []:
            waiting[text[part[0]]].append(part)
    return np.concatenate(out)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` with the one before it, up to ``most``."""
    out = np.zeros(len(order), np.int64)
    alive = np.arange(1, len(order))
    for k in range(most):
        a, b = order[alive] + k, order[alive - 1] + k
        inside = np.maximum(a, b) < len(text)
        alive, a, b = alive[inside], a[inside], b[inside]
        alive = alive[text[a] == text[b]]
        if not len(alive):
            break
        out[alive] += 1
    return out
