"""Suffix order of a byte string by two-stage sorting."""

from __future__ import annotations

import numpy as np


def _words(text: bytes) -> np.ndarray:
    """The 8 bytes from each position on, as one number for comparing."""
    padded = text + bytes(8)
    return np.ndarray((len(text),), "<u8", buffer=padded, strides=(1,))


def suffix_order(text: bytes, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted positions, ordered by the `depth` bytes that follow each.

    `wanted` marks positions.  Only suffixes smaller than their successors are sorted
    directly.  The others are induced: buckets of equal first bytes are scanned in order,
    and each scanned suffix puts its predecessor, if that is larger, behind what its bucket
    already holds.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    t = np.frombuffer(text, np.uint8)
    # A suffix is smaller than its successor if the next different byte is larger.
    change = np.flatnonzero(t[1:] != t[:-1])
    rises = np.zeros(n, bool)
    if len(change):
        up = t[change + 1] > t[change]
        where = np.searchsorted(change, np.arange(n))
        inside = where < len(change)
        rises[inside] = up[where[inside]]
    # A larger suffix is induced from the next one, so all up to the next smaller one take part,
    # or up to the last suffix, which is the least of its bucket.
    smaller = np.append(np.flatnonzero(rises), n - 1)
    active = wanted.copy()
    ends = np.flatnonzero(wanted & ~np.append(wanted[1:], False))
    for first, last in zip(ends.tolist(), smaller[np.searchsorted(smaller, ends)].tolist()):
        active[first:last + 1] = True
    direct = np.flatnonzero(active & rises)
    # Ordered by 16 bytes as numbers first, the list is nearly sorted when whole strings are compared.
    words = np.append(_words(text), np.zeros(8, np.uint64)).byteswap()
    direct = direct[np.lexsort((words[direct + 8], words[direct]))].tolist()
    direct = np.array(sorted(direct, key=lambda i: text[i:i + depth]), np.int64)
    induced = active & ~rises
    induced[n - 1] = False
    firsts = t[direct]
    cuts = np.searchsorted(firsts, np.arange(257)).tolist()
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    if active[n - 1]:
        buckets[t[n - 1]].append(np.array([n - 1]))
    out = []

    def scan(part: np.ndarray) -> None:
        out.append(part)
        before = part[part > 0] - 1
        before = before[induced[before]]
        if len(before):
            first = t[before]
            order = np.argsort(first, kind="stable")
            before, first = before[order], first[order]
            edges = np.flatnonzero(first[1:] != first[:-1]) + 1
            for piece in np.split(before, edges):
                buckets[t[piece[0]]].append(piece)

    for byte in range(256):
        for part in buckets[byte]:  # grows while runs of this byte are induced
            scan(part)
        if cuts[byte] < cuts[byte + 1]:
            scan(direct[cuts[byte]:cuts[byte + 1]])
    order = np.concatenate(out) if out else np.zeros(0, np.int64)
    return order[wanted[order]]


def _compare(text: bytes, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at a and b, up to about `most`."""
    shared = np.zeros(len(a), np.int64)
    words, end = _words(text), len(text)
    at = np.arange(len(a))
    for step in range(0, most, 8):
        x, y = a[at] + step, b[at] + step
        inside = np.maximum(x, y) < end
        at, x, y = at[inside], x[inside], y[inside]
        differ = words[x] ^ words[y]
        low = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8)
        shared[at] += np.minimum(same, end - np.maximum(x, y))
        at = at[differ == 0]
        if not len(at):
            break
    return shared


def common_prefixes(text: bytes, order: np.ndarray, most: int) -> np.ndarray:
    """Length of the prefix that each ordered suffix shares with the one before, up to `most`.

    If two suffixes are neighbours and so are their successors, one length follows from the
    other.  Neighbours are therefore put in chains of equal distance, and only the end of
    each chain is compared byte by byte.
    """
    n = len(order)
    out = np.zeros(n, np.int64)
    if n < 2:
        return out
    t, size = np.frombuffer(text, np.uint8), len(text)
    a, b = order[:-1], order[1:]
    chain = (b - a + size) * (size + 1) + a
    by_chain = np.argsort(chain)
    chain, a, b = chain[by_chain], a[by_chain], b[by_chain]
    last = np.append(chain[1:] != chain[:-1] + 1, True)
    equal = t[a] == t[b]
    stops = np.flatnonzero(last | ~equal)
    rest = np.zeros(len(stops), np.int64)
    open_ends = equal[stops]
    rest[open_ends] = _compare(text, a[stops[open_ends]], b[stops[open_ends]], most)
    reach = np.repeat(stops + rest, np.diff(np.append(-1, stops)))
    out[by_chain + 1] = np.minimum(reach - np.arange(n - 1), most)
    return out
