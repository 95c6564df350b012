"""Pairs of 64-bit fingerprints within a few bits of each other, by a joint walk of binary tries.

A sorted array of fingerprints is a binary trie: each node is the range of
fingerprints that share a prefix.  Two tries are walked together, pair of nodes
by pair of nodes; a pair whose prefixes differ in more bits than allowed is
dropped with everything below it.
"""

from __future__ import annotations

import numpy as np

# Node pairs walked at once, and fingerprint pairs compared directly below a node pair.
FRONTIER = 1 << 18
DIRECT = 16


def near_pairs(a: np.ndarray, b: np.ndarray, budget: int, depths: np.ndarray | None = None):
    """Yield index arrays (i, j) of all pairs in which ``a[i]`` and ``b[j]`` differ in at most ``budget`` bits.

    ``a`` and ``b`` are sorted uint64 arrays.  With ``depths``, only the first
    ``depths[j]`` bits of ``b[j]`` count; no ``b[j]`` may then be a prefix of another.
    """
    depths = np.full(len(b), 64, np.uint64) if depths is None else depths.astype(np.uint64)
    masks = np.where(depths == 0, np.uint64(0), ~np.uint64(0) << (np.uint64(64) - np.maximum(depths, np.uint64(1))))
    zeros: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def middles(depth, a_from, a_to, b_from, b_to):
        """Where the fingerprints of each range turn from 0 to 1 in the bit after the prefix."""
        if depth not in zeros:
            bit = np.uint64(63 - depth)
            zeros[depth] = tuple(np.concatenate([[0], np.cumsum((x >> bit) & np.uint64(1) == 0)]) for x in (a, b))
        za, zb = zeros[depth]
        return a_from + za[a_to] - za[a_from], b_from + zb[b_to] - zb[b_from]

    whole = [np.array([x]) for x in (0, len(a), 0, len(b), 0)]
    waiting = [(0, whole)] if len(a) and len(b) else []
    while waiting:
        depth, pairs = waiting.pop()
        if len(pairs[0]) > FRONTIER:
            half = len(pairs[0]) // 2
            waiting += [(depth, [x[:half] for x in pairs]), (depth, [x[half:] for x in pairs])]
            continue
        a_from, a_to, b_from, b_to, spent = pairs
        a_size, b_size = a_to - a_from, b_to - b_from
        direct = (a_size * b_size <= DIRECT) | (depth == 64) | ((b_size == 1) & (depths[b_from] <= depth))
        if direct.any():
            sizes = (a_size * b_size)[direct]
            at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            width = np.repeat(b_size[direct], sizes)
            i, j = np.repeat(a_from[direct], sizes) + at // width, np.repeat(b_from[direct], sizes) + at % width
            near = np.bitwise_count((a[i] ^ b[j]) & masks[j]) <= budget
            yield i[near], j[near]
        a_from, a_to, b_from, b_to, spent = (x[~direct] for x in pairs)
        if not len(a_from):
            continue
        a_mid, b_mid = middles(depth, a_from, a_to, b_from, b_to)
        children = [
            (a_from, a_mid, b_from, b_mid, spent),
            (a_mid, a_to, b_mid, b_to, spent),
            (a_from, a_mid, b_mid, b_to, spent + 1),
            (a_mid, a_to, b_from, b_mid, spent + 1),
        ]
        pairs = [np.concatenate(x) for x in zip(*children)]
        alive = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= budget)
        waiting.append((depth + 1, [x[alive] for x in pairs]))


def linked(a: np.ndarray, b: np.ndarray, budget: int) -> np.ndarray:
    """For each of ``a`` and then ``b``, the first position that near pairs between them connect it to."""
    found = np.arange(len(a) + len(b))
    for own, other, offset in ((a, a, 0), (a, b, len(a))):
        for i, j in near_pairs(own, other, budget):
            j = j + offset
            while len(i):
                low, high = np.minimum(found[i], found[j]), np.maximum(found[i], found[j])
                apart = low < high
                i, j = i[apart], j[apart]
                np.minimum.at(found, high[apart], low[apart])
                while (found != (shorter := found[found])).any():
                    found = shorter
    return found
