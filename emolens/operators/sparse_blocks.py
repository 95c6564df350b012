"""Blocks of sparse rows that multiply a dense matrix from either side, with numpy alone.

A product adds, for each row (or input) of the block, a few scaled rows of the
other matrix.  Rows with equally many entries lie together, so that one call
fetches what many of them need and multiplies it, a part at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Rows of a block: its part of the dense matrices stays in the processor's cache.
BLOCK_ROWS = 4_096

# Entries multiplied in one call, unless a single row has more.
CALL_ENTRIES = 2_048


class Entries(NamedTuple):
    """The entries of one side, key by key: first ``numbers[0]`` keys with ``sizes[0]`` entries each, and so on."""

    keys: np.ndarray
    sizes: np.ndarray
    numbers: np.ndarray
    others: np.ndarray
    values: np.ndarray


class Block(NamedTuple):
    """Labels of some rows, and their entries by row and by input."""

    labels: np.ndarray
    by_row: Entries
    by_input: Entries


def entries_of(keys: np.ndarray, others: np.ndarray, values: np.ndarray) -> Entries:
    """Entry ``i`` stands at key ``keys[i]`` of one side and ``others[i]`` of the other."""
    found, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    order = np.argsort(counts, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    at = np.argsort(rank[place], kind="stable")
    small = others.astype(np.min_scalar_type(int(others.max(initial=0))))
    return Entries(found[order], *np.unique(counts, return_counts=True), small[at], values[at].astype(np.float32))


def block_of(labels: np.ndarray, rows: np.ndarray, inputs: np.ndarray, values: np.ndarray) -> Block:
    """The block whose row ``rows[i]`` has ``values[i]`` at input ``inputs[i]``."""
    return Block(labels, entries_of(rows, inputs, values), entries_of(inputs, rows, values))


def add_product(entries: Entries, matrix: np.ndarray, out: np.ndarray) -> None:
    """Add to each key's row of ``out`` the rows of ``matrix`` at its entries, times their values."""
    total = np.empty((len(entries.keys), 1, matrix.shape[1]), matrix.dtype)
    key = start = 0
    for size, number in zip(entries.sizes.tolist(), entries.numbers.tolist()):
        last = key + number
        while key < last:
            n = min(max(CALL_ENTRIES // size, 1), last - key)
            end = start + n * size
            part = matrix.take(entries.others[start:end], axis=0).reshape(n, size, -1)
            np.matmul(entries.values[start:end].reshape(n, 1, size), part, out=total[key : key + n])
            key, start = key + n, end
    out[entries.keys] += total[:, 0]
