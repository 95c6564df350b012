"""Words of UTF-8 texts inside Python tasks, in blocks of bounded size."""

from __future__ import annotations

import string

import pyarrow as pa

BLOCK_BYTES = 1 << 22


def separating(separators: bytes) -> bytes:
    """A byte translation that lower-cases A-Z and turns every separator into a space."""
    upper, lower = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


def portions(batches, rows: int = 500):
    """The Arrow batches in smaller ones, for work whose Python objects take many times a text's size."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null becomes the empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def word_blocks(text: bytes, table: bytes, overlap: int, size: int = BLOCK_BYTES):
    """Yield (number of the first word, words) for each block of a text.

    Each block starts with the last ``overlap`` words of the one before, so every
    run of ``overlap + 1`` words lies within a block.  An empty text has one
    empty block.
    """
    text = text.translate(table)
    start, first, carried = 0, 0, []
    while True:
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        words = carried + text[start:end].split()
        yield first, words
        if end == len(text):
            return
        carried = words[-overlap:] if overlap else []
        first += len(words) - len(carried)
        start = end
