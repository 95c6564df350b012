"""Small document tables with the oddities that every operator must bear."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, id string, hit string, score string"

# Made up for the tests: repeated, empty, blank and missing texts, ties and repeated rows.
TEXTS = [
    (1, "One two three four five six seven"),
    (2, "One two three four five six seven"),
    (3, "one TWO three four five six seven"),
    (4, ""),
    (5, None),
    (6, " \t\n "),
    (7, "eins zwei drei vier fünf sechs sieben acht neun zehn elf"),
    (7, "eins zwei drei vier fünf sechs sieben acht neun zehn elf"),
    (7, "another text under the same id"),
    (None, "a text without an id"),
    (8, "word"),
    (9, "long " * 30_000),
]


@pytest.fixture
def documents(spark):
    """Odd rows, with columns whose names the operators use themselves."""

    def make(texts=TEXTS):
        return spark.createDataFrame([(number, text, "x", "y", "z") for number, text in texts], SCHEMA)

    return make
