import pytest

from emolens.llm.words import separating, word_blocks


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_blocks_hold_every_run_of_words(size):
    text = b"A bb  CCC d e ff g hh i " * 5
    words = text.lower().split()
    blocks = list(word_blocks(text, separating(b""), 2, size))
    runs = {(first + i, *block[i : i + 3]) for first, block in blocks for i in range(len(block) - 2)}
    assert runs == {(i, *words[i : i + 3]) for i in range(len(words) - 2)}
    assert list(word_blocks(b"", separating(b""), 2)) == [(0, [])]
