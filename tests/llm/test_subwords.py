import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from emolens.llm import subwords


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL_FILE)


@pytest.mark.parametrize("chunk", [40, 1 << 16])
def test_pieces_equal_the_library_and_decode_to_the_text(documents, path, chunk):
    picks = random.Random(5)
    syllables = ["th", "e", "in", "ing", " ", " ", "er", "a", "aa", "é", "漢", "\n", "1", "22", "tion", "XY", "...", "😀"]
    texts = ["", " ", "  ", None, "a" * 90, " " * 150, "internationalization" * 12, "word " * 900, "same", "same"]
    texts += ["".join(picks.choices(syllables, k=picks.randrange(1, 120))) for _ in range(60)]
    docs = documents([*enumerate(texts), (None, "no id")])
    rows = subwords.decode_pieces(subwords.encode_texts(docs, path, chunk=chunk), path).collect()
    library = SentencePieceProcessor(model_file=path)
    expected = [(number, library.encode(text or ""), text or "") for number, text in [*enumerate(texts), (None, "no id")]]
    assert sorted((tuple(row) for row in rows), key=repr) == sorted(expected, key=repr)


def test_odd_rows(documents, path):
    # A block sign would be read as a space, so it is kept as bytes.
    docs = documents([(1, "a▁b"), (1, "a▁b"), (2, "a" * 100), (2, "a" * 100)])
    rows = subwords.decode_pieces(subwords.encode_texts(docs, path, chunk=40), path).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == sorted((row.doc_id, row.text) for row in docs.collect())
    assert subwords.encode_texts(documents([]), path).count() == 0
    pieces = docs.sparkSession.createDataFrame([(1, None), (2, []), (3, [264])], "doc_id int, pieces array<int>")
    assert {row.doc_id: row.text for row in subwords.decode_pieces(pieces, path).collect()} == {1: None, 2: "", 3: "a"}


def test_long_runs_without_spaces_are_not_remembered(path):
    pieces = subwords.Pieces(**subwords.load_pieces(path))
    runs = ["".join(random.Random(n).choices("漢字かな", k=200)) for n in range(300)]
    library = SentencePieceProcessor(model_file=path)
    assert all(pieces.encode(f" {run} word") == library.encode(f"{run} word") for run in runs)
    assert pieces.remembered.cache_info().currsize < 10
