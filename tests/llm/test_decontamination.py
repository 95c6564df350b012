import re

import pytest

from emolens.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_passages(text, items, size=10):
    own, hit, found = words(text), set(), set()
    for item, content in items:
        listed = words(content)
        for start in range(max(1, len(listed) - size + 1)) if listed else ():
            window = listed[start : start + size]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item or ""))
    return len(own), sorted(hit), sorted(found)


ITEMS = [
    (1, "Eins, zwei, drei, vier, FÜNF fünf sechs sieben acht neun zehn"),
    (2, "four five-six"),
    (3, "word"),
    (None, "text without an"),
    (10, "a b c d e f g h i j k l m n o p"),
    (11, None),
    (12, "!?"),
]
TEXTS = [
    (1, "One two three four five; SIX seven"),
    (2, "x a b c d e f g h i j k y b c d e f g h i j k l z"),
    (2, "x a b c d e f g h i j k y b c d e f g h i j k l z"),
    (3, None),
    (4, ""),
    (None, "a text, without an id"),
    (5, "words only"),
    (6, "long " * 9000 + "four five six"),
]


@pytest.fixture
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize("broadcast_windows", [3, 1000])
def test_passages_equal_a_plain_search(documents, items, broadcast_windows):
    found = decontamination.find_passages(documents(TEXTS), items, broadcast_windows=broadcast_windows).collect()
    expected = [(number, *slow_passages(text, ITEMS)) for number, text in TEXTS]
    assert sorted(((r.doc_id, r.n_words, r.hit, r["items"]) for r in found), key=repr) == sorted(expected, key=repr)


def test_removal(documents, items):
    docs = documents(TEXTS)
    kept = decontamination.remove_documents(docs, items)
    assert kept.columns == docs.columns
    left = [(3, None), (4, ""), (5, "words only")]
    assert sorted((row.doc_id, row.text) for row in kept.collect()) == left
    in_sets = decontamination.remove_documents(docs, items, broadcast_windows=3)
    assert sorted((row.doc_id, row.text) for row in in_sets.collect()) == left
    cut = decontamination.remove_passages(docs, items)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    texts = {(row.doc_id, row.text) for row in cut.collect()}
    assert {(1, "One two three  seven"), (2, "x  y  z"), (3, None), (4, ""), (5, "words only"), (None, "a  id")} <= texts
    assert decontamination.remove_documents(docs, items.limit(0)).count() == len(TEXTS)
    assert decontamination.find_passages(documents([]), items).count() == 0


def test_sample_tables(spark, sf_small):
    docs, items = (spark.read.parquet(f"{sf_small}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    items = [(row.item_id, row.text) for row in items]
    found = {row.doc_id: row for row in decontamination.benchmark_passages(spark, sf_small).collect()}
    for row in docs:
        n_words, hit, owners = slow_passages(row.text, items)
        own = found[row.doc_id]
        assert (own.n_words, own.n_hit, own.n_items, own.contaminated) == (n_words, len(hit), len(owners), bool(hit))


def test_long_items_have_only_full_windows(spark):
    item = "a b c d e f g h i j" + " " * 5_000_000 + "."
    docs = spark.createDataFrame([(1, "b c d e f g h i j"), (2, "a b c d e f g h i j")], "doc_id long, text string")
    assert decontamination.item_windows(spark.createDataFrame([("x", item)], "item_id string, text string"), "text", "item_id", 10).count() == 1
    found = decontamination.find_passages(docs, spark.createDataFrame([("x", item)], "item_id string, text string"))
    assert {row.doc_id: len(row.hit) for row in found.collect()} == {1: 0, 2: 10}
