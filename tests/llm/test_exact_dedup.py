import random

import pytest

from emolens.llm import exact_dedup
from tests.conftest import assert_same_rows, duck


def test_marks_equal_the_sql(spark, sf_small):
    assert_same_rows(exact_dedup.exact_duplicates(spark, sf_small), duck(sf_small), exact_dedup.EXACT_DUPLICATES_SQL)


def test_odd_rows(documents):
    rows = exact_dedup.mark_duplicates(documents()).collect()
    found = {(row.doc_id, row.keep_id, row.group_size, row.kept) for row in rows}
    assert len(rows) == 12
    assert {(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True)} <= found
    assert {(7, 7, 2, True), (7, 7, 2, False), (7, 7, 1, True), (None, None, 1, True)} <= found


def test_one_row_of_each_text_stays(documents):
    kept = exact_dedup.drop_duplicates(documents())
    assert kept.columns == documents().columns
    texts = [row.text or "" for row in kept.collect()]
    assert sorted(texts) == sorted({row.text or "" for row in documents().collect()})
    assert documents([]).count() == exact_dedup.drop_duplicates(documents([])).count() == 0


@pytest.mark.parametrize("counters", [4, 1000])
def test_frequent_texts_give_the_same_marks(documents, counters):
    picks = random.Random(1)
    texts = [(number, picks.choice(["hot", "hot", "hot", "warm", f"cold {picks.randrange(60)}"])) for number in range(400)]
    last = {text: number for number, text in texts}
    rows = exact_dedup.mark_duplicates(documents(texts), counters=counters).collect()
    assert {(row.doc_id, row.keep_id, row.kept) for row in rows} == {(n, last[t], n == last[t]) for n, t in texts}


def test_summary_holds_every_frequent_digest_and_few_others(spark):
    rows = spark.createDataFrame([(bytes([i % 3 if i % 2 else i % 200 + 3]),) for i in range(1200)], "digest binary").repartition(7)
    found = {bytes(row.digest) for row in exact_dedup.frequent_digests(rows, counters=16).collect()}
    assert {b"\0", b"\1", b"\2"} <= found and len(found) < 16
