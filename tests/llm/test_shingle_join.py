import re

import numpy as np
import pytest

from emolens.llm import shingle_join
from tests.llm.test_near_dedup import slow_components

WORDS = [f"w{i}" for i in range(2000)]


def slow_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def slow_groups(texts, percent=80):
    """(number of shingles, smallest id reachable) by id, for texts with distinct ids."""
    sets = {n: slow_set(text) for n, text in texts.items()}
    linked = lambda a, b: a == b or sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    found = slow_components(sets, linked)
    return {n: (len(sets[n]), found[n]) for n in sets}


def edited(random, words, edits):
    words = list(words)
    for at in random.integers(0, len(words), edits):
        words[at] = str(random.choice(WORDS))
    return words


def invented_texts():
    """Families of edited copies, texts that share long passages, and texts just above and below the limit."""
    random = np.random.default_rng(5)
    texts, passages = [], [random.choice(WORDS, 40).tolist() for _ in range(4)]
    for size in (6, 9, 30, 120, 400):
        original = random.choice(WORDS, size).tolist()
        texts += [edited(random, original, int(random.integers(0, 1 + size // 25))) for _ in range(14)]
        texts += [original[: size - size // 5], original[size // 9 :], original + original[:3]]
    for _ in range(40):
        first, second = random.choice(4, 2, replace=False)
        texts.append(passages[first] + passages[second] + random.choice(WORDS, int(random.integers(0, 12))).tolist())
    return {n: " ".join(map(str, words)) for n, words in enumerate(texts)}


@pytest.mark.parametrize("frequent, percent", [(2, 80), (6, 80), (1000, 80), (3, 50)])
def test_groups_equal_those_of_all_pairs(spark, frequent, percent):
    texts = invented_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = shingle_join.similar_documents(docs, percent=percent, frequent=frequent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == slow_groups(texts, percent)


def test_any_two_partners_share_an_entry():
    random = np.random.default_rng(6)
    for size in (5, 8, 15, 16, 31, 64, 200, 1000):
        every = np.unique(random.integers(0, 2**62, 2 * size))
        documents = random.choice([2, 50], len(every))
        order = np.lexsort((every, documents))
        for _ in range(30):
            base = random.permutation(len(every))[:size]
            spare = random.permutation(np.setdiff1d(np.arange(len(every)), base))
            lost = int(random.integers(0, 1 + size // 10))
            sets = [np.isin(order, base), np.isin(order, np.concatenate([base[lost:], spare[:lost]]))]
            if 100 * (sets[0] & sets[1]).sum() >= 80 * (sets[0] | sets[1]).sum():
                a, b = (shingle_join.index_entries(every[order][s], documents[order][s], int(s.sum()), 80, 32) for s in sets)
                total = int(sets[0].sum() + sets[1].sum())
                assert any(100 * min(a[e], b[e]) >= 80 * (total - min(a[e], b[e])) for e in a.keys() & b.keys())


def test_odd_rows(documents):
    found = {tuple(row) for row in shingle_join.similar_documents(documents()).collect()}
    assert found == {
        (1, 3, 1), (2, 3, 1), (3, 3, 1), (4, 0, 4), (5, 0, 5), (6, 0, 6), (7, 7, 7), (7, 2, 7), (None, 1, None), (8, 1, 8), (9, 1, 9)
    }
    assert shingle_join.similar_documents(documents()).count() == documents().count()
    assert shingle_join.similar_documents(documents([])).count() == 0


def test_groups_of_the_sample_documents(spark, sf_small):
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    found = shingle_join.document_groups(spark, sf_small).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == slow_groups(texts)
