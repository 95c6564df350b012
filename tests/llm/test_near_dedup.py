import re

import numpy as np
import pytest
import xxhash

from emolens.llm import near_dedup, trie
from emolens.llm.components import connected_components


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def slow_components(values, linked):
    """The smallest value reachable from each value."""
    found = {value: value for value in values}
    changed = True
    while changed:
        changed = False
        for a in found:
            for b in found:
                if linked(a, b) and found[a] != found[b]:
                    found[a] = found[b] = min(found[a], found[b])
                    changed = True
    return found


def clustered(random, count, bits=3):
    values = random.choice(random.integers(0, 2**64, 12, dtype=np.uint64), count)
    for _ in range(bits):
        values = values ^ (np.uint64(1) << random.integers(0, 64, count, dtype=np.uint64))
    return np.unique(values)


def test_joint_walk_finds_every_near_pair(monkeypatch):
    monkeypatch.setattr(trie, "FRONTIER", 50)
    random = np.random.default_rng(1)
    for budget in (0, 2, 5):
        a, b = clustered(random, 150), clustered(random, 90)
        found = sorted((int(i), int(j)) for pairs in trie.near_pairs(a, b, budget) for i, j in zip(*pairs))
        assert found == [(i, j) for i in range(len(a)) for j in range(len(b)) if int(a[i] ^ b[j]).bit_count() <= budget]
    assert not list(trie.near_pairs(a, b[:0], 2))


@pytest.mark.parametrize("subtree", [3, 4096])
def test_links_connect_the_same_fingerprints_however_the_trie_is_cut(spark, subtree):
    values = [int(value) for value in clustered(np.random.default_rng(2), 120)]
    signed = spark.createDataFrame([(value - 2**64 if value >= 2**63 else value,) for value in values], "print long")
    links = near_dedup.near_links(signed, 2, subtree)
    found = {row.node % 2**64: row.component for row in connected_components(links).collect()}
    expected = slow_components(values, lambda a, b: (a ^ b).bit_count() <= 2)
    groups = [{frozenset(v for v in values if labels.get(v, v) == labels.get(w, w)) for w in values} for labels in (found, expected)]
    assert groups[0] == groups[1]


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).selectExpr("xxhash64(id) AS a", "xxhash64(id + 1) AS b")
    found = connected_components(edges.union(edges.limit(1).selectExpr("a", "a AS b"))).collect()
    assert len(found) == 301 and len({row.component for row in found}) == 1
    assert connected_components(edges.limit(0)).count() == 0


def test_odd_rows(documents):
    found = near_dedup.near_duplicates(documents()).collect()
    by_text = {row.text: slow_fingerprint(row.text) for row in documents().collect()}
    assert sorted(row.fingerprint for row in found) == sorted(f"{by_text[row.text]:016x}" for row in documents().collect())
    groups = {(row.doc_id, row.component_id) for row in found}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4), (8, 8), (None, None)} <= groups
    kept = near_dedup.keep_one_of_each(documents())
    assert kept.columns == documents().columns
    assert {row.doc_id for row in kept.collect()} == {1, 4, 7, 8, 9, None}
    assert near_dedup.near_duplicates(documents([])).count() == 0


def test_groups_of_the_sample_tables(spark, sf_small):
    texts = {row.doc_id: slow_fingerprint(row.text) for row in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    expected = slow_components(texts, lambda a, b: (texts[a] ^ texts[b]).bit_count() <= 2)
    found = near_dedup.simhash_groups(spark, sf_small).collect()
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in found} == {n: (f"{texts[n]:016x}", expected[n]) for n in texts}


@pytest.mark.parametrize("budget", [0, 4])
def test_any_number_of_bits(spark, budget):
    texts = [(n, " ".join(f"w{i if i % 37 or i > n * 37 else n}" for i in range(1, 400))) for n in range(12)]
    prints = {n: slow_fingerprint(text) for n, text in texts}
    expected = slow_components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= budget)
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), budget=budget)
    assert {row.doc_id: row.component_id for row in found.collect()} == expected
