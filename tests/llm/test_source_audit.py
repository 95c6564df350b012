import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emolens.llm import source_audit
from tests.conftest import assert_same_rows, duck

SCHEMA = "doc_id long, text string, lang string, source string, term string, n string"


def slow_audit(rows, min_docs, top):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for text, lang, source in rows]
    found = set()
    for lang in {lang for lang, _, _ in docs}:
        own = [(source, terms) for name, source, terms in docs if name == lang]
        seen = Counter(term for _, terms in own for term in set(terms))
        kept = [term for term, n in seen.items() if n >= min_docs]

        def shares(members):
            counts = Counter(term for terms in members for term in terms if term in kept)
            return counts, {term: 1 + 10**9 * (counts[term] + 2) // (counts.total() + 2 * len(kept)) for term in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        _, usual = shares([terms for _, terms in own])
        by_source = {source: shares([terms for name, terms in own if name == source]) for source in {source for source, _ in own}}
        for source, (counts, p) in by_source.items():
            pairs = [(other, sum(gap(p[t], q[t]) for t in kept)) for other, (_, q) in by_source.items() if other != source]
            terms = [(t, gap(p[t], usual[t])) for t in kept if counts[t] and p[t] > usual[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items = sorted(items, key=lambda item: (-item[1], item[0].encode()))
                items = items if part == "pair" else items[:top]
                found |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(items, 1)}
    return found


# Made up for the test: missing values, empty texts, repeated rows, ties, and a language without frequent terms.
ROWS = [("The cat, the DOG and the Öl-cat 42", "en", "web")] * 3 + [
    ("a cat a dog a bird", "en", "books"), ("bird bird dog Ünder ÜNDER", "en", "books"), ("", "en", "empty"), (None, "en", None),
    ("allein", "de", "web"), ("nur hier", "de", "books"), (None, None, None), ("x y", None, "web"), ("y x", None, "books"),
    ("dog cat bird the " * 5000, "en", "long"), ("owl", "en", "web"), ("owl", "en", "web"),
]


@pytest.mark.parametrize("digest", [F.xxhash64, lambda term: F.pmod(F.xxhash64(term), F.lit(3)).cast("long")])
def test_digests_shared_by_terms_change_nothing(spark, monkeypatch, digest):
    monkeypatch.setattr(source_audit, "CELLS", 8)
    monkeypatch.setattr(source_audit, "COUNTED_TERMS", 4)
    docs = spark.createDataFrame([(1, text, lang, source, "x", "y") for text, lang, source in ROWS], SCHEMA).repartition(3)
    found = source_audit.audit_sources(docs, min_docs=2, top=2, digest=digest).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == slow_audit(ROWS, 2, 2)


def test_empty_table(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_audit_of_the_sample_documents(spark, sf_small):
    assert_same_rows(source_audit.source_divergence(spark, sf_small), duck(sf_small), source_audit.SOURCE_DIVERGENCE_SQL)
