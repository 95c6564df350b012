import hashlib
import zlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from emolens.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def slow_tree(leaves):
    """The root over (key, digest) leaves and each key's siblings by level, as (left, right)."""
    nodes, proofs = [([key], value) for key, value in leaves], {key: [] for key, _ in leaves}
    while len(nodes) > 1:
        upper = []
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            for place, (keys, _) in enumerate(run):
                beside = "".join(v for _, v in run[:place]), "".join(v for _, v in run[place + 1 :])
                for key in keys:
                    proofs[key].append(beside)
            upper.append((sum((keys for keys, _ in run), []), digest("".join(v for _, v in run))))
        nodes = upper
    return nodes[0][1], proofs


def slow_manifest(rows, tampered):
    """{number of the row: (leaf, subroot, root, proof, version root)}"""
    first = lambda value: (value is not None, value or 0)
    source = lambda i: (rows[i]["source"] is not None, (rows[i]["source"] or "").encode())
    leaves = [leaf(row.values()) for row in rows]
    order = sorted(range(len(rows)), key=lambda i: (source(i), first(rows[i]["doc_id"]), leaves[i]))
    trees = {key: slow_tree([(i, leaves[i]) for i in members]) for key, members in groupby(order, source)}
    root, upper = slow_tree([(key, subroot) for key, (subroot, _) in trees.items()])
    found = {}
    for i in order:
        subroot, proofs = trees[source(i)]
        proof = proofs[i] + upper[source(i)]
        version = leaf((rows[i] | {"text": tampered(rows[i])}).values())
        for left, right in proof:
            version = digest(left + version + right)
        found[i] = leaves[i], subroot, root, proof, version
    return found


def as_tuples(found):
    return sorted((r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.proof), r.version_root) for r in found)


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_blocks_of_any_height_give_the_same_tree(spark, block_levels):
    # Made up for the test: one large source, tiny ones, missing values and an id that repeats.
    rows = [{"doc_id": i, "source": "big", "text": f"line {i}\nnext"} for i in range(50)]
    rows += [{"doc_id": i, "source": f"s{i % 13}", "text": None if i % 5 == 0 else f"é {i}"} for i in range(50, 80)]
    rows += [{"doc_id": None, "source": None, "text": "\n"}, {"doc_id": 3, "source": "", "text": ""}, {"doc_id": 3, "source": "big", "text": "twin"}]
    docs = spark.createDataFrame([tuple(row.values()) for row in rows], "doc_id long, source string, text string").repartition(5)
    even = {"text": F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))}
    found = merkle.manifest(docs, even, ("doc_id", "source", "text"), block_levels=block_levels).collect()

    def tampered(row):
        return row["text"].replace("\n", "") if row["text"] and row["doc_id"] is not None and row["doc_id"] % 2 == 0 else row["text"]

    expected = slow_manifest(rows, tampered)
    assert as_tuples(found) == sorted((*e[:3], tuple(e[3]), e[4]) for e in expected.values())


def test_odd_rows(documents):
    docs = documents()
    options = {"fields": ("doc_id", "text", "hit"), "source": "score"}
    found = merkle.manifest(docs, **options).collect()
    assert len(found) == docs.count() and len({row.root for row in found}) == 1
    assert all(row.version_root == row.root for row in found)
    assert merkle.manifest(documents([]), **options).count() == 0
    single = merkle.manifest(documents([(1, None)]), **options).first()
    assert single.leaf == single.subroot == single.root and single.proof == []


def test_manifest_of_the_sample_documents(spark, sf_small):
    docs = [row.asDict() for row in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    rows = [{name: doc[name] for name in merkle.FIELDS} for doc in docs]

    def tampered(row):
        even = zlib.crc32(str(row["doc_id"]).encode()) % 2 == 0
        return row["text"].replace("\n", "") if even and row["text"] else row["text"]

    expected = {
        rows[i]["doc_id"]: (*found[:3], digest("".join(left + right for left, right in found[3])), found[4], found[4] == found[2])
        for i, found in slow_manifest(rows, tampered).items()
    }
    assert {row.doc_id: tuple(row)[1:] for row in merkle.document_manifest(spark, sf_small).collect()} == expected
