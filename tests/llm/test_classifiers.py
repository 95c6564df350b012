import random

import pytest
from pyspark.sql import functions as F

from emolens.llm import language_id, quality, toxicity

ODD = [(9001, None), (9002, ""), (9003, " \n "), (9004, "123 !?"), (9005, "zz " * 50_000), (9006, "x"), (9006, "x"), (None, "y")]


def sentences(syllables, count, seed, marked=()):
    """Made-up texts of random words, with some of the marked words."""
    picks = random.Random(seed)
    for _ in range(count):
        words = ["".join(picks.choices(syllables, k=picks.randrange(1, 4))) for _ in range(60)]
        words += [picks.choice(marked) for _ in range(15)] if marked else []
        picks.shuffle(words)
        yield " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    plain = ["ten", "or", "ing", "al", "be", "sa", "mi"]
    kinds = [sentences(plain, 150, 1), sentences(plain, 150, 2, ["blockhead", "nitwit", "dunce"])]
    rows = [(2 * i + kind, text, kind, "x") for kind, texts in enumerate(kinds) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int, score string")


def halves(labelled):
    """The labels of half the rows, to learn from, and the other rows."""
    half = F.col("doc_id") % 4 < 2
    return labelled.filter(half).select(F.col("doc_id").alias("id"), "label"), labelled.filter(~half)


@pytest.mark.parametrize(
    ("fit", "score"),
    [(toxicity.fit_toxicity, toxicity.score_toxicity), (quality.fit_quality, quality.score_quality)],
    ids=["toxicity", "quality"],
)
def test_marked_texts_are_told_apart(spark, documents, labelled, fit, score):
    known, rest = halves(labelled)
    model = fit(labelled, known)
    found = score(rest, model).join(rest.select("doc_id", "label"), "doc_id").collect()
    assert len(found) == 150
    assert sum((row.score >= 0.5) == bool(row.label) for row in found) >= 140
    odd = score(documents(ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= row.score <= 1 for row in odd)
    assert score(documents([]), model).count() == 0
    # Without rows of both labels nothing is learned.
    for few in (known.limit(0), known.filter("label = 1")):
        assert {row.score for row in score(documents(ODD), fit(labelled, few)).collect()} == {0.0}


def test_toxic_words_of_a_rare_language_are_found():
    """Made-up texts: a fifth are in a second language, whose toxic words differ from ordinary ones in their beginning only."""
    picks = random.Random(5)

    def text(second, toxic):
        syllables = ["ach", "lich", "keit", "ung", "ver", "ein"] if second else ["ten", "or", "ing", "al", "be", "sa"]
        words = ["".join(picks.choices(syllables, k=3)) for _ in range(60)]
        words = [word if not word.startswith("achlich") or picks.random() < 0.05 else "ein" + word for word in words]
        for at in picks.sample(range(60), 4 if toxic else 0):
            words[at] = "achlich" + picks.choice(syllables) if second else picks.choice(["blockhead", "nitwit", "dunce"])
        return " ".join(words).encode()

    ordinary, toxic = ([text(i % 10 < 2, kind) for i in range(400)] for kind in (False, True))
    model = toxicity.learn(ordinary, toxic, 0.1)
    total = model.scorer()
    for second in (False, True):
        for kind in (False, True):
            found = [model.probability(total(text(second, kind))) >= 0.5 for _ in range(50)]
            assert sum(answer == kind for answer in found) >= 45


def test_toxic_rows_are_dropped(labelled):
    model = toxicity.fit_toxicity(labelled, halves(labelled)[0])
    scores = {row.doc_id: row.score for row in toxicity.score_toxicity(labelled, model).collect()}
    kept = toxicity.drop_toxic(labelled, model)
    assert kept.schema == labelled.schema
    assert {row.doc_id for row in kept.collect()} == {number for number, score in scores.items() if score < 0.5}


def test_languages(spark, documents):
    own = {"aa": ["tion", "the", "ing"], "bb": ["ción", "que", "ll"], "cc": ["漢", "字", "か"]}
    texts = [(text, lang) for lang, syllables in own.items() for text in sentences(syllables, 40, 3)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, lang string")
    labels = docs.filter("doc_id % 2 = 0").select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    model = language_id.fit_languages(docs, labels)
    found = language_id.identify_languages(docs, model).join(docs, "doc_id").collect()
    assert len(found) == 120 and all(row.lang_pred == row.lang and row.score > 0.5 for row in found)
    odd = {row.doc_id: (row.lang_pred, row.score) for row in language_id.identify_languages(documents(ODD), model).collect()}
    assert odd[9001] == odd[9002] == odd[9003] == odd[9004] == ("und", 0.0)
    assert odd[9006][0] in own
    assert model.identify("½ ² ① Ⅷ 42 _") == ("und", 0.0) and model.identify("½ a")[0] in own
    nothing = language_id.fit_languages(docs, labels.limit(0))
    assert {row.lang_pred for row in language_id.identify_languages(docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize(
    ("query", "truth", "least"),
    [(toxicity.toxic_documents, "toxic", 0.85), (quality.document_quality, "quality", 0.95)],
    ids=["toxicity", "quality"],
)
def test_held_out_labels_of_the_sample_tables(spark, sf_medium, query, truth, least):
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet")
    rows = query(spark, sf_medium).filter("held_out").join(labels, "doc_id").collect()
    assert sum(row.predicted == row[truth] for row in rows) >= least * len(rows) > 0


def test_held_out_languages_of_the_sample_tables(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, sf_medium).filter("held_out").join(docs, "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows) > 0
