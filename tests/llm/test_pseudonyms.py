import re

import pytest
from pyspark.sql import functions as F

from emolens.llm import pseudonyms

# Personal data made up for the tests.
FOUND = [
    "+1 (988) 555-2485",
    "4041894974608795",
    "4041-8949-7460-8795",
    "bosbt.42@mail8.example.com",
    "70.123.182.155",
    "1984-02-29",
    "29.02.1984",
    "02/28/1984",
    "123-45-6789",
    "(499) 555-6503",
    "+12025550123",
]
NOT_VALID = ["4041894974608794", "1984-02-30", "300.1.1.1", "3.4.0", "1799-01-01", "a@b", "12345"]


@pytest.fixture
def replaced(spark):
    def run(texts, key="secret"):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("found", F.lit(1))
        return [(row.text, row.n_replaced) for row in pseudonyms.replace_personal(docs, key).orderBy("doc_id").collect()]

    return run


def form(text):
    return re.sub("[a-z]", "a", re.sub("[0-9]", "0", text.split("@")[0])) + text.partition("@")[2]


def luhn(number):
    digits = [int(digit) for digit in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_formats_stay_and_values_go(replaced):
    found = [text for text, _ in replaced(FOUND)]
    for old, new in zip(FOUND, found):
        assert old != new
        assert form(old) == form(new) or old == FOUND[4]
    assert luhn(found[1]) and re.sub("-", "", found[2]) == found[1]
    assert all(int(part) < 256 for part in found[4].split("."))
    year, month, day = found[5].split("-")
    assert found[6] == f"{day}.{month}.{year}"
    assert found != [text for text, _ in replaced(FOUND, "another key")]


def test_values_in_texts(replaced):
    alone = dict(zip(FOUND, (text for text, _ in replaced(FOUND))))
    parts = [", see ", "|", " and\n"]
    texts = [f"é {a}{gap}{b}. 5 x" for a, b, gap in zip(FOUND, FOUND[3:] + FOUND[:3], parts * 4)]
    expected = [(f"é {alone[a]}{gap}{alone[b]}. 5 x", 2) for a, b, gap in zip(FOUND, FOUND[3:] + FOUND[:3], parts * 4)]
    assert replaced(texts) == expected


def test_card_numbers_beside_other_numbers(replaced):
    """The card numbers are made up for the test."""
    cards = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "3782 822463 10005", "41 11 11 11 11 11 11 11"]
    alone = dict(zip(cards, (text for text, _ in replaced(cards))))
    assert all(old != new for old, new in alone.items())
    around = ["card {} 12/27", "5 {}", "{} 2027-13-01", "7 {} 8"]
    pairs = [(form, card) for form in around for card in cards[:4]]
    pairs += [(form, cards[1]) for form in ("{} 123", "2027 {}", "{} 2027")]
    assert replaced([form.format(card) for form, card in pairs]) == [(form.format(alone[card]), 1) for form, card in pairs]
    assert replaced([" ".join(cards[:2] * 2)]) == [(" ".join([alone[card] for card in cards[:2]] * 2), 4)]


def test_one_pseudonym_for_a_phone_number_in_every_notation(replaced):
    """The numbers are made up for the test."""
    same = [
        ["+49 170 1234567", "+491701234567", "+49 (0)170 1234567", "0170 1234567", "0170/1234567"],
        ["+1 202 555 0123", "+12025550123", "(202) 555-0123", "202-555-0123", "202.555.0123"],
        ["+33 1 23 45 67 89", "01 23 45 67 89"],
        ["+44 20 7946 0958", "020 7946 0958"],
    ]
    for notations in same:
        found = replaced(notations)
        assert [n for _, n in found] == [1] * len(notations), found
        assert [form(text) for text, _ in found] == [form(text) for text in notations]
        assert len({re.sub(r"\D", "", text)[-9:] for text, _ in found}) == 1
        assert all(old != new for old, (new, _) in zip(notations, found))
    assert [text[:3] for text, _ in replaced(same[0][:3])] == ["+49"] * 3


def test_bank_accounts(replaced):
    """The accounts are the usual made-up examples."""
    accounts = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "ES91 2100 0418 4502 0005 1332"]
    alone = [text for text, _ in replaced(accounts)]
    for old, new in zip(accounts, alone):
        signs = new.replace(" ", "")
        assert old != new and old[:2] == new[:2] and re.sub("[A-Z]", "A", form(old)) == re.sub("[A-Z]", "A", form(new))
        assert int("".join(str(int(sign, 36)) for sign in signs[4:] + signs[:4])) % 97 == 1
    assert alone[0] == alone[1].replace(" ", "")
    assert replaced([f"{accounts[3]} DUE 2026", f"to {accounts[3]} PAID NOW"]) == [(f"{alone[3]} DUE 2026", 1), (f"to {alone[3]} PAID NOW", 1)]
    wrong = ["DE88370400440532013000", "ISBN 1234", "AB12 CDEF GHIJ"]
    assert replaced(wrong) == [(text, 0) for text in wrong]


def test_what_is_not_valid_stays(replaced):
    texts = [*NOT_VALID, None, "", "no numbers", "@ 7 " * 30_000, "a" * 200_000 + "@"]
    assert replaced(texts) == [(text, 0) for text in texts]
    assert replaced([]) == []


def test_every_value_has_its_own_pseudonym(spark):
    sizes = F.array(F.lit(17), F.lit(10), F.lit(3))
    fields = spark.range(510).select(F.expr("array(int(id % 17), int(id div 17 % 10), int(id div 170))").alias("fields"))
    moved = fields.select(pseudonyms.feistel(F.col("fields"), sizes, "key", "kind").alias("moved"))
    found = {tuple(row.moved) for row in moved.collect()}
    assert found == {tuple(row.fields) for row in fields.collect()}
