"""Pseudonyms for personal numbers, dates and addresses that keep their format.

Each value found is permuted within the values of its own format by a keyed
Feistel network: the fields at even places shift those at odd places by a keyed
hash, and the other way round, for several rounds.  Equal values get equal
pseudonyms in all documents, and different values different ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.session import table_path

KEY_CONF = "emolens.pseudonym.key"
ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)"
DATE = r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\d/-]|\.\d)"
# Card numbers in their usual groups, so that numbers beside them stay outside.  Four groups of
# four may have a fifth one before or after them, which ``card_pseudonym`` tells from the card.
CARD_GROUPS = (
    r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){4}(?![ -]?\d)|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3})?"
    r"|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]\d{3}){3})(?![\d-])"
)
# Other groups count as a card only if no usual ones follow among them.
CARD = rf"(?<![\d-])(?:{CARD_GROUPS}|(?!(?:\d{{1,18}}[ -]){{1,18}}{CARD_GROUPS})\d(?:[ -]?\d){{12,18}}(?![\d-]))"
# Numbers with a country code, and national ones: (202) 555-0123, 202-555-0123, or a 0 and its area code first.
PHONE = (
    r"(?:\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?(?:\d{2,4}|\d(?=(?:[ -]\d\d){4}))(?:[ -]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}"
    r"|(?<![\d.+-])\d{3}(?:-\d{3}-|\.\d{3}\.)\d{4}(?![.-]\d)"
    r"|(?<![\d.,/+-])(?<!\d )0[1-9](?:\d{1,3}(?:[ /-]\d{5,8}|[ -]\d{3,4}[ -]\d{3,4})|(?:[ .]\d\d){4})(?![ .-]?\d))(?!\d)"
)
# What stands before a number's area code: a country code of one, two or three digits, or the 0 of national notation.
PHONE_PREFIX = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:[ -]?\(0\))?|0)"
# Bank accounts (IBAN), unbroken or in groups of four.
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
PERSONAL = "|".join([EMAIL, ACCOUNT, PHONE, DATE, SOCIAL, ADDRESS, CARD])

# Dates from 1900 to 2099: 73,049 days, as two fields of 17 and 4,297 values.
FIRST_DAY, DAY_FIELDS = "1900-01-01", (17, 4297)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def feistel(values: Column, sizes: Column, key: str, kind: str) -> Column:
    """Permute arrays of integers, the i-th from 0 to ``sizes[i] - 1``."""

    def one_round(fields: Column, number: Column) -> Column:
        def shifted(steady: Column) -> Column:
            def shift(value: Column, i: Column) -> Column:
                digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number, i, steady), 256)
                amount = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
                return F.when(i % 2 == number % 2, value).otherwise(((value + amount) % F.get(sizes, i)).cast("int"))

            return F.transform(fields, shift)

        return let(F.array_join(F.filter(fields, lambda _, i: i % 2 == number % 2).cast("array<string>"), ","), shifted)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), values, one_round)


def filled(gaps: Column, fills: Column) -> Column:
    """The strings of ``gaps`` with those of ``fills``, one fewer, between them."""
    return F.array_join(F.zip_with(gaps, fills, lambda gap, fill: F.concat(gap, F.coalesce(fill, F.lit("")))), "")


def with_signs(found: Column, signs: Column) -> Column:
    """``found`` with its letters and digits replaced by ``signs``, in order."""
    return filled(F.split(found, "[A-Za-z0-9]", -1), F.split(signs, ""))


def signs_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^A-Za-z0-9]", "")


def lowest(code: Column) -> Column:
    """The code of ``0``, ``A`` or ``a``, whichever begins the range of this one."""
    return F.when(code < 58, 48).when(code < 91, 65).otherwise(97)


def permuted(signs: Column, key: str, kind: str) -> Column:
    """Permute a string of letters and digits: digits stay digits, and letters keep their case."""

    def permute(codes: Column) -> Column:
        values = F.transform(codes, lambda code: code - lowest(code))
        sizes = F.transform(codes, lambda code: F.when(code < 58, 10).otherwise(26))
        return F.zip_with(codes, feistel(values, sizes, key, kind), lambda code, value: F.char(lowest(code) + value))

    return F.array_join(let(F.transform(F.split(signs, ""), F.ascii), permute), "")


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a number's digits; a valid number's is a multiple of 10."""
    doubled = F.transform(
        F.reverse(F.split(digits, "").cast("array<int>")),
        lambda digit, i: F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, digit: total + digit)


def email_pseudonym(found: Column, key: str) -> Column:
    """The name before the ``@`` changes, the domain stays."""
    name = F.substring_index(found, "@", 1)
    changed = F.when(signs_of(name) == "", name).otherwise(with_signs(name, permuted(signs_of(name), key, "email")))
    return F.concat(changed, F.lit("@"), F.substring_index(found, "@", -1))


def card_pseudonym(found: Column, key: str) -> Column:
    """All digits but the last change, and the last makes the number valid again.

    If the whole is not valid, the first or last four groups of four may be.
    """

    def valid(number: Column) -> Column:
        return F.length(signs_of(number)).between(13, 19) & (luhn_sum(signs_of(number)) % 10 == 0)

    def change(number: Column) -> Column:
        digits = signs_of(number)
        body = permuted(F.left(digits, F.length(digits) - 1), key, "card")
        whole = let(body, lambda body: F.concat(body, ((10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string")))
        return F.coalesce(F.replace(found, number, with_signs(number, whole)), found)

    grouped = found.rlike(r"^\d{4}(?:[ -]\d{4}){3}[ -]\d{3,4}$")
    first, last = F.left(found, F.lit(19)), F.right(found, F.lit(19))
    card = F.when(valid(found), found).when(grouped & valid(first), first).when(grouped & (F.length(found) == 24) & valid(last), last)
    return let(card, change)


def address_pseudonym(found: Column, key: str) -> Column:
    """Each of an IPv4 address's four numbers stays below 256."""
    numbers = F.split(found, r"\.").cast("array<int>")
    changed = feistel(numbers, F.array_repeat(F.lit(256), 4), key, "address")
    return F.when(F.array_max(numbers) < 256, F.array_join(changed.cast("array<string>"), ".")).otherwise(found)


def date_pseudonym(found: Column, key: str) -> Column:
    """A date of the years 1900 to 2099 becomes another one, written alike: year first, or day first, or month first."""

    def change(order: str, date: Column) -> Column:
        day = F.date_diff(date, F.lit(FIRST_DAY).cast("date"))
        fields = F.array(F.floor(day / DAY_FIELDS[1]).cast("int"), day % DAY_FIELDS[1])
        moved = let(
            feistel(fields, F.array(*map(F.lit, DAY_FIELDS)), key, "date"),
            lambda moved: F.date_add(F.lit(FIRST_DAY).cast("date"), moved[0] * DAY_FIELDS[1] + moved[1]),
        )
        return with_signs(found, F.date_format(moved, order))

    changed = []
    for order, pattern, iso in (
        ("yyyyMMdd", r"^(\d{4})-(\d\d)-(\d\d)$", "$1-$2-$3"),
        ("ddMMyyyy", r"^(\d\d)[./](\d\d)[./](\d{4})$", "$3-$2-$1"),
        ("MMddyyyy", r"^(\d\d)[./](\d\d)[./](\d{4})$", "$3-$1-$2"),
    ):
        date = F.when(found.rlike(pattern), F.regexp_replace(found, pattern, iso)).try_cast("date")
        changed.append(F.when(F.year(date).between(1900, 2099), change(order, date)))
    return F.coalesce(*changed, found)


def number_pseudonym(found: Column, key: str, kind: str) -> Column:
    """All digits change."""
    return with_signs(found, permuted(signs_of(found), key, kind))


def phone_pseudonym(found: Column, key: str) -> Column:
    """All digits change but those before the area code, so a number has one pseudonym in every notation."""
    prefix = F.regexp_extract(found, PHONE_PREFIX, 0)
    return F.concat(prefix, number_pseudonym(F.substr(found, F.length(prefix) + 1), key, "phone"))


def account_remainder(signs: Column) -> Column:
    """The remainder by 97 of the number that an IBAN's signs stand for, A being 10 and Z 35."""
    codes = F.transform(F.split(signs, ""), F.ascii)
    return F.aggregate(
        codes, F.lit(0), lambda rest, code: F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97
    )


def account_pseudonym(found: Column, key: str) -> Column:
    """The country stays, the account changes, and the check digits make it valid again.

    Words in capitals may follow the last group; the longest valid run of groups is the account.
    """

    def valid(account: Column) -> Column:
        signs = signs_of(account)
        turned = F.concat(F.substr(signs, F.lit(5)), F.left(signs, F.lit(4)))
        return F.length(signs).between(15, 34) & (account_remainder(turned) == 1)

    def change(account: Column) -> Column:
        country = F.left(account, F.lit(2))
        body = permuted(F.substr(signs_of(account), F.lit(5)), key, "account")
        check = let(body, lambda body: F.concat(F.lpad((98 - account_remainder(F.concat(body, country, F.lit("00")))).cast("string"), 2, "0"), body))
        return F.concat(country, with_signs(F.substr(account, F.lit(3)), check), F.substr(found, F.length(account) + 1))

    groups = F.split(found, " ")
    runs = F.transform(F.sequence(F.size(groups), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(groups, 1, n), " "))
    return F.coalesce(F.get(F.transform(F.slice(F.filter(runs, valid), 1, 1), change), F.lit(0)), found)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``; what is not valid in its format stays."""

    def whole(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    return (
        F.when(found.contains("@"), email_pseudonym(found, key))
        .when(whole(ACCOUNT), account_pseudonym(found, key))
        .when(whole(PHONE), phone_pseudonym(found, key))
        .when(whole(DATE), date_pseudonym(found, key))
        .when(whole(SOCIAL), number_pseudonym(found, key, "social"))
        .when(whole(ADDRESS), address_pseudonym(found, key))
        .otherwise(card_pseudonym(found, key))
    )


def replace_personal(docs: DataFrame, key: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: its id, ``n_replaced`` and the ``text`` with pseudonyms.

    Card and account numbers must pass their check digits, dates exist and
    address parts be below 256; others stay.  A text without personal data stays as it is, null
    included.  Whoever has ``key`` can compute the pseudonyms of known values.
    """
    found = F.when(F.col(text).rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), found.alias("found"))
    rows = rows.withColumn("changed", F.when(F.size("found") > 0, F.transform("found", lambda value: pseudonym(value, key))))
    replaced = F.size(F.filter(F.zip_with("found", "changed", lambda old, new: old != new), lambda differs: differs))
    return rows.select(
        F.col("id").alias(doc_id),
        F.when(F.col("changed").isNull(), 0).otherwise(replaced).alias("n_replaced"),
        F.when(F.col("changed").isNull(), F.col("text")).otherwise(filled(F.split("text", PERSONAL, -1), F.col("changed"))).alias("text"),
    )


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal numbers, dates and addresses.

    The session setting ``emolens.pseudonym.key`` holds the secret key; the
    default key links equal values but keeps no secret.
    """
    return replace_personal(spark.read.parquet(table_path(tables_dir, "documents")), spark.conf.get(KEY_CONF, "emolens"))
