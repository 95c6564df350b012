"""Text expressions: the post cleaner, request validation and the log hash.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and need no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL as the cleaner sees it, anywhere in a word.  Whitespace here is space,
# tab, line feed, vertical tab, form feed and carriage return.
URL_PATTERN = r"http\S+"

# Everything the cleaner deletes: all but ASCII lower case, digits and whitespace.
SYMBOL_PATTERN = r"[^a-z0-9\s]"

# Whitespace for request validation, as code points: Python's ``str.isspace``
# set.  Tab, line feed, vertical tab, form feed, carriage return, the
# information separators U+001C to U+001F, space, U+0085, no-break space,
# U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
# The zero-width space U+200B is not whitespace.
WIDE_SPACE_CODEPOINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
BLANK_PATTERN = r"\A[" + "".join(f"\\x{{{cp:04X}}}" for cp in WIDE_SPACE_CODEPOINTS) + r"]*\z"


def lowercase(text: Column) -> Column:
    """Lower-cases text."""
    return F.lower(text)


def strip_urls(text: Column) -> Column:
    """Delete ``http`` and the non-space run after it (``xhttpy`` leaves ``x``)."""
    return F.regexp_replace(text, URL_PATTERN, "")


def strip_symbols(text: Column) -> Column:
    """Delete every character but a-z, 0-9 and ASCII whitespace (``don't`` -> ``dont``)."""
    return F.regexp_replace(text, SYMBOL_PATTERN, "")


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and newlines stay."""
    return F.trim(text)


def clean_text(text: Column) -> Column:
    """The post cleaner: lower-case, drop URLs, drop symbols, trim spaces, in that order.

    It is not idempotent (``h.ttpx`` becomes ``httpx``, which a second pass
    would delete), so it is applied exactly once.
    """
    return trim_spaces(strip_symbols(strip_urls(lowercase(text))))


def is_blank_request(text: Column) -> Column:
    """True for a missing text or one made only of (wide Unicode) whitespace."""
    return text.isNull() | text.rlike(BLANK_PATTERN)


def text_hash(text: Column) -> Column:
    """First 16 lower-case hex digits of SHA-256 over the UTF-8 bytes of the raw text."""
    return F.substring(F.sha2(text, 256), 1, 16)
