"""Parse phone numbers, DTMF key presses, delimited lists and JSON from string columns."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    from_json,
    get_json_object,
    lit,
    lower,
    nullif,
    right,
    split,
    substring,
    when,
)

from dialtide.functions.numbers import as_column

PHONE_DIGITS = 10

# RFC 8259 grammar for a JSON object with no nesting. Possessive quantifiers prevent backtracking.
_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_MEMBER = rf"{_STRING}{_SPACE}:{_SPACE}(?:{_STRING}|null|true|false|{_NUMBER}){_SPACE}"
_FLAT_OBJECT = (
    rf"\A{_SPACE}\{{{_SPACE}(?:{_MEMBER}(?:,{_SPACE}{_MEMBER})*+)?+\}}{_SPACE}\z"
)


def contains_keyword(text: Column | str, keyword: str) -> Column:
    """Check whether ``text`` contains an ASCII ``keyword``, ignoring case.

    An underscore in ``keyword`` matches any character. ``ilike`` is avoided because its first use
    makes each JVM spend seconds building Unicode case tables.
    """
    return as_column(text).rlike("(?is)" + re.escape(keyword).replace("_", "."))


def blank_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def phone_suffix(phone: Column | str) -> Column:
    """Return the last ten characters of a phone number, dropping trunk and country prefixes."""
    return right(phone, lit(PHONE_DIGITS))


def valid_phone(phone: Column | str) -> Column:
    """Return the last ten characters of a phone number, or null unless they are ten digits."""
    suffix = phone_suffix(phone)
    return when(suffix.rlike(f"[0-9]{{{PHONE_DIGITS}}}"), suffix)


def fill_null_id(identifier: Column | str, prefix: str, num_digits: int) -> Column:
    """Replace a null ``identifier`` with ``prefix`` followed by ``num_digits`` zeros."""
    return coalesce(identifier, lit(prefix + "0" * num_digits))


def split_delimited(text: Column | str, separator: str) -> Column:
    """Split a delimited string without trimming entries; return null for null or empty input."""
    return split(blank_to_null(text), re.escape(separator))


def extract_words(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters."""
    return array_remove(split(lower(text), r"[^\p{L}\p{M}]+"), "")


def token_count(text: Column | str, separator: str) -> Column:
    """Count tokens as the number of separators plus one, so an empty string counts as 1."""
    return array_size(split(text, re.escape(separator)))


def dtmf_steps(keys: Column | str) -> dict[str, Column]:
    """Extract the first, second and last key and the key count from comma-separated DTMF input.

    Keys are read by character position; a position past the end yields an empty string.
    """
    return {
        "first_step": substring(keys, 1, 1),
        "second_step": substring(keys, 3, 1),
        "last_step": right(keys, lit(1)),
        "total_steps": token_count(keys, ","),
    }


def json_object(text: Column | str) -> Column:
    """Return ``text`` if the entire string is one valid, flat JSON object, otherwise null.

    Spark's JSON parsers tolerate single quotes and trailing content, but not consistently. All
    key-value parsing goes through this validation so that readers agree on the result.
    """
    return when(as_column(text).rlike(_FLAT_OBJECT), as_column(text))


def json_entries(text: Column | str) -> Column:
    """Parse a :func:`json_object` into a map; other input, such as truncated JSON, yields null."""
    return from_json(json_object(text), "map<string,string>")


def json_text(text: Column | str, key: str) -> Column:
    """Return the decoded value of ``key``; null if absent or ``text`` fails :func:`json_object`."""
    return get_json_object(json_object(text), f"$['{key}']")
