"""Extract language signals from a raw web page's text, markup and URL."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
)

from dialtide.llm.corpus import ascii_lower

# Country-code TLDs with a single dominant language.
SUFFIXES_BY_LANGUAGE = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

# Second-level labels that form a public suffix with a country-code TLD, as in ``co.uk``.
_REGISTRY_LABELS = "ac|co|com|edu|gov|net|org"
# Elements that contain code or site-wide boilerplate.
_BOILERPLATE_TAGS = "script|style|nav|footer|aside"


def extract_visible_text(html: Column | str) -> Column:
    """Strip markup and boilerplate. An unclosed element or comment runs to the end of the page."""
    boilerplate = (
        rf"(?is)<(?:!--.*?(?:-->|\z)|({_BOILERPLATE_TAGS})(?=[\s>]).*?(?:</\1\s*>|\z))"
    )
    return regexp_replace(
        regexp_replace(html, boilerplate, " "), r"<[^<>]*+>|&#?\w++;", " "
    )


def extract_declared_language(html: Column | str) -> Column:
    """Return the root element's ``lang`` tag, falling back to the content-language ``meta`` tag."""
    value = r"""\s*=\s*["']?\s*([\w-]+)"""
    root = rf"(?i)<html\b[^<>]*?\s(?:xml:)?lang{value}"
    meta = rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{value}"
    return coalesce(
        *(nullif(regexp_extract(html, x, 1), lit("")) for x in (root, meta))
    )


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info, port or trailing dot; null if absent."""
    host = regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:\s]+)", 1)
    return nullif(rtrim(ascii_lower(host), lit(".")), lit(""))


def extract_registered_domain(host: Column | str) -> Column:
    """The registered name that a host belongs to, such as ``example.co.uk``."""
    domain = regexp_extract(
        host, rf"[^.]+\.(?:(?:{_REGISTRY_LABELS})\.[a-z]{{2}}|[^.]+)$", 0
    )
    return nullif(domain, lit(""))


def extract_tld(host: Column | str) -> Column:
    """Return a host's top-level domain; null for a single-label host or an IP address."""
    return nullif(regexp_extract(host, r"\.([a-z][^.]*)$", 1), lit(""))
