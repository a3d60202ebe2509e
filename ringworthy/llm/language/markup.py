"""Column expressions for extracting language signals from a web page's markup and URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringworthy.functions.literals import map_lookup

# Country-code TLDs with one clearly dominant language.
_TLDS_BY_LANGUAGE = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
_MARKUP_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)|[a-z/!?][^<>]*+>?)|&#?\w{1,8};"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
)
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*[^/?#:\s.])"
)


def _extract_or_null(text: Column | str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def parse_language_code(tag: Column | str) -> Column:
    """Return the lowercase language code of a tag like ``pt-BR`` or ``EN_us``, or null if absent."""
    return _extract_or_null(F.lower(tag), r"^\s*([a-z]{2,3})(?![a-z])")


def extract_visible_text(html: Column | str) -> Column:
    """Strip tags, entities, comments, scripts and styles from HTML, including unclosed ones."""
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def declared_language(html: Column | str) -> Column:
    """Return the root element's language tag, falling back to a meta element, or null if absent."""
    return F.coalesce(
        *(_extract_or_null(html, pattern) for pattern in _LANGUAGE_DECLARATION_PATTERNS)
    )


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without user info, port or ``www.``, or null if absent."""
    return _extract_or_null(F.lower(url), _HOST_PATTERN)


def suffix_language(suffix: Column) -> Column:
    """Look up the dominant language of a top-level domain. Most TLDs map to null."""
    language_by_tld = {
        tld: code for code, tlds in _TLDS_BY_LANGUAGE.items() for tld in tlds.split()
    }
    return map_lookup(suffix, language_by_tld, "string")
