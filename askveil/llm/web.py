"""Column expressions that extract web page text and metadata. All patterns run in linear time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

# Second-level domains used under country-code TLDs, as in "co.uk".
_SECOND_LEVEL_DOMAINS = "ac|co|com|edu|gov|ne|net|or|org"

# Comments, scripts and styles. If unclosed, they extend to the end of the document.
_INVISIBLE_HTML_PATTERN = r"<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*+>|\z)"
# Navigation, footers and sidebars repeated across a site's pages, often in another language.
_BOILERPLATE_PATTERN = r"<(nav|footer|aside)\b(?:[^<]++|<(?!/?\2\b))*+</\2\s*+>"
_TAG_OR_ENTITY_PATTERN = r"<[a-z/!?][^<>]*+>|&#?\w{1,10};"

_LANGUAGE_VALUE_PATTERN = r"""\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])"""
_LANGUAGE_PATTERNS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_LANGUAGE_VALUE_PATTERN}",
    rf"(?i)<meta\b(?=[^<>]*?(?:content-language|og:locale))[^<>]*?\scontent{_LANGUAGE_VALUE_PATTERN}",
)


def _extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def extract_page_text(html: Column) -> Column:
    """Extract the full page text, stripping markup, scripts, styles and boilerplate."""
    return regexp_replace(
        html,
        f"(?is)(?=[<&])(?:{_INVISIBLE_HTML_PATTERN}|{_BOILERPLATE_PATTERN}|{_TAG_OR_ENTITY_PATTERN})",
        " ",
    )


def extract_declared_language(html: Column) -> Column:
    """Extract the declared language code, lowercased and without a region; null if absent."""
    return lower(
        coalesce(*(_extract_or_null(html, pattern) for pattern in _LANGUAGE_PATTERNS))
    )


def extract_host(url: Column) -> Column:
    """Extract the lowercased hostname, without user info or port; null if absent."""
    host_pattern = (
        r"^\s*+(?:[a-z][a-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:\s\[]*[^/?#:\s\[.])"
    )
    return _extract_or_null(lower(url), host_pattern)


def extract_tld(host: Column) -> Column:
    """Extract the top-level domain; null for an IP address or a single-label hostname."""
    return _extract_or_null(host, r"\.([^.0-9][^.]*+)\z")


def extract_registered_domain(host: Column) -> Column:
    """Extract the registered domain from a hostname, dropping any subdomains."""
    label_count = when(
        host.rlike(rf"\.(?:{_SECOND_LEVEL_DOMAINS})\.[a-z]{{2}}\z"), 3
    ).otherwise(2)
    registered_domain = call_function("substring_index", host, lit("."), -label_count)
    return when(isnull(extract_tld(host)), host).otherwise(registered_domain)
