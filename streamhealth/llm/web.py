"""URL parsing and HTML text extraction using built-in column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamhealth.llm.columns import bind_once

# Captures scheme, host, port, path and query. User info and fragments are not captured.
_URL_PATTERN = (
    r"^\s*<?([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s>]*)(?::([0-9]*))?"
    r"([^?#>]*)(?:\?([^#>]*))?"
)
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"

_INVISIBLE_HTML_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|title)\b.*?(?:</\1\s*>|\z))"
)
_BLOCK_TAG_PATTERN = (
    r"(?i)</?(?:p|br|div|li|ul|ol|dl|dt|dd|h[1-6]|hr|tr|td|th|table|nav|header|footer|article"
    r"|section|aside|main|form|blockquote|pre)\b[^<>]*>"
)
_OTHER_TAG_PATTERN = r"<[/!?A-Za-z][^<>]*>"
# The most common HTML entities. The ampersand must come last to avoid double decoding.
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def url_host(url: Column) -> Column:
    """Return the lowercase host without its port or trailing dot, or null if there is no host."""
    return F.nullif(
        F.rtrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 2)), F.lit(".")), F.lit("")
    )


def url_section(url: Column) -> Column:
    """Return the first directory of the URL path, or an empty string for a top-level page."""
    return F.regexp_extract(F.regexp_extract(url, _URL_PATTERN, 4), "^/([^/]*)/", 1)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Lowercases the scheme and host, removes default ports, fragments and tracking parameters, sorts
    the remaining query parameters, and replaces an empty path with ``/``.
    """

    def normalize(raw_url: Column) -> Column:
        scheme, port, path, query = (
            F.regexp_extract(raw_url, _URL_PATTERN, group) for group in (1, 3, 4, 5)
        )
        scheme = F.lower(scheme)
        is_default_port = (port == "") | F.concat(scheme, port).isin(
            "http80", "https443"
        )
        parameters = F.filter(
            F.split(query, "&"),
            lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER_PATTERN),
        )
        query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
        return F.concat(
            scheme,
            F.lit("://"),
            url_host(raw_url),
            F.when(is_default_port, "").otherwise(F.concat(F.lit(":"), port)),
            F.concat_ws(
                "?", F.coalesce(F.nullif(F.rtrim(path), F.lit("")), F.lit("/")), query
            ),
        )

    return bind_once(url, normalize)


def visible_text(html: Column) -> Column:
    """Extract a page's visible text, with one line per block element and no blank lines.

    An unclosed comment or script hides the rest of the page, as it does in a browser.
    """
    text = F.regexp_replace(html, _INVISIBLE_HTML_PATTERN, "")
    text = F.regexp_replace(
        F.regexp_replace(text, _BLOCK_TAG_PATTERN, "\n"), _OTHER_TAG_PATTERN, ""
    )
    lines = F.transform(
        F.split(text, "\n"),
        lambda line: _decode_html_entities(F.btrim(line, F.lit(" \t\r"))),
    )
    return F.array_join(F.array_remove(lines, ""), "\n")


def _decode_html_entities(line: Column) -> Column:
    decoded = line
    for entity, character in _HTML_ENTITIES.items():
        decoded = F.replace(decoded, F.lit(entity), F.lit(character))
    return F.when(line.contains("&"), decoded).otherwise(line)
