"""Extract the host and visible text from raw web pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
)

_HOST = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_INVISIBLE = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|title)\b.*?(?:</\1\s*>|\z))"
_LINE_BREAKING_TAG = (
    r"(?i)</?(?:p|br|div|li|ul|ol|dl|dt|dd|h[1-6]|hr|tr|table|pre|blockquote|form"
    r"|nav|header|footer|main|section|article|aside|body)\b[^<>]*>"
)
_OTHER_TAG = r"<[A-Za-z/!?][^<>]*>"
# Common HTML entities. The ampersand must come last to avoid double decoding.
_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or a leading `www.`, or null if absent."""
    return nullif(regexp_extract(lower(url), _HOST, 1), lit(""))


def extract_visible_text(html: Column) -> Column:
    """Strip HTML markup, leaving one block per line and no blank lines. Nulls are preserved."""
    text = regexp_replace(html, _INVISIBLE, "")
    text = regexp_replace(text, _LINE_BREAKING_TAG, "\n")
    text = regexp_replace(text, _OTHER_TAG, "")
    for entity, character in _ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    lines = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))
    return array_join(array_remove(lines, ""), "\n")
