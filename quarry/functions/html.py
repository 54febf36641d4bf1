"""Cleaning of HTML text and rewriting of substrings, as column expressions.

``strip_html`` turns markup into plain text in this order, because the order
matters (scripts and styles may contain ``</p>``):

1. script and style elements are removed with their content;
2. comments and the doctype are removed;
3. inline tags (``b``, ``i``, ``em``, ``strong``, ``span``, ``a`` and the
   like) are removed, leaving nothing;
4. every other tag becomes a newline;
5. HTML entities are decoded (JVM ``StringEscapeUtils.unescapeHtml4``, which
   ships with Spark), so ``&amp;lt;`` becomes ``&lt;``.

``map_substrings`` rewrites by a dictionary in one left-to-right pass: at each
position the longest matching key wins, case-sensitive, with no word
boundaries. Chained replacements would be wrong (``VIV`` must become ``65``,
not ``54``), so the text is split on one alternation of all keys and the
pieces are zipped back with the looked-up values.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML elements rendered inline; their tags vanish instead of breaking lines.
INLINE_TAGS = (
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "dfn",
    "em", "font", "i", "kbd", "mark", "q", "s", "samp", "small", "span", "strike",
    "strong", "sub", "sup", "time", "tt", "u", "var",
)

# The inside of a tag: anything up to ">", skipping quoted attribute values,
# which may themselves hold ">". Only a quote after "=" opens such a value.
_ATTRS = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
# What may follow a tag's name, so that <a-card> is not read as <a>.
_NAME_END = r"(?=[\s/>])"
_SCRIPT_STYLE = r"(?is)<(script|style)" + _NAME_END + _ATTRS + r">.*?</\1\s*>"
_COMMENT = r"(?s)<!--.*?-->"
_DOCTYPE = r"(?i)<!doctype[^>]*>"
_INLINE = r"(?i)</?(?:" + "|".join(INLINE_TAGS) + ")" + _NAME_END + _ATTRS + ">"
_ANY_TAG = r"</?[A-Za-z]" + _ATTRS + ">"

# Roman numerals one to ten and their digits, the cleaner's default mapping.
ROMAN_NUMERALS = {
    "I": "1",
    "II": "2",
    "III": "3",
    "IV": "4",
    "V": "5",
    "VI": "6",
    "VII": "7",
    "VIII": "8",
    "IX": "9",
    "X": "10",
}


def strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, "^﻿", "")


def decode_entities(text: Column) -> Column:
    """Decode HTML entities; null stays null."""
    decoded = F.reflect(
        F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), F.replace(text, F.lit("&apos;"), F.lit("&#39;"))
    )
    return F.when(text.isNotNull(), decoded)


def strip_html(text: Column) -> Column:
    """Plain text of an HTML document (see the module docstring)."""
    t = strip_bom(text)
    t = F.regexp_replace(t, _SCRIPT_STYLE, "")
    t = F.regexp_replace(t, _COMMENT, "")
    t = F.regexp_replace(t, _DOCTYPE, "")
    t = F.regexp_replace(t, _INLINE, "")
    t = F.regexp_replace(t, _ANY_TAG, "\n")
    return decode_entities(t)


def map_substrings(text: Column, mapping: dict[str, str], *, whole_words: bool = False) -> Column:
    """Replace keys by values in one pass, longest key first at each position.

    With ``whole_words`` a key only matches as a whole word.
    """
    keys = sorted(mapping, key=lambda k: (-len(k), k))
    alternation = "|".join(re.escape(k) for k in keys)
    pattern = f"(?<!\\w)(?:{alternation})(?!\\w)" if whole_words else f"(?:{alternation})"
    lookup = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(mapping[k]))])
    pieces = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    joined = F.array_join(
        F.zip_with(pieces, found, lambda p, m: F.concat(p, F.coalesce(F.try_element_at(lookup, m), F.lit("")))),
        "",
    )
    return F.when(text.isNotNull(), joined)


def trim_space(text: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def clean_text(text: Column, mapping: dict[str, str] | None = None) -> Column:
    """HTML to plain text, then the substring mapping, then trimmed."""
    t = strip_html(text)
    t = map_substrings(t, ROMAN_NUMERALS if mapping is None else mapping)
    return trim_space(t)
