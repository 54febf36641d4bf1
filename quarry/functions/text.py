"""Text analysis as column expressions.

A "word" is the unit every text search and score works on. Words of a text are
its maximal runs of Unicode letters, marks, digits and ``_``; a run continues
through one apostrophe, right quote, dot or colon standing between two letters,
or one apostrophe, right quote, dot, comma or semicolon standing between two
digits. Words are lower-cased, with no stemming, stop words or accent folding,
so ``children's``, ``u.s.a`` and ``6.0a1`` stay whole while ``sci-fi`` gives
``sci`` and ``fi``.

All of it runs inside the JVM (``regexp_extract_all``, ``lower``) so it stays
in whole-stage code generation and never ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for one word; see the module docstring. Its groups are
# possessive, so a word of any length is matched without recursion.
WORD_PATTERN = (
    r"[\p{L}\p{M}\p{N}_]++"
    r"(?:(?:(?<=\p{L})['’.:](?=\p{L})|(?<=\p{N})['’.,;](?=\p{N}))[\p{L}\p{M}\p{N}_]++)*+"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Lower-cased words of ``text`` in text order, repeats kept.

    A null text gives an empty array, so sizes and membership tests never turn
    null.
    """
    t = _col(text)
    return F.coalesce(
        F.regexp_extract_all(F.lower(t), F.lit(WORD_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def words_of_array(texts: Column | str) -> Column:
    """Words of every element of a text array, flattened into one array."""
    arr = F.coalesce(_col(texts), F.array().cast("array<string>"))
    return F.flatten(F.transform(arr, lambda t: words(t)))


def query_words(query: str) -> list[str]:
    """Words of a query string, computed the same way as :func:`words`.

    Query strings are short driver-side parameters, so they are tokenized with
    Python's ``regex`` module when it is available (it understands the same
    classes and look-arounds as Java), else with ``re`` and an equivalent
    pattern built from explicit character tests.
    """
    try:
        import regex

        return [m.group(0) for m in regex.finditer(WORD_PATTERN, query.lower())]
    except ImportError:
        return _query_words_plain(query.lower())


def _is_word_char(ch: str) -> bool:
    import unicodedata

    cat = unicodedata.category(ch)
    return ch == "_" or cat[0] in ("L", "M", "N")


def _query_words_plain(text: str) -> list[str]:
    import unicodedata

    def is_letter(ch: str) -> bool:
        return unicodedata.category(ch)[0] == "L"

    def is_digit(ch: str) -> bool:
        return unicodedata.category(ch)[0] == "N"

    out, cur, i, n = [], [], 0, len(text)
    while i < n:
        ch = text[i]
        if _is_word_char(ch):
            cur.append(ch)
        elif (
            cur
            and i + 1 < n
            and (
                (ch in "'’.:" and is_letter(text[i - 1]) and is_letter(text[i + 1]))
                or (ch in "'’.,;" and is_digit(text[i - 1]) and is_digit(text[i + 1]))
            )
        ):
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
        i += 1
    if cur:
        out.append("".join(cur))
    return out


def word_count(text: Column | str) -> Column:
    """Number of words of ``text``, repeats included; 0 for null."""
    return F.size(words(text))


def term_frequency(tokens: Column, term: str) -> Column:
    """How many times ``term`` occurs in the word array ``tokens``."""
    return F.size(tokens) - F.size(F.array_remove(tokens, term))


def has_word(tokens: Column, term: str) -> Column:
    """True when the word array holds ``term``; never null."""
    return F.coalesce(F.array_contains(tokens, F.lit(term)), F.lit(False))


def has_any_word(tokens: Column, terms: list[str]) -> Column:
    """True when the word array holds at least one of ``terms``."""
    if not terms:
        return F.lit(False)
    lit = F.array(*[F.lit(t) for t in terms])
    return F.coalesce(F.arrays_overlap(tokens, lit), F.lit(False))


def has_all_words(tokens: Column, terms: list[str]) -> Column:
    """True when every one of ``terms`` occurs in the word array.

    An empty query matches nothing.
    """
    if not terms:
        return F.lit(False)
    cond = None
    for t in dict.fromkeys(terms):
        c = F.array_contains(tokens, F.lit(t))
        cond = c if cond is None else cond & c
    return F.coalesce(cond, F.lit(False))


def _substring_prefilter(text: Column | str, terms: list[str], combine: str) -> Column:
    lowered = F.lower(_col(text))
    pre = None
    for t in dict.fromkeys(terms):
        c = F.instr(lowered, t) > 0
        pre = c if pre is None else (pre | c if combine == "or" else pre & c)
    return F.coalesce(pre, F.lit(False))


def text_has_any_word(text: Column | str, terms: list[str]) -> Column:
    """``text`` has at least one of the query words; never null.

    A word of the text is a substring of its lower-cased form, so a cheap
    substring test runs first and words are extracted only for rows that
    pass it.
    """
    if not terms:
        return F.lit(False)
    return _substring_prefilter(text, terms, "or") & has_any_word(words(text), terms)


def text_has_all_words(text: Column | str, terms: list[str]) -> Column:
    """``text`` has every query word (nothing matches an empty query); never null.

    Pre-filtered by substring tests like :func:`text_has_any_word`.
    """
    if not terms:
        return F.lit(False)
    return _substring_prefilter(text, terms, "and") & has_all_words(words(text), terms)


def word_matches_regex(tokens: Column, pattern: str) -> Column:
    """True when some word matches the Java ``pattern`` as a whole.

    The pattern is anchored at both ends, so a match inside a longer word does
    not count. It is applied unchanged to the lower-cased words.
    """
    anchored = r"\A(?:" + pattern + r")\z"
    return F.coalesce(F.exists(tokens, lambda t: t.rlike(anchored)), F.lit(False))


def words_matching_regex(tokens: Column, pattern: str) -> Column:
    """Distinct words matching ``pattern`` as a whole, sorted by code point."""
    anchored = r"\A(?:" + pattern + r")\z"
    return F.array_sort(F.array_distinct(F.filter(tokens, lambda t: t.rlike(anchored))))


def wildcard_to_like(pattern: str) -> str:
    """Translate a ``*``/``?`` wildcard to a SQL LIKE pattern.

    Literal ``%``, ``_`` and the escape character are escaped first.
    """
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def word_matches_wildcard(tokens: Column, pattern: str) -> Column:
    """True when some word matches the wildcard ``pattern`` as a whole."""
    like = wildcard_to_like(pattern)
    return F.coalesce(F.exists(tokens, lambda t: t.like(like)), F.lit(False))


def prefix_wildcard(text: str) -> str:
    """The search box's prefix form: the input followed by an implied ``*``."""
    return text + "*"


# The same words for DuckDB's RE2 engine, which has no look-around; used by
# the expected-result SQL that tests the jobs.
DUCKDB_WORD_PATTERN = r"(?:\p{L}\p{M}*(?:['’.:]\p{L}\p{M}*)*|\p{N}(?:['’.,;]\p{N})*|_)+"


def sql_string(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


def duckdb_words(expr: str) -> str:
    """DuckDB SQL for the word list of a text expression (empty for null)."""
    return f"regexp_extract_all(lower(coalesce({expr}, '')), {sql_string(DUCKDB_WORD_PATTERN)})"
