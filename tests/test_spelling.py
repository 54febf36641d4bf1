"""The closest terms equal those of a plain search through the whole vocabulary."""

from __future__ import annotations

import random

from quarry.operators.spelling import closest_terms
from quarry.plans.audience import search_spelling


def plain_edits(a: str, b: str) -> int:
    rows = [list(range(len(b) + 1))]
    for i in range(1, len(a) + 1):
        rows.append([i] + [0] * len(b))
        for j in range(1, len(b) + 1):
            best = min(rows[i - 1][j] + 1, rows[i][j - 1] + 1, rows[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                best = min(best, rows[i - 2][j - 2] + 1)
            rows[i][j] = best
    return rows[-1][-1]


def plain_closest(words, terms):
    found = set()
    for word in words:
        near = [(plain_edits(word, term), -weight, term) for term, weight in terms.items()]
        edits, minus_weight, term = min(near)
        if edits <= 2:
            found.add((word, term, edits, -minus_weight))
    return found


def test_closest_terms_equal_a_search_through_all_terms(spark):
    rng = random.Random(5)

    def made_up(most: int) -> str:
        return "".join(rng.choice("abcé𝒳") for _ in range(rng.randint(1, most)))

    terms = {made_up(12): rng.randint(1, 3) for _ in range(250)}
    # Long words that differ at the start, around the end of the prefix and at the end.
    long = [made_up(30) + "abcabcabcabc" for _ in range(10)]
    terms |= {word: 1 for word in long}
    edited = []
    for word in long:
        for at in (0, 5, 6, 7, 8, len(word) - 2):
            edited += [word[:at] + word[at + 1 :], word[:at] + word[at : at + 2][::-1] + word[at + 2 :], word[:at] + "zz" + word[at:]]
    words = ({made_up(12) for _ in range(80)} | set(edited)) - set(terms)
    got = closest_terms(
        spark.createDataFrame([(w,) for w in words], "word string"), spark.createDataFrame(list(terms.items()), "term string, weight long")
    )
    assert {tuple(row) for row in got.collect()} == plain_closest(words, terms)


def test_misspelt_searches_get_the_commonest_close_title_word(spark, scratch):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")

    table("show_catalogue", [("The Garden",), ("Garden Wall",), ("Gardens",), (None,), ("",)], "title string")
    asked = ["/search?q=Gardn+gardn", "/search?q=gardn", "/search?q=the+garden", "/search?q=zzzzzz&page=2", "/search?q=", "/index", None]
    table("access_logs", [(request,) for request in asked], "request string")
    assert {tuple(row) for row in search_spelling(spark, scratch).collect()} == {
        ("gardn", 2, "garden", 1, 2),
        ("zzzzzz", 1, None, None, None),
    }
