"""Secrets in texts: known forms, and other strings that look randomly generated.

Assignments of passwords and keys, access key ids and long hexadecimal strings are
found by their form. Every other long run of letters, digits and ``+/_-`` takes a
battery of randomness tests over the alphabet that its characters suggest:
chi-squared uniformity, runs above and below the middle, and serial correlation.
The tests give one probability that random characters look that irregular; it is
near 0 for words and names and spread evenly for random strings.

How many different strings of a length and alphabet lie in the upper half of that
range tells how many random strings there are. A threshold is accepted only where
strings that these do not account for are at most a tenth of those above it. Where few
strings are known, sampling error is allowed for, and the number of word-like strings
tells how many of them may have got above the threshold.

Texts are searched in pieces, cut where no secret can be, so the work on a text grows
with its length and not with the square of the secrets in it.

Everything is a Spark column expression; no Python runs on the executors. Positions
count code points from 0, ends are exclusive.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import once
from quarry.llm.lineage import saved, written
from quarry.sources.tables import read_table

#: Pattern, group whose length counts, and least length, in the order in which kinds are listed.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: At least 4096 characters, up to one that is in no form or a space that no assignment can span.
PIECE = r"""(?s).{4096,}?(?:[^A-Za-z0-9+/_.=:"' -]|(?<![ :=]) (?![ :=])|\z)|.+"""
ALPHABETS = {
    "hex": (r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    "base32": (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base64": (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
THRESHOLDS = (0.002, 0.01, 0.05, 0.2)
FALSE_SHARE = 0.1
#: From so many random strings on, sampling error stays within ``FALSE_SHARE`` (three standard deviations).
ENOUGH = 1000
#: About the share of words, names and paths whose chance is above the least threshold.
WORDS_ABOVE = 0.01
MASK = "[SECRET]"

_NONE = "array<struct<start:int,end:int,part:string>>"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches from left to right as structs of start, end and the text of ``group``."""
    regex = F.lit(pattern)
    gaps = F.split(text, pattern, -1)
    zipped = F.arrays_zip(
        gaps.alias("gap"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("part"),
    )
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_NONE).alias("found"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), x["part"].alias("part"))
        return F.struct(
            end.alias("at"),
            F.when(x["whole"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span))).alias("found"),
        )

    found = F.aggregate(zipped, begin, add, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_NONE))


def _random_chance(part: Column, size: int, alphabet: str) -> Column:
    """The chance that as many random characters of ``alphabet`` look this irregular."""
    n = F.length(part).cast("double")
    chars = F.split(part, "")

    def combine(codes: Column) -> Column:
        squares = F.aggregate(
            F.array_distinct(codes), F.lit(0.0), lambda s, c: s + F.pow(F.size(F.filter(codes, lambda x: x == c)), F.lit(2))
        )
        uniform = (squares * size / n - n - (size - 1)) / F.sqrt(2.0 * (size - 1) * (n - 1) / n)
        pairs = F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - 1).alias("x"), F.slice(codes, F.lit(2), F.size(codes) - 1).alias("y"))
        changes = F.size(F.filter(pairs, lambda p: (p["x"] < size // 2) != (p["y"] < size // 2)))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle, variance = (size - 1) / 2, (size**2 - 1) / 12
        serial = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["x"] - middle) * (p["y"] - middle)) / (variance * F.sqrt(n - 1))
        total = F.pow(F.greatest(uniform, F.lit(0.0)), F.lit(2)) + runs * runs + serial * serial
        z = (F.pow(total / 3, F.lit(1 / 3)) - (1 - 2 / 27)) / (2 / 27) ** 0.5
        return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(500.0))))

    return once(F.transform(chars, lambda c: F.instr(F.lit(alphabet), c) - 1), combine)


def randomness(part: Column) -> Column:
    """The inferred alphabet with the length class of a string, its chance under randomness, and its hash."""
    result = None
    for name, (pattern, alphabet) in reversed(ALPHABETS.items()):
        plain = F.lower(part) if name == "hex" else F.translate(part, "-_", "+/")
        kind = F.concat(F.lit(f"{name}:"), F.floor(F.log2(F.length(part)) * 2).cast("string"))
        chance = _random_chance(plain, len(alphabet), alphabet)
        value = F.struct(kind.alias("kind"), chance.alias("chance"), F.xxhash64(part).alias("string"))
        result = value if result is None else F.when(part.rlike(pattern), value).otherwise(result)
    return result


def _span(match: Column, order: int, kind: str) -> Column:
    return F.struct(match["start"].alias("start"), F.lit(order).alias("order"), match["end"].alias("end"), F.lit(kind).alias("kind"))


def _form_spans(text: Column, order: int, kind: str) -> Column:
    pattern, group, least = FORMS[kind]
    kept = F.filter(matches(text, pattern, group), lambda m: F.length(m["part"]) >= least)
    return F.transform(kept, lambda m: _span(m, order, kind))


def pieces(text: Column) -> Column:
    """The text in order as pieces that no match of any pattern crosses; none for null and empty texts."""
    return F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(PIECE), F.lit(0))


def piece_marks(piece: Column) -> Column:
    """The spans of every form in a piece of text, and the tested strings outside them."""
    forms = [_form_spans(piece, order, kind) for order, kind in enumerate(FORMS)]
    base = F.array_sort(F.concat(*forms))

    def tested(base: Column) -> Column:
        free = F.filter(
            matches(piece, CANDIDATE),
            lambda m: ~F.exists(base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])),
        )
        return F.struct(
            base.alias("base"),
            F.transform(
                free, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), randomness(m["part"]).alias("test"))
            ).alias("tested"),
        )

    return once(base, tested)


def marks(text: Column) -> Column:
    """The marks of all pieces of a text, at their places in the whole text."""

    def moved(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda s: s.withField("start", s["start"] + by).withField("end", s["end"] + by))

    def placed(parts: Column) -> Column:
        starts = F.aggregate(parts, F.array(F.lit(0)), lambda at, part: F.concat(at, F.array(F.element_at(at, -1) + F.length(part))))
        found = F.zip_with(
            parts,
            F.slice(starts, F.lit(1), F.size(parts)),
            lambda part, at: once(
                piece_marks(part), lambda m: F.struct(moved(m["base"], at).alias("base"), moved(m["tested"], at).alias("tested"))
            ),
        )
        return once(found, lambda m: F.struct(F.flatten(m["base"]).alias("base"), F.flatten(m["tested"]).alias("tested")))

    return once(pieces(text), placed)


def _acceptable(counts: dict[str, int], k: int) -> bool:
    """Whether at most ``FALSE_SHARE`` of the strings above threshold ``k`` are likely not random."""
    n, threshold = counts[f"n{k}"], THRESHOLDS[k]
    surplus = n - 2 * counts["half"] * (1 - threshold)
    if n >= ENOUGH:
        return surplus <= FALSE_SHARE * n
    return n > 0 and surplus <= FALSE_SHARE * n + 2 * sqrt(n) and WORDS_ABOVE * (counts["strings"] - n) <= FALSE_SHARE * n


def accepted_thresholds(marked: DataFrame) -> dict[str, float]:
    """For each alphabet and length class, the least chance from which strings count as random.

    ``marked`` has a column ``marks``. The counts cover all strings of all texts, each
    different one once, however often it was copied; only one row per class reaches the
    driver. Classes with few strings are also judged together, as random strings of any
    class have the same spread of chances. Classes without an acceptable threshold are
    left out.
    """
    tests = marked.select(F.explode("marks.tested.test").alias("t")).distinct()
    above = [F.count_if(F.col("t.chance") >= t).alias(f"n{k}") for k, t in enumerate(THRESHOLDS)]
    counted = tests.groupBy("t.kind").agg(F.count("*").alias("strings"), F.count_if(F.col("t.chance") >= 0.5).alias("half"), *above)
    classes = {row["kind"]: row.asDict() for row in counted.collect()}
    few = [counts for counts in classes.values() if counts["n0"] < ENOUGH]
    pool = {name: sum(counts[name] for counts in few) for name in counted.columns if name != "kind"}
    found = {}
    for kind, counts in classes.items():
        for k, threshold in enumerate(THRESHOLDS):
            if _acceptable(counts, k) or (counts["n0"] < ENOUGH and _acceptable(pool, k)):
                found[kind] = threshold
                break
    return found


def all_spans(marks: Column, thresholds: dict[str, float]) -> Column:
    """The spans of known forms and of accepted random strings, ordered by start."""
    if not thresholds:
        return marks["base"]
    least = F.create_map(*(F.lit(x) for item in thresholds.items() for x in item))
    random = F.filter(marks["tested"], lambda m: m["test"]["chance"] >= F.try_element_at(least, m["test"]["kind"]))
    extra = F.transform(random, lambda m: _span(m, len(FORMS), "random"))
    return F.array_sort(F.concat(marks["base"], extra))


def span_list(spans: Column) -> Column:
    """Spans as text, such as ``access:10:30,hex:40:72``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the spans of known forms (``base``) and all ``spans`` of every row.

    Null and empty texts have none. Further columns are ignored.
    """
    marked = saved(docs.select("doc_id", marks(F.col("text")).alias("marks")))
    return marked.select("doc_id", F.col("marks.base").alias("base"), all_spans(F.col("marks"), accepted_thresholds(marked)).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in FORMS
    ]
    digest = F.sha2(span_list(F.col("base")).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by a mask."""

    def cut(state: Column, s: Column) -> Column:
        piece = F.concat(state["out"], F.substr(text, state["at"] + 1, s["start"] - state["at"]), F.lit(MASK))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] >= state["at"], piece).otherwise(state["out"]).alias("out"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(spans, begin, cut, lambda state: F.concat(state["out"], F.substr(text, state["at"] + 1)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with all secrets masked in ``text``; every row and other column stays."""
    name = max(docs.columns, key=len) + "_marks"
    marked = written(docs.withColumn(name, F.transform(pieces(F.col("text")), piece_marks)))
    thresholds = accepted_thresholds(marked.select(F.explode(name).alias("marks")))
    cleaned = F.zip_with(pieces(F.col("text")), F.col(name), lambda part, m: once(all_spans(m, thresholds), lambda spans: masked(part, spans)))
    some = F.exists(name, lambda m: F.size(all_spans(m, thresholds)) > 0)
    return marked.withColumn("text", F.when(some, F.array_join(cleaned, "")).otherwise(F.col("text"))).drop(name)
