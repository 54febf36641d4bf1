"""Documents that contain a benchmark item, or nearly so.

A window of as many words as an item has, cut from a document, is compared with the
item by their five-word shingles, each weighted by how often it occurs. From a
weighted Jaccard similarity of 0.75 the document counts as contaminated.

Such a window shares shingles with its item, at offsets that tell where the window
starts, so only windows placed that way are cut. Their SimHash fingerprints are
compared block by block: fingerprints within the radius must agree in all but a few
bits of some block. Pairs that pass, and are within the radius as a whole, are
verified on the weighted shingles themselves.

Everything is a Spark column expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import once
from quarry.llm.lineage import written
from quarry.llm.named_rows import named_rows
from quarry.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.75
#: At similarity 0.75 about 11 of 64 bits differ, with a standard deviation of 3, so 32 leaves no match out.
RADIUS, BLOCKS, BLOCK_BITS = 32, 8, 8

_SPACES = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The lower-cased words of a text, parted by ASCII white space."""
    return F.split(F.lower(F.btrim(text.cast("string"), F.lit(_SPACES))), f"[{_SPACES}]+")


def last_start(n: Column) -> Column:
    """Where the last shingle of ``n`` words starts; fewer than five words are one shingle."""
    return F.greatest(n - SHINGLE_WORDS, F.lit(0))


def shingle(words: Column, start: Column) -> Column:
    """The hash of the shingle that starts at word ``start`` (from 0)."""
    return F.xxhash64(*(F.get(words, start + k) for k in range(SHINGLE_WORDS)))


def weighted_shingles(words: Column) -> Column:
    """A hash per shingle, a different one each time the same shingle occurs again."""

    def counted(plain: Column) -> Column:
        again = F.transform(
            plain, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(plain, F.lit(1), i + 1), lambda x: x == h)))
        )
        return F.when(F.size(F.array_distinct(plain)) == F.size(plain), plain).otherwise(again)

    return once(F.transform(F.sequence(F.lit(0), last_start(F.size(words))), lambda i: shingle(words, i)), counted)


def fingerprint(shingles: Column) -> Column:
    """The 64-bit SimHash: each bit is the majority of that bit over all shingles."""

    def majority(bit: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return (ones * 2 > F.size(shingles)).cast("long")

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)),
        F.lit(0).cast("long"),
        lambda bits, b: bits.bitwiseOR(F.call_function("shiftleft", majority(b), b)),
    )


def within_radius(a: Column, b: Column) -> Column:
    """Whether two fingerprints differ in at most ``RADIUS`` bits.

    The blocks come first: if each differed in more than ``RADIUS / BLOCKS`` bits,
    all together would exceed the radius.
    """

    def near(differ: Column) -> Column:
        blocks = F.lit(False)
        for k in range(BLOCKS):
            block = F.shiftrightunsigned(differ, k * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
            blocks = blocks | (F.bit_count(block) <= RADIUS // BLOCKS)
        return blocks & (F.bit_count(differ) <= RADIUS)

    return once(a.bitwiseXOR(b), near)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item it contains: ``doc_id``, ``item_id``,
    ``similarity`` of the best window and ``first_word``, where that window starts.

    Null and blank texts contain and match nothing. An item of fewer than five words
    is found only in a document of exactly these words. Repeated rows count once;
    further columns are ignored.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("item")).where("item[0] <> ''")
    items = items.withColumn("item_words", F.size("item"))
    keys = items.select(
        "item_id", "item_words", "item", F.explode(F.sequence(F.lit(0), last_start(F.col("item_words")))).alias("at")
    ).select("item_id", "item_words", "at", shingle(F.col("item"), F.col("at")).alias("key"))

    # A text is known by its hash until its windows are cut. Should two texts share one, the wrong windows fail the comparison.
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("text_id", F.xxhash64("text"))
    split = texts.select("text_id", words(F.col("text")).alias("words")).where("words[0] <> ''")
    places = split.select("text_id", "words", F.size("words").alias("n"), F.explode(F.sequence(F.lit(0), last_start(F.size("words")))).alias("place"))
    places = places.select("text_id", "n", "place", shingle(F.col("words"), F.col("place")).alias("key"))
    first = F.greatest(F.least(F.col("place") - F.col("at"), F.col("n") - F.col("item_words")), F.lit(0))
    starts = written(places.join(written(keys), "key").select("text_id", "item_id", "item_words", first.alias("first_word")).distinct())
    found = named_rows(texts, "text_id", starts.select("text_id")).select("doc_id", "text_id", words(F.col("text")).alias("words"))
    windows = (
        found.join(starts, "text_id")
        .select("doc_id", "item_id", "first_word", F.slice("words", F.col("first_word") + 1, F.col("item_words")).alias("window"))
        .distinct()
    )
    known = items.select("item_id", weighted_shingles(F.col("item")).alias("b"))
    known = known.select("item_id", "b", fingerprint(F.col("b")).alias("b_print"))
    pairs = windows.select("doc_id", "item_id", "first_word", weighted_shingles(F.col("window")).alias("a")).join(known, "item_id")
    near = pairs.where(within_radius(fingerprint(F.col("a")), F.col("b_print")))
    scored = near.withColumn("similarity", F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b")))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("place"))).alias("best")
    return (
        scored.where(F.col("similarity") >= LEAST_SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.place")).alias("first_word"))
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus with every benchmark item found in it."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, otherwise unchanged.

    Documents are known by a hash of their text, so a null or repeated ``doc_id`` does
    not matter.
    """
    text = F.md5(F.col("text").cast("string").cast("binary"))
    found = benchmark_matches(docs.select(text.alias("doc_id"), "text"), benchmark)
    found = written(found.select(F.col("doc_id").alias("_found")).distinct())
    return docs.join(found, text == F.col("_found"), "left_anti")
