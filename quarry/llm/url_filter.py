"""Allow or block pages by their URL.

Explicit rules for hosts and paths come first. URLs that no rule covers are judged
by a multinomial naive Bayes classifier over the words of host and path. Host names
run words together, so each part is split into the most likely words (Viterbi over
word frequencies, which come from all page titles).

The classifier starts from a list of words for unwanted topics. A host is an example
of a blocked one if such a word stands in it alone, or runs together only with words
known from the titles; all others are examples of allowed ones. What each word counts
for, listed or not, is learnt from these examples. Every host counts once, however many
pages it has.

Word counts and log-odds stay in tables, and hosts and paths are joined to them, so
every word counts, however rare it is and however many there are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.lineage import saved
from quarry.sources.tables import read_table

#: (host, path, verdict); a rule covers its host, all subdomains, and all paths that start with its own.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
UNWANTED = frozenset(
    "adult ads bet bets betting casino escort gambling hentai jackpot lottery malware nude payday phishing pills poker porn "
    "roulette sex slots spam viagra warez xxx".split()
)
#: Shorter words, such as endings, do not show that an unwanted word beside them was meant.
LEAST_LETTERS = 3
#: No part of a host name may be longer.
LONGEST_WORD = 63
#: What each letter of an unknown word costs, in natural logs of probability.
LETTER_COST = 2.5
#: What every word counts for in both classes before any host is seen.
PRIOR_COUNT = 0.1

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = re.compile(r"[a-z]+")


def url_host(url: Column) -> Column:
    """The lower-cased host; empty without ``://`` or for null."""
    found = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path, without query and fragment; empty without ``://`` or for null."""
    return F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


@dataclass(frozen=True)
class Splitter:
    """Splits run-together words by the frequency of each word."""

    counts: dict[str, int]
    total: int

    def split(self, text: str) -> list[str]:
        """The most likely words of ``text``, which has letters only.

        A word has its share of all words as probability. An unknown one is as likely as
        a word seen once, and less with each letter.
        """
        best, last = [0.0], [0]
        unknown = (float("inf"), 0)
        for end in range(1, len(text) + 1):
            cost, start = min(unknown, (best[-1] + log(self.total), end - 1))
            unknown = (cost + LETTER_COST, start)
            starts = (k for k in range(max(0, end - LONGEST_WORD), end) if text[k:end] in self.counts)
            cost, start = min([unknown, *((best[k] + log(self.total / self.counts[text[k:end]]), k) for k in starts)])
            best.append(cost)
            last.append(start)
        words, end = [], len(text)
        while end:
            words.append(text[last[end] : end])
            end = last[end]
        return words[::-1]

    def judge(self, host: str) -> dict:
        """The ``words`` of a host without its last part, and whether it is an example of an ``unwanted`` one."""
        parts = [self.split(part) for part in _PARTS.findall(host.rpartition(".")[0])]
        meant = [not UNWANTED.isdisjoint(part) and all(len(w) >= LEAST_LETTERS and w in self.counts for w in part) for part in parts]
        return {"words": [w for part in parts for w in part], "unwanted": any(meant)}


def title_words(pages: DataFrame) -> DataFrame:
    """``word`` and its count ``n`` in the titles of all ``pages`` (column ``html``).

    Each unwanted word counts once more, so that it is known.
    """
    title = F.lower(F.regexp_extract(F.col("html").cast("string"), r"(?is)<title[^>]*>([^<]*)", 1))
    words = pages.select(F.explode(F.regexp_extract_all(title, F.lit("[a-z]{2,}"), F.lit(0))).alias("word"))
    listed = pages.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, sorted(UNWANTED)))).alias("word"))
    return words.union(listed).groupBy("word").agg(F.count("*").alias("n"))


def split_hosts(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """``host``, its ``words`` and whether it is ``unwanted`` for each row of ``hosts``, by the word ``counts``.

    Each host gets the counts of all words that can be cut from it.
    """
    total = counts.agg(F.sum("n")).first()[0]
    parts = F.regexp_extract_all(F.regexp_extract("host", r"(?s)^(.*)\.", 1), F.lit("[a-z]+"), F.lit(0))
    starts = hosts.select("host", F.explode(parts).alias("part")).select(
        "host", "part", F.explode(F.sequence(F.lit(1), F.length("part"))).alias("start")
    )
    longest = F.least(F.lit(LONGEST_WORD), F.length("part") - F.col("start") + 1)
    sizes = starts.select("host", "part", "start", F.explode(F.sequence(F.lit(1), longest)).alias("size"))
    cuts = sizes.select("host", F.substr("part", "start", "size").alias("word")).distinct()
    known = cuts.join(counts, "word").groupBy("host").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    kind = pa.struct({"words": pa.list_(pa.string()), "unwanted": pa.bool_()})

    @F.arrow_udf("words array<string>, unwanted boolean")
    def judge(names: pa.Array, known: pa.Array) -> pa.Array:
        rows = zip(names.to_pylist(), known.to_pylist())
        return pa.array([Splitter({k["word"]: k["n"] for k in own or ()}, total).judge(host) for host, own in rows], kind)

    return hosts.join(known, "host", "left").select("host", judge("host", "known").alias("found")).select("host", "found.*")


def unwanted_odds(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """``urls`` with ``odds``, the log-odds that each is unwanted, learnt from all of them.

    ``urls`` has columns ``host`` and ``path``, ``counts`` the words for splitting hosts.
    """
    hosts = saved(split_hosts(urls.select("host").distinct(), counts))
    own = hosts.select("host", F.explode("words").alias("word"))
    path_words = F.explode(F.regexp_extract_all(F.lower("path"), F.lit("[a-z]+"), F.lit(0))).alias("word")

    once = own.union(urls.select("host", path_words)).distinct().join(hosts.select("host", "unwanted"), "host")
    seen = saved(once.groupBy("word").agg(F.count_if("unwanted").alias("bad"), F.count_if(~F.col("unwanted")).alias("good")))
    all_bad, all_good = seen.agg(F.sum(F.col("bad") + PRIOR_COUNT), F.sum(F.col("good") + PRIOR_COUNT)).first()
    bad_hosts, good_hosts = hosts.agg(F.count_if("unwanted"), F.count_if(~F.col("unwanted"))).first()
    odds = F.log((F.col("bad") + PRIOR_COUNT) / F.lit(all_bad)) - F.log((F.col("good") + PRIOR_COUNT) / F.lit(all_good))
    seen = seen.select("word", odds.alias("odds"))

    by_host = own.join(seen, "word").groupBy("host").agg(F.sum("odds").alias("host_odds"))
    paths = urls.select("path").distinct().select("path", path_words)
    by_path = paths.join(seen, "word").groupBy("path").agg(F.sum("odds").alias("path_odds"))
    prior = F.lit(log((bad_hosts + 1) / (good_hosts + 1)))
    total = prior + F.coalesce("host_odds", F.lit(0.0)) + F.coalesce("path_odds", F.lit(0.0))
    judged = urls.join(by_host, "host", "left").join(by_path, "path", "left")
    return judged.select(*(F.col(name) for name in urls.columns), total.alias("odds"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    A null URL or one without ``://`` has an empty host and path, no rule, and is
    allowed unless most hosts are unwanted.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = unwanted_odds(urls, saved(title_words(pages))).withColumn("_fit", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("_own", F.when(F.col("odds") > 0, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "_fit.rule", F.coalesce("_fit.verdict", "_own").alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
