"""URL filter: rules for hosts and paths, and a classifier for all other URLs.

Host names run words together, so they are split before anything is learned:

1. Words are counted in the text of all pages. A word must stand on pages of two
   hosts, so that a site's own name doesn't count as one.
2. Runs of letters in hosts and paths are split by the Viterbi algorithm into the
   words that are likeliest under these counts.
3. URLs whose host then holds a word of an unwanted subject are the examples of
   class ``block``; all others are the examples of ``allow``. Multinomial naive Bayes
   learns from the words of both, so that hosts are found that name no such subject.

Both models have a fixed number of slots, so they can be sent to every task
whatever the number of pages. The likelier word keeps a contested slot.

The host ends at the first ``/``, ``?`` or ``#`` after ``://``, and the path at the first ``?`` or
``#``. A null URL, or one without ``://``, has neither: no rule fits it, and it is allowed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 1 << 20
LONGEST_WORD = 24
_LETTERS = re.compile(r"[^\W\d_]+")

# Words that name a subject unwanted in training data.
UNWANTED = ("ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "nude", "pills", "poker", "porn",
            "sex", "slots", "spam", "torrent", "viagra", "warez", "xxx")


class Rule(NamedTuple):
    """Verdict for a host with all its subdomains, where the path starts with the rule's: ``example.org/private/``."""

    text: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.text.partition("/")
        return F.endswith(F.concat(F.lit("."), host), F.lit(f".{name}")) & F.startswith(path, F.lit(slash + rest))


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path. Empty where there is no ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of the longest rule that fits, or null."""
    ordered = sorted(rules, key=lambda rule: -len(rule.text))
    return F.coalesce(F.lit(None).cast("struct<text: string, verdict: string>"), *(
        F.when(rule.fits(host, path), F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict")))
        for rule in ordered))


class Segmenter:
    """Splits runs of letters into words by their chances. Unknown words lose a factor of ten per letter."""

    def __init__(self, slots: np.ndarray, marks: np.ndarray, counts: np.ndarray, known: Sequence[str] = ()):
        self.total = max(float(counts.sum()), 1e4)  # With few words, an unknown letter would cost nothing.
        self.marks = np.zeros(SLOTS, dtype=np.uint32)
        self.chances = np.full(SLOTS, -np.inf, dtype=np.float32)
        self.marks[slots], self.chances[slots] = marks, np.log(counts / self.total)
        # Given words count as common ones.
        self.known = {word: log(1e-3) for word in known}
        self.split: dict[str, list[str]] = {}

    def chance(self, word: str) -> float:
        value = xxhash.xxh64_intdigest(word, 42)
        slot = value % SLOTS
        found = self.chances[slot] if self.marks[slot] == value >> 32 else -np.inf
        return max(float(found), self.known.get(word, -np.inf), log(10 / self.total) - len(word) * log(10))

    def words(self, name: str) -> list[str]:
        if name not in self.split:
            best = [(0.0, 0)]
            for end in range(1, len(name) + 1):
                best.append(max((best[start][0] + self.chance(name[start:end]), start)
                                for start in range(max(0, end - LONGEST_WORD), end)))
            words, end = [], len(name)
            while end:
                words.append(name[best[end][1]:end])
                end = best[end][1]
            if len(self.split) > 200_000:
                self.split.clear()
            self.split[name] = words[::-1]
        return self.split[name]

    def all_words(self, text: str) -> list[str]:
        return [word for name in _LETTERS.findall(text.lower()) for word in self.words(name)]


def learn_words(pages: DataFrame, known: Sequence[str] = UNWANTED) -> Segmenter:
    """Count words in the text of all pages (``url``, ``html``)."""
    text = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))
    counts = (pages.select(url_host_and_path(F.col("url"))[0].alias("host"), F.explode(words).alias("word"))
              .where(F.length("word").between(1, LONGEST_WORD))
              .groupBy("word").agg(F.count("*").alias("n"), F.min("host").alias("first"), F.max("host").alias("last"))
              .where("first <> last").select("n", F.xxhash64("word").alias("hash")))
    mark = F.shiftrightunsigned("hash", 32).alias("mark")
    slots = (counts.groupBy(F.col("hash").bitwiseAND(F.lit(SLOTS - 1)).alias("slot"))
             .agg(F.max(F.struct("n", mark)).alias("_")).select("slot", "_.mark", "_.n").toPandas())
    return Segmenter(slots.slot.to_numpy(), slots.mark.to_numpy().astype(np.uint32), slots.n.to_numpy(), known)


def url_words(spark: SparkSession, segmenter: Segmenter, host: Column, path: Column) -> Column:
    """Struct with the words of the ``host`` and of the ``path``."""
    shared = spark.sparkContext.broadcast(segmenter)

    @F.arrow_udf("host array<string>, path array<string>")
    def split(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        words = shared.value.all_words
        return pa.StructArray.from_arrays(
            [pa.array([words(text) for text in side.to_pylist()], pa.list_(pa.string())) for side in (hosts, paths)],
            ["host", "path"])

    return split(host, path)


def learn_weights(words: DataFrame, unwanted: Sequence[str] = UNWANTED, smoothing: float = 0.1) -> tuple[np.ndarray, float]:
    """Log odds of ``block`` by word slot, and before any word is seen, from ``words`` with the columns of ``url_words``."""
    unwanted_host = F.arrays_overlap("host", F.array(*map(F.lit, unwanted)))
    examples = words.select(F.coalesce(unwanted_host, F.lit(False)).alias("block"), F.concat("host", "path").alias("words"))
    urls = {row.block: row.n for row in examples.groupBy("block").agg(F.count("*").alias("n")).collect()}
    slot = F.xxhash64("word").bitwiseAND(F.lit(SLOTS - 1)).alias("slot")
    counts = (examples.select("block", F.explode("words").alias("word")).groupBy(slot)
              .agg(F.count_if("block").alias("block"), F.count_if(~F.col("block")).alias("allow")).toPandas())
    block, allow = (counts[name].to_numpy() + smoothing for name in ("block", "allow"))
    weights = np.zeros(SLOTS, dtype=np.float32)
    weights[counts.slot] = np.log(block / block.sum()) - np.log(allow / allow.sum())
    return weights, log((urls.get(True, 0) + smoothing) / (urls.get(False, 0) + smoothing))


def block_score(spark: SparkSession, weights: np.ndarray, before: float, words: Column) -> Column:
    """Log odds that a URL with these words is unwanted; null without words."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(lists: pa.Array) -> pa.Array:
        return pa.array([before + float(sum(shared.value[xxhash.xxh64_intdigest(word, 42) % SLOTS] for word in words))
                         if words else None for words in lists.to_pylist()], pa.float64())

    return score(words)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """Every page with ``host``, ``path``, ``rule``, ``verdict``, ``block_score`` and the ``words`` of its URL.

    The rule decides where one fits, and the classifier elsewhere. Columns of these names are replaced.
    """
    spark = pages.sparkSession
    host, path = url_host_and_path(F.col("url"))
    both = url_words(spark, learn_words(pages, unwanted), host, path)
    weights, before = learn_weights(pages.select(both.alias("_")).select("_.*"), unwanted)
    judged = (pages.withColumns({"host": host, "path": path})
              .withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
              .withColumn("words", F.concat(both["host"], both["path"])))
    judged = judged.withColumn("block_score", block_score(spark, weights, before, F.col("words")))
    learned = F.when(F.col("block_score") > 0, "block").otherwise("allow")
    return judged.withColumns({"verdict": F.coalesce("rule.verdict", learned), "rule": F.col("rule.text")})
