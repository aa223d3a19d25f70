"""Find secrets in texts: known shapes by pattern, unknown ones by randomness.

Known shapes are assignments to a password-like name, access keys and long
hexadecimal runs. All other runs of 20 or more key characters are candidates.
From its characters, without padding at the end, each candidate gets an encoding
(hexadecimal, base-32, letters and digits, base-64), and under it a battery of tests:

* chi-squared: how evenly it uses the encoding's alphabet. The p-value is the
  chance that ordinary text of the same length, whose letters coincide far
  more often, looks as even, so short strings need more evidence;
* likelihood ratio, for hexadecimal and base-32, whose few characters coincide
  often in random strings too: how much likelier the string is as an even draw
  from the alphabet than as ordinary text with as many digits, whose letters
  seldom stay within A to F and are seldom rare ones. Ordinary text reaches a
  ratio of r with a chance of 1/r at most, which is the p-value;
* runs above and below the middle of the alphabet, and correlation of
  neighbouring characters: a random string must pass both.

Step-up control of the false-discovery rate, over all candidates of the same
length class, then decides how small a p-value counts as a secret.

Positions are code points, ends exclusive. Null counts as empty text and has no
spans. Repeated rows are judged alike. Only ``doc_id`` and ``text`` are read;
an empty table gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsight.llm.line_rules import let
from reelsight.llm.words import text_or_empty
from reelsight.session import scratch_path

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Encodings from the smallest alphabet to the largest: what the string looks like, and the alphabet in order.
ENCODINGS = ((r"^[0-9a-f]+$", _DIGITS + "abcdef"), (r"^[0-9A-F]+$", _DIGITS + "ABCDEF"), (r"^[A-Z2-7]+$", _UPPER + "234567"),
             (r"^[A-Za-z0-9]+$", _UPPER + _LOWER + _DIGITS), (r"", _UPPER + _LOWER + _DIGITS + "+/-_="))
SMALL_ALPHABET = 32
# How often two letters of ordinary text are the same.
COINCIDENCE = 0.066
# How often each letter from a to z occurs among 1000 letters of ordinary text.
LETTER_COUNTS = (80, 15, 30, 40, 120, 22, 20, 50, 72, 3, 8, 42, 27, 70, 75, 22, 2, 64, 66, 88, 29, 11, 17, 3, 18, 3)


def _normal_below(z: Column) -> Column:
    """Standard normal distribution function, within 0.0002."""
    z = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))


def pattern_spans(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches as an array of ``start, kind, end, match``.

    The text between matches and the matches themselves, in turn, add up to the
    positions. Texts without a match take one pass of the pattern.
    """
    def place(matches: Column) -> Column:
        def add_up(between: Column) -> Column:
            empty = F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>")

            def add(state: Column, match: Column) -> Column:
                start = state["at"] + F.char_length(F.get(between, F.size(state["spans"])))
                end = start + F.char_length(match)
                span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), match.alias("match"))
                return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

            start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
            return F.aggregate(matches, start, add, lambda state: state["spans"])

        return F.when(F.size(matches) > 0, let(F.split(text, pattern, -1), add_up)).otherwise(
            F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>"))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def _ordinary_chance(match: Column, chars: Column, k: Column) -> Column:
    """Largest chance of ordinary text to look as much like an even draw from ``k`` characters."""
    n = F.size(chars).cast("double")
    digits = F.char_length(F.regexp_replace(match, "[^0-9]", "")).cast("double")
    logs = F.array(*[F.lit(math.log(count / sum(LETTER_COUNTS))) for count in LETTER_COUNTS])
    within = F.aggregate(chars, F.lit(0.0), lambda total, c: total + F.coalesce(
        F.get(logs, F.ascii(F.lower(c)) - ord("a")), F.lit(math.log(0.1))))
    ordinary = within + digits * F.log(digits / n) + (n - digits) * F.log((n - digits) / n)
    return F.least(F.exp(ordinary + n * F.log(k)), F.lit(1.0))


def evidence(candidate: Column) -> Column:
    """p-value of a candidate; 1 if it fails a test of order or holds no digit, or no letter."""
    match = F.rtrim(candidate, F.lit("="))

    def of_alphabet(alphabet: Column) -> Column:
        def of_characters(chars: Column) -> Column:
            n, k = F.size(chars).cast("double"), F.char_length(alphabet).cast("double")
            squares = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total + F.pow(
                F.char_length(match) - F.char_length(F.replace(match, c, F.lit(""))), F.lit(2.0)))
            shift = n * (k * COINCIDENCE - 1)
            uneven = k * squares / n - n - (k - 1)
            chance = F.when(k > SMALL_ALPHABET, _normal_below((uneven - shift) / F.sqrt(2 * (k - 1) + 4 * F.abs(shift)))).when(
                uneven < 4 * F.sqrt(2 * (k - 1)), _ordinary_chance(match, chars, k)).otherwise(F.lit(1.0))
            places = F.transform(chars, lambda c: F.instr(alphabet, c).cast("double") - (k + 1) / 2)

            def in_order(x: Column) -> Column:
                steps = F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1), lambda a, b: F.struct(
                    (a * b).alias("product"), ((a > 0) != (b > 0)).cast("double").alias("turn")))
                turns = F.aggregate(steps, F.lit(0.0), lambda total, s: total + s["turn"])
                product = F.aggregate(steps, F.lit(0.0), lambda total, s: total + s["product"])
                spread = n * (k * k - 1) / 12
                return ((F.abs(turns - (n - 1) / 2) < 3.3 * F.sqrt(n - 1) / 2)
                        & (F.abs(product / spread) < 3.3 / F.sqrt(n)))

            return F.when(let(places, in_order), chance).otherwise(F.lit(1.0))

        return let(F.filter(F.split(match, ""), lambda c: c != ""), of_characters)

    alphabet = F.lit(ENCODINGS[-1][1])
    for looks, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(match.rlike(looks), F.lit(letters)).otherwise(alphabet)
    return F.when(match.rlike("[0-9]") & match.rlike("[A-Za-z]"), let(alphabet, of_alphabet)).otherwise(F.lit(1.0))


def scan(documents: DataFrame) -> DataFrame:
    """Per document its pattern spans (``spans``) and other candidates with their p-values (``others``)."""
    text = F.col("text")
    # The value assigned must have six characters or more; only then is the match kept.
    assigned = F.filter(pattern_spans(text, ASSIGN, 0), lambda s: F.char_length(
        F.regexp_extract(s["match"], ASSIGN, 2)) >= 6)
    known = F.array_sort(F.concat(assigned, pattern_spans(text, ACCESS, 1), pattern_spans(text, HEX, 2)))
    found = documents.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id", known.alias("spans"), pattern_spans(text, CANDIDATE, 3).alias("others"))
    apart = F.filter("others", lambda o: ~F.exists(F.col("spans"), lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"])))
    return found.select("doc_id", "spans", F.transform(apart, lambda o: F.struct(
        o["start"].alias("start"), o["kind"].alias("kind"), o["end"].alias("end"), evidence(o["match"]).alias("p"))).alias("others"))


def _length_class(span: Column) -> Column:
    """Lengths from one power of two to the next are one class; 1024 characters and more are the last."""
    return F.least(F.floor(F.log2((span["end"] - span["start"]).cast("double"))), F.lit(10)).cast("int")


def discovery_limits(scanned: DataFrame, rate: float = 0.01) -> dict[int, float]:
    """Largest p-value that counts as a discovery, per length class.

    Candidates that failed a test outright, with a p-value of 1, count too.
    p-values are counted in steps of a tenth of a power of ten, rounded up, so
    at most a few hundred counts per class are compared.
    """
    steps = F.greatest(F.ceil(10 * F.log10(F.greatest(F.col("other")["p"], F.lit(1e-30)))), F.lit(-300))
    counts = (scanned.select(F.explode("others").alias("other")).groupBy(
        _length_class(F.col("other")).alias("length"), steps.alias("step")).count())
    below = F.sum("count").over(Window.partitionBy("length").orderBy("step"))
    total = F.sum("count").over(Window.partitionBy("length"))
    passed = counts.select("length", "step", (F.pow(F.lit(10.0), F.col("step") / 10) <= rate * below / total).alias("ok"))
    return {r.length: math.pow(10, r.step / 10) for r in
            passed.where("ok").groupBy("length").agg(F.max("step").alias("step")).collect()}


def find_secrets(documents: DataFrame, rate: float = 0.01) -> DataFrame:
    """``doc_id, spans, random``: pattern spans and random strings, as arrays of ``start, kind, end``."""
    path = scratch_path(documents.sparkSession, "secret-scan")
    scan(documents).write.parquet(path)
    scanned = documents.sparkSession.read.parquet(path)
    limits = discovery_limits(scanned, rate)

    def is_secret(other: Column) -> Column:
        limit = F.lit(0.0)
        for length, p in limits.items():
            limit = F.when(_length_class(other) == length, F.lit(p)).otherwise(limit)
        return other["p"] <= limit

    def bare(span: Column) -> Column:
        return F.struct(*[span[part].alias(part) for part in ("start", "kind", "end")])

    return scanned.select("doc_id", F.transform("spans", bare).alias("spans"),
                          F.transform(F.filter("others", is_secret), bare).alias("random"))


def count_kind(spans: Column, name: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(name))).cast("long")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined, in order of start and kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
