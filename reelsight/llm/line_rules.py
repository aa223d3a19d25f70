"""Quality rules on words and lines, with line frequencies across documents.

Row-wise rules first: a text fails with too few words, or when too many of its
words lie in five-word windows that occur more than once in it.

Boilerplate shows only across documents. Every line is normalised (lower case,
digits as 0, single spaces) and hashed; per host the distinct texts that hold
it are counted. Lines in more than a share of the host's texts are removed from the
text, and a document that keeps too little of it is rejected as depleted. On small
hosts, where a few texts are already a large share, a line must also be in more
than a minimum of texts. Exact copies of a text count once, so a text isn't
boilerplate for being copied.

Null counts as empty text and fails for want of words; a null host is a host
of its own. Rows that agree in host and text share a verdict. Only
``doc_id, text, source`` are read. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight.llm.words import WORD, text_or_empty
from reelsight.session import stored

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also inside array functions."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a window of five words that occurs at least twice in the text."""
    def of_windows(windows: Column) -> Column:
        keyed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            return F.array_sort(F.transform(F.filter(F.transform(rows, lambda r, k: F.struct(
                r["i"].alias("i"),
                (F.coalesce(F.get(rows, k - 1)["h"] == r["h"], F.lit(False))
                 | F.coalesce(F.get(rows, k + 1)["h"] == r["h"], F.lit(False))).alias("again"))),
                lambda r: r["again"]), lambda r: r["i"]))

        def covered(starts: Column) -> Column:
            gaps = F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)),
                                                            F.lit(WINDOW)))
            return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            let(let(keyed, repeated), covered))

    windows = let(words, lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(
        *[F.get(w, i + k) for k in range(WINDOW)])))
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(let(windows, of_windows)).cast("long")


def line_list(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def normalised_line(line: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.lower(F.trim(line)), r"\d", "0"), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")


def text_measures(documents: DataFrame) -> DataFrame:
    """Row-wise measures beside ``doc_id``, ``source`` and ``text``."""
    base = documents.select("doc_id", "source", text_or_empty().alias("text")).select(
        "*", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"), line_list(F.col("text")).alias("_lines"))
    return base.select(
        "doc_id", "source", "text",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"))


def frequent_lines(documents: DataFrame, max_texts: int, max_share: float) -> DataFrame:
    """Per host the hashes of normalised lines (``frequent``) that more than ``max_texts`` and more than ``max_share``
    of its distinct texts hold. That share bounds their number by the lines of some texts."""
    def count_texts(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys, "text_hash").agg(F.lit(1).alias("_")).groupBy(*keys).agg(F.count("*").alias("texts"))

    texts = documents.select("source", text_or_empty().alias("text")).withColumn("text_hash", F.xxhash64("text"))
    hashes = F.transform(line_list(F.col("text")), lambda line: F.xxhash64(normalised_line(line)))
    lines = count_texts(texts.select("source", "text_hash", F.explode(hashes).alias("line")), "source", "line")
    hosts = count_texts(texts, "source").select(F.col("source").alias("_host"), F.col("texts").alias("_of"))
    return (lines.where(F.col("texts") > max_texts).join(hosts, F.col("source").eqNullSafe(F.col("_host")))
            .where(F.col("texts") > max_share * F.col("_of")).groupBy("source").agg(F.collect_list("line").alias("frequent")))


def without_frequent_lines(rows: DataFrame, frequent: DataFrame) -> DataFrame:
    """Add ``text_left``, the ``text`` without its host's frequent lines, and the share of characters that it keeps.

    All other lines stay as they are. Only lines with a word count for the share."""
    frequent = frequent.withColumnsRenamed({"source": "_host", "frequent": "_frequent"})
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(
        line.alias("line"), F.when(line.rlike(WORD), F.char_length(line)).otherwise(0).alias("chars"),
        F.when(F.col("_frequent").isNull() | ~line.rlike(WORD), False)
        .otherwise(F.array_contains("_frequent", F.xxhash64(normalised_line(line)))).alias("gone")))

    def chars(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0), lambda total, line: total + line["chars"])

    gone, total = chars(F.filter("_split", lambda line: line["gone"])), chars(F.col("_split"))
    left = F.transform(F.filter("_split", lambda line: ~line["gone"]), lambda line: line["line"])
    return (rows.join(frequent, F.col("source").eqNullSafe(F.col("_host")), "left").withColumn("_split", lines)
            .withColumns({"text_left": F.array_join(left, "\n"), "_gone": gone, "_total": total})
            .withColumn("share_left", F.when(F.col("_total") > 0, 1 - F.col("_gone") / F.col("_total")).otherwise(F.lit(0.0)))
            .drop("_host", "_frequent", "_split", "_gone", "_total"))


def apply_line_rules(documents: DataFrame, max_texts: int = 5, max_share: float = 0.02, min_left: float = 0.5,
                     min_words: int = 10, max_repeated: int = 20) -> DataFrame:
    """Measures, ``base_failed``, the text left without frequent lines and its share, and ``kept``, per document."""
    # Stored, the few frequent lines are known to be small, so that texts need no exchange to meet them.
    frequent = stored(frequent_lines(documents, max_texts, max_share), "frequent-lines")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (without_frequent_lines(text_measures(documents), frequent).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("share_left") >= min_left)).drop("text"))
