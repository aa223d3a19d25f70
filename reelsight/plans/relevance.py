"""Relevance rules: language, category, topic and audio verdicts.

The same verdict expressions serve three jobs: filtering at ingest, the
re-check of stored videos, and the streaming funnel.  All are native column
expressions; the keyword topics are computed once per row and carried through
``explode(array(...))`` before any filter uses them, so the optimizer cannot
copy the ~120 ``contains`` terms into every predicate that reads them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight import rules
from reelsight.functions import text
from reelsight.sources.tables import spread


def category_name(category_id: Column, names: dict[str, str] = rules.CATEGORY_NAMES) -> Column:
    """Category id to name; missing or unmapped is ``Unknown``."""
    lookup = F.expr("map(" + ", ".join(f"{text.sql_string(k)}, {text.sql_string(v)}" for k, v in names.items()) + ")")
    return F.coalesce(F.try_element_at(lookup, category_id), F.lit("Unknown"))


def category_ok(name: Column, allowed: Sequence[str] = rules.ALLOWED_CATEGORIES,
                denied: Sequence[str] = rules.DENIED_CATEGORIES) -> Column:
    """Deny wins; an empty allow list admits the rest."""
    ok = ~name.isin(list(denied)) if denied else F.lit(True)
    if allowed:
        ok = ok & name.isin(list(allowed))
    return F.coalesce(ok, F.lit(False))


def audio_ok(lang: Column, empty_ok: bool = True) -> Column:
    """Missing, NULL, ``zxx`` or a prefix ``en`` (ignoring case) passes; an
    empty string passes when ``empty_ok``."""
    low = F.lower(lang)
    ok = lang.isNull() | (low == "zxx") | low.startswith("en")
    if empty_ok:
        ok = ok | (lang == "")
    return ok


def topics_ok(topics: Column, required: Sequence[str] = rules.REQUIRED_TOPICS) -> Column:
    """Any label is a required topic; an empty required list rejects all."""
    if not required:
        return F.lit(False)
    return F.coalesce(F.arrays_overlap(topics, F.array(*[F.lit(t) for t in required])), F.lit(False))


def verdicts(df: DataFrame, title: Column, description: Column, category_id: Column, audio_lang: Column,
             allowed_languages: Sequence[str] = rules.ALLOWED_LANGUAGES,
             allowed_categories: Sequence[str] = rules.ALLOWED_CATEGORIES,
             denied_categories: Sequence[str] = rules.DENIED_CATEGORIES,
             required_topics: Sequence[str] = rules.REQUIRED_TOPICS) -> DataFrame:
    """Add ``language, category_name, topics, top_score, language_ok,
    category_ok, topics_ok, audio_ok, titled, title_length, has_description,
    topic_count, is_relevant`` to ``df``.

    The language is judged on ``title + ' ' + description`` with the stop-word
    detector; the topics on the lower-cased same text."""
    joined = F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(description, F.lit("")))
    scored = df.select(
        "*",
        text.english_by_stop_words(joined).alias("language"),
        category_name(category_id).alias("category_name"),
        F.coalesce(F.length(title) > 0, F.lit(False)).alias("titled"),
        audio_ok(audio_lang).alias("audio_ok"),
        F.coalesce(F.length(title), F.lit(0)).alias("title_length"),
        description.isNotNull().alias("has_description"),
    )
    topical = text.with_keyword_topics(scored, title, description)
    out = topical.select(
        *[c for c in topical.columns if c not in ("topics", "top_score")],
        F.explode(F.array(F.struct("topics", "top_score"))).alias("__kw"))
    language_ok = F.col("language").isin(list(allowed_languages))
    cat_ok = category_ok(F.col("category_name"), allowed_categories, denied_categories)
    topic_ok = topics_ok(F.col("__kw.topics"), required_topics)
    return out.select(
        *[c for c in out.columns if c != "__kw"], F.col("__kw.topics").alias("topics"),
        F.col("__kw.top_score").alias("top_score"), F.size("__kw.topics").alias("topic_count"),
        language_ok.alias("language_ok"), cat_ok.alias("category_ok"), topic_ok.alias("topics_ok"),
        (language_ok & cat_ok & topic_ok & F.col("audio_ok") & F.col("titled")).alias("is_relevant"))


def snippet_fields(payload_col: Column) -> DataFrame:
    """Struct of the non-localized snippet fields the verdicts read."""
    return F.from_json(payload_col, "snippet STRUCT<title: STRING, description: STRING, categoryId: STRING, "
                                    "defaultAudioLanguage: STRING>")["snippet"]


def relevance_recheck(raw: DataFrame, source: str = "youtube") -> DataFrame:
    """Every stored video of ``source`` re-judged under the current rules."""
    rows = spread(raw.where(F.col("source") == source)).select(
        "id", "external_id", snippet_fields(F.col("payload")).alias("s"))
    judged = verdicts(rows, F.col("s.title"), F.col("s.description"), F.col("s.categoryId"),
                      F.col("s.defaultAudioLanguage"))
    return judged.select("id", "external_id", "language", "category_name", "language_ok", "category_ok",
                         "topics_ok", "audio_ok", "is_relevant")


def keyword_topics(raw: DataFrame, source: str = "youtube") -> DataFrame:
    """Lexicon topics of each stored video by falling weighted score."""
    rows = spread(raw.where(F.col("source") == source)).select(
        "id", "external_id", snippet_fields(F.col("payload")).alias("s"))
    return text.with_keyword_topics(rows, F.col("s.title"), F.col("s.description")).select(
        "id", "external_id", "topics", "top_score")


def filter_funnel(judged: DataFrame) -> DataFrame:
    """Total; language, category and topic failures among titled rows (a row
    may fail several); passed; pass percentage.  Untitled rows count only in
    the total; audio failures have no counter."""
    titled = F.col("titled")
    agg = judged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~titled).alias("untitled"),
        F.count_if(titled & ~F.col("language_ok")).alias("language_failed"),
        F.count_if(titled & ~F.col("category_ok")).alias("category_failed"),
        F.count_if(titled & ~F.col("topics_ok")).alias("topic_failed"),
        F.count_if(F.col("is_relevant")).alias("passed"))
    return funnel_pct(agg)


def funnel_pct(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "pass_pct",
        F.when(F.col("total") > 0, F.col("passed").cast("double") * 100.0 / F.col("total").cast("double"))
        .otherwise(F.lit(0.0)))
