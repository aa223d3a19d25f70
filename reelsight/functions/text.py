"""Text column functions: the English fallback detector, whole-word lexicon
flags, weighted keyword topics and link splitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight import rules

_WS_SPLIT = r"(?U)\s+"


def whitespace_tokens(text: Column) -> Column:
    """Tokens of a text split on runs of white space (empty tokens dropped)."""
    return F.filter(F.split(text, _WS_SPLIT), lambda t: t != "")


def english_by_stop_words(text: Column, stop_words: Sequence[str] = rules.ENGLISH_STOP_WORDS) -> Column:
    """``'en'`` when a lower-cased white-space token is a stop word, else ``'unknown'``."""
    tokens = whitespace_tokens(F.lower(F.coalesce(text, F.lit(""))))
    hit = F.exists(tokens, lambda t: t.isin(list(stop_words)))
    return F.when(hit, F.lit("en")).otherwise(F.lit("unknown"))


def _word_alternation(words: Sequence[str]) -> str:
    import re

    return "|".join(re.escape(w) for w in words)


def has_whole_word(text: Column, words: Sequence[str], ignore_case: bool) -> Column:
    """True when one of ``words`` occurs with no letter, digit or underscore on
    either side; NULL text gives false."""
    flags = "(?i)" if ignore_case else ""
    pattern = rf"{flags}(?<![\p{{L}}\p{{N}}_])(?:{_word_alternation(words)})(?![\p{{L}}\p{{N}}_])"
    return F.coalesce(text.rlike(pattern), F.lit(False))


def keyword_weight(keyword: str) -> int:
    """One word weighs 1; a phrase weighs 2 x its word count."""
    n = len(keyword.split())
    return 1 if n == 1 else 2 * n


def sql_string(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def topic_scores_sql(text_column: str, lexicon=rules.TOPIC_LEXICON) -> str:
    """SQL for an array of one integer score per lexicon topic: the summed
    weights of its keywords found as substrings of ``text_column``.  Built as
    one expression string so the rule set costs one round trip to the JVM."""
    per_topic = []
    for _, keywords in lexicon:
        terms = [f"IF(contains({text_column}, {sql_string(kw)}), {keyword_weight(kw)}, 0)"
                 for kw in dict.fromkeys(keywords)]
        per_topic.append("(" + " + ".join(terms) + ")")
    return "array(" + ", ".join(per_topic) + ")"


def ranked_topics_sql(scores_column: str, lexicon=rules.TOPIC_LEXICON) -> str:
    """SQL for ``struct(neg_score, ord, topic)`` of topics with score >= 1,
    sorted by falling score then lexicon order, without lambdas
    (``array_compact`` + ``sort_array`` on the struct order)."""
    entries = [
        f"IF({scores_column}[{i}] >= 1, named_struct('neg_score', -{scores_column}[{i}], 'ord', {i}, "
        f"'topic', {sql_string(topic)}), NULL)"
        for i, (topic, _) in enumerate(lexicon)
    ]
    return "sort_array(array_compact(array(" + ", ".join(entries) + ")))"


def lowered_title_text(title: Column, description: Column) -> Column:
    """``lower(title + ' ' + description)``, missing parts as ''."""
    return F.lower(F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(description, F.lit(""))))


def with_keyword_topics(df: DataFrame, title: Column, description: Column, lexicon=rules.TOPIC_LEXICON,
                        topics_col: str = "topics", score_col: str = "top_score") -> DataFrame:
    """Add the weighted keyword topics (by falling score, ties in lexicon
    order) and the top score (0 when none).

    The lower-cased text and the score array are their own columns: each is
    referenced many times below, so Spark computes them once per row instead
    of once per keyword."""
    staged = df.withColumn("__kw_text", lowered_title_text(title, description))
    scored = staged.withColumn("__kw_scores", F.expr(topic_scores_sql("__kw_text", lexicon)))
    ranked = scored.withColumn("__kw_ranked", F.expr(ranked_topics_sql("__kw_scores", lexicon)))
    r = F.col("__kw_ranked")
    return ranked.withColumn(topics_col, F.coalesce(r["topic"], F.array().cast("array<string>"))) \
        .withColumn(score_col, F.coalesce(-F.try_element_at(r, F.lit(1))["neg_score"], F.lit(0)).cast("int")) \
        .drop("__kw_text", "__kw_scores", "__kw_ranked")


def url_host(url: Column) -> Column:
    """Host of a link: scheme text removed, up to the first '/', then the first '?'."""
    bare = url
    for scheme in ("android-app://", "http://", "https://"):
        bare = F.replace(bare, F.lit(scheme), F.lit(""))
    return F.split_part(F.split_part(bare, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: Column) -> Column:
    """Path of a link after the host, without the leading '/', up to the first
    '?'; a fragment stays.  Without a '/', the text from the first '?' (so an
    empty path), or all of it when there is no '?'."""
    bare = F.replace(F.replace(url, F.lit("http://"), F.lit("")), F.lit("https://"), F.lit(""))
    slash = F.instr(bare, "/")
    qmark = F.instr(bare, "?")
    after = (
        F.when(slash > 0, F.substr(bare, slash + 1))
        .when(qmark > 0, F.substr(bare, qmark))
        .otherwise(bare)
    )
    return F.split_part(after, F.lit("?"), F.lit(1))


def url_parameter(url: Column, name: str) -> Column:
    """Value after the first ``name=`` up to the next '&'; NULL when absent or empty."""
    key = f"{name}="
    at = F.instr(url, key)
    value = F.split_part(F.substr(url, at + len(key)), F.lit("&"), F.lit(1))
    return F.when(at > 0, F.nullif(value, F.lit("")))
