"""Labelling at scale: language of a text column and zero-shot topic scores.

Both run as native column expressions inside Spark tasks, so they scale with
partitions and keep whole-stage code generation:

* the language detector scores each candidate language by its stop words
  (whole white-space tokens, looked up in a hash set) and its characteristic
  letter sequences (counted over the whole text), and picks the best;
* the topic scorer finds each label's keywords as whole words, weighs them by
  their rarity among all texts, and turns the evidence into a softmax over the candidate labels (single-label mode: the scores sum to 1), then
  keeps the labels at or above the threshold;
* the learned scorer starts from these keywords and learns which other words
  tell a topic (:mod:`reelsight.plans.topic_model`).  Stored results name it in ``model_used``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight import rules
from reelsight.functions import text
from reelsight.functions.text import sql_string
from reelsight.plans import topic_model
from reelsight.sources.tables import spread

# Frequent function words per language (public stop-word knowledge).
STOP_WORDS = {
    "en": ("the", "and", "of", "to", "a", "in", "is", "it", "that", "for", "on", "with", "as", "was", "by",
           "at", "or", "this", "be", "are", "from", "an", "not", "but", "have", "has", "you", "we", "they"),
    "fr": ("le", "la", "les", "des", "du", "un", "une", "et", "est", "que", "qui", "dans", "pour", "pas",
           "sur", "au", "aux", "ce", "il", "elle", "ne", "se", "avec", "par", "plus", "mais", "ou", "nous", "vous"),
    "de": ("der", "die", "das", "und", "ist", "nicht", "ein", "eine", "zu", "den", "dem", "des", "mit", "sich",
           "von", "auf", "für", "im", "es", "auch", "als", "wie", "bei", "aus", "nach", "wird", "sind", "dass",
           "oder", "ich", "sie", "wir"),
    "es": ("el", "los", "las", "del", "y", "que", "un", "una", "es", "por", "para", "con", "no", "se", "su",
           "al", "lo", "como", "más", "pero", "sus", "este", "esta", "entre", "cuando", "muy", "sin", "sobre",
           "también", "hay", "donde", "desde", "todo", "nos"),
}

# Letter sequences typical of each language (accents and spelling patterns).
SIGNATURES = {
    "en": ("th", "wh", "ing", "tion"),
    "fr": ("é", "è", "ê", "ç", "eau", "aux", "oi", "ou"),
    "de": ("ä", "ö", "ü", "ß", "sch", "ung", "ch", "ei"),
    "es": ("ñ", "á", "í", "ó", "ú", "ción", "ll", "os"),
}


def _occurrences_sql(column: str, needle: str) -> str:
    return f"((length({column}) - length(replace({column}, {sql_string(needle)}, ''))) / {len(needle)})"


def _language_scores_sql(tokens: str, lowered: str, languages: Sequence[str], signature_weight: float) -> str:
    entries = []
    for lang in languages:
        words = ", ".join(sql_string(w) for w in STOP_WORDS[lang])
        sig = " + ".join(_occurrences_sql(lowered, x) for x in SIGNATURES[lang])
        score = f"(size(filter({tokens}, t -> t IN ({words}))) + {signature_weight} * ({sig}))"
        entries.append(f"named_struct('score', CAST({score} AS DOUBLE), 'lang', {sql_string(lang)})")
    return "array_max(array(" + ", ".join(entries) + "))"


def with_language(df: DataFrame, text_col: Column, out: str = "language",
                  languages: Sequence[str] = ("en", "fr", "de", "es"), signature_weight: float = 0.25) -> DataFrame:
    """Add the ISO 639-1 code of the best-scoring language, ``unknown`` when
    the text is NULL, blank or has no evidence.  Deterministic for equal
    texts, whatever the partitioning."""
    staged = df.withColumn("__lang_low", F.lower(F.coalesce(text_col, F.lit("")))).withColumn(
        "__lang_tokens", text.whitespace_tokens(F.regexp_replace(F.col("__lang_low"), r"[^\p{L}\s'-]", " ")))
    best = staged.withColumn("__lang_best", F.expr(
        _language_scores_sql("__lang_tokens", "__lang_low", languages, signature_weight)))
    label = (F.when(F.trim(F.col("__lang_low")) == "", F.lit("unknown"))
             .when(F.col("__lang_best.score") <= 0, F.lit("unknown"))
             .otherwise(F.col("__lang_best.lang")))
    return best.withColumn(out, label).drop("__lang_low", "__lang_tokens", "__lang_best")


def label_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    return with_language(spread(docs).select(id_col, text_col), F.col(text_col)).select(id_col, "language")


# --- zero-shot topic scores ---------------------------------------------------------

LEARNED_SCORER = "keyword-seeded-bayes-v1"
# Evidence of a keyword that every text has. Alone, it lifts one label of ten above a score of 0.3.
LEAST_WEIGHT = 1.5


def _words(value: str) -> str:
    """Lower-cased words with one space around each, so that whole words and phrases are found as substrings."""
    return " " + " ".join(re.findall(r"[^\W_]+", value.lower())) + " "


def _words_sql(column: str) -> str:
    return f"concat(' ', regexp_replace(lower(coalesce({column}, '')), '[^\\\\p{{L}}\\\\p{{N}}]+', ' '), ' ')"


def _label_keywords(label: str) -> list[str]:
    """The lexicon's keywords for a label and the label itself, as words."""
    return list(dict.fromkeys(map(_words, (label, *dict(rules.TOPIC_LEXICON).get(label, ())))))


def keyword_weights(df: DataFrame, text_col: str, labels: Sequence[str] = rules.CLASSIFIER_LABELS) -> dict[str, float]:
    """Weight of each keyword of the labels: the rarer it is among the texts, the more it tells.

    One aggregate over all texts; the result has one number per keyword."""
    keywords = sorted({keyword for label in labels for keyword in _label_keywords(label)})
    texts = df.select(F.expr(_words_sql(text_col)).alias("words"))
    found = texts.agg(F.count("*"), *[F.count_if(F.contains("words", F.lit(k))) for k in keywords]).first()
    return {k: LEAST_WEIGHT + math.log((1 + found[0]) / (1 + n)) for k, n in zip(keywords, found[1:])}


def _keyword_evidence_sql(weights: dict[str, float], labels: Sequence[str]) -> str:
    """SQL for the summed weights of each label's keywords in ``__words``."""
    evidence = []
    for label in labels:
        terms = [f"if(contains(__words, {sql_string(k)}), {weights[k]}D, 0D)" for k in _label_keywords(label)]
        evidence.append(" + ".join(terms))
    return f"array({', '.join(evidence)})"


def with_topic_scores(df: DataFrame, text_col: str, weights: dict[str, float],
                      labels: Sequence[str] = rules.CLASSIFIER_LABELS,
                      threshold: float = rules.CLASSIFIER_THRESHOLD) -> DataFrame:
    """Add ``labels, scores, detected_topics, sample``: every candidate label
    with a softmax score of the weights of its keywords in the text (labels by
    falling score), the labels at or above ``threshold``, and the first 100
    characters of the text.  Blank text gives empty arrays."""
    scored = (df.withColumn("__words", F.expr(_words_sql(text_col)))
              .withColumn("__ev", F.expr(_keyword_evidence_sql(weights, labels)))
              .withColumn("__ev", F.expr("transform(__ev, e -> exp(e - array_max(__ev)))"))
              .withColumn("__ev", F.expr("transform(__ev, e -> e / aggregate(__ev, 0D, (a, b) -> a + b))")))
    return _ranked(scored, df.columns, text_col, labels, threshold)


def _ranked(scored: DataFrame, columns: Sequence[str], text_col: str, labels: Sequence[str], threshold: float) -> DataFrame:
    """``columns`` with the scores in ``__ev`` as ``labels, scores, detected_topics, sample``."""
    entries = [f"named_struct('neg', -__ev[{i}], 'ord', {i}, 'label', {sql_string(label)}, 'score', __ev[{i}])"
               for i, label in enumerate(labels)]
    scored = (scored.withColumn("__sorted", F.expr(f"sort_array(array({', '.join(entries)}))")))
    text_value = F.coalesce(text_col, F.lit(""))
    found = F.when(F.trim(text_value) == "", F.array().cast(scored.schema["__sorted"].dataType)).otherwise(F.col("__sorted"))
    return scored.withColumn("__sorted", found).select(
        *columns, F.col("__sorted.label").alias("labels"), F.col("__sorted.score").alias("scores"),
        F.filter("__sorted", lambda p: p["score"] >= threshold)["label"].alias("detected_topics"),
        F.substring(text_value, 1, 100).alias("sample"))


def score_texts(df: DataFrame, text_col: str, labels: Sequence[str] = rules.CLASSIFIER_LABELS,
                threshold: float = rules.CLASSIFIER_THRESHOLD) -> DataFrame:
    """:func:`with_topic_scores` with keyword weights from the texts themselves."""
    return with_topic_scores(df, text_col, keyword_weights(df, text_col, labels), labels, threshold)


def train_topics(df: DataFrame, text_col: str, labels: Sequence[str] = rules.CLASSIFIER_LABELS) -> topic_model.TopicModel:
    """Learn the labels from all texts. Texts with keywords of a label are its first examples."""
    weights = keyword_weights(df, text_col, labels)
    texts = df.select(F.col(text_col), F.expr(_words_sql(text_col)).alias("__words"))
    return topic_model.train(texts, text_col, F.expr(_keyword_evidence_sql(weights, labels)), labels)


def with_learned_scores(df: DataFrame, text_col: str, model: topic_model.TopicModel,
                        threshold: float = rules.CLASSIFIER_THRESHOLD) -> DataFrame:
    """Like :func:`with_topic_scores`, by all words of the text. What the scores lack to 1 is the chance of no label."""
    texts = df.withColumn("__slots", topic_model.word_slots(F.col(text_col)))
    scored = texts.withColumn("__ev", topic_model.topic_shares(texts, model, "__slots"))
    return _ranked(scored, df.columns, text_col, model.topics[:-1], threshold)


def classify_videos(raw: DataFrame, labels: Sequence[str] = rules.CLASSIFIER_LABELS,
                    threshold: float = rules.CLASSIFIER_THRESHOLD, source: str = "youtube") -> DataFrame:
    """Score each stored video's title + ' ' + description and attach
    ``ml_classification`` (topics above the threshold, the label->score map,
    the scorer name and the threshold)."""
    sn = F.from_json("payload", "snippet STRUCT<title: STRING, description: STRING>")["snippet"]
    rows = spread(raw.where(F.col("source") == source)).select("id", "external_id", sn.alias("s"))
    joined = F.concat(F.coalesce(F.col("s.title"), F.lit("")), F.lit(" "), F.coalesce(F.col("s.description"), F.lit("")))
    texts = rows.select("id", "external_id", joined.alias("text"))
    scored = with_learned_scores(texts, "text", train_topics(texts, "text", labels), threshold)
    return scored.select("id", "external_id", F.struct(
        F.col("detected_topics"),
        F.map_from_arrays(F.col("labels"), F.col("scores")).alias("topic_scores"),
        F.lit(LEARNED_SCORER).alias("model_used"),
        F.lit(float(threshold)).alias("confidence_threshold")).alias("ml_classification"))


# --- pluggable model scoring ------------------------------------------------------------

def with_model_scores(df: DataFrame, text_col: str, make_scorer, labels: Sequence[str] = rules.CLASSIFIER_LABELS,
                      threshold: float = rules.CLASSIFIER_THRESHOLD) -> DataFrame:
    """Score a text column with an external model, in Arrow batches.

    ``make_scorer()`` is called once per task (so a model is loaded once per
    task, not per row) and returns a function mapping a list of texts to a
    list of per-label score lists (in ``labels`` order).  Adds ``labels,
    scores, detected_topics`` like :func:`with_topic_scores`; blank text gives
    empty arrays and a text whose scoring raises gets empty arrays too."""
    import pandas as pd
    from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

    out_schema = StructType(df.schema.fields + [
        StructField("labels", ArrayType(StringType())), StructField("scores", ArrayType(DoubleType())),
        StructField("detected_topics", ArrayType(StringType()))])
    names = list(labels)

    def score_batches(batches):
        scorer = make_scorer()

        def scores_of(texts: list[str]) -> list:
            """Scores per text. When a batch fails, its halves are tried, so that only the faulty texts have none."""
            try:
                return list(scorer(texts)) if texts else []
            except Exception:
                middle = len(texts) // 2
                return scores_of(texts[:middle]) + scores_of(texts[middle:]) if middle else [None]

        for pdf in batches:
            texts = pdf[text_col].fillna("").astype(str).tolist()
            blank = [not t.strip() for t in texts]
            it = iter(scores_of([t for t, b in zip(texts, blank) if not b]))
            lab, sco, det = [], [], []
            for b in blank:
                row = None if b else next(it)
                if row is None:
                    lab.append([]), sco.append([]), det.append([])
                    continue
                pairs = sorted(zip(names, (float(x) for x in row)), key=lambda p: (-p[1], names.index(p[0])))
                lab.append([p[0] for p in pairs])
                sco.append([p[1] for p in pairs])
                det.append([p[0] for p in pairs if p[1] >= threshold])
            yield pdf.assign(labels=pd.Series(lab, dtype=object), scores=pd.Series(sco, dtype=object),
                             detected_topics=pd.Series(det, dtype=object))

    return df.mapInPandas(score_batches, out_schema)
