"""Topics learned from texts: naive Bayes, refined by expectation-maximisation.

Keywords label some texts. The words beside these keywords then tell the topic
of texts that hold no keyword, and those texts add their words in turn:

1. Spark adds up how often each word stands in texts of each topic. A text
   with several topics counts for each in part.
2. The model guesses the topics of the texts without keywords, which count with
   a lower weight in the next round. Texts with keywords keep their topics.

Words are hashed to a fixed number of slots, so the model's size does not grow
with the texts. ``OTHER`` is the topic of texts that are about none of the labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight import rules
from reelsight.functions import text as text_functions
from reelsight.session import stored

SLOTS = 1 << 17
OTHER = "other"
SMOOTHING = 0.1


class TopicModel(NamedTuple):
    """Log chances of each topic before any word, and of each word slot in texts of each topic."""

    topics: tuple[str, ...]
    before: np.ndarray
    words: np.ndarray

    def shares(self, slots: list[int]) -> np.ndarray:
        """Chance of each topic for a text with these words."""
        score = self.before + self.words[slots].sum(axis=0)
        chance = np.exp(score - score.max())
        return chance / chance.sum()


def word_slots(text: Column) -> Column:
    """Slots of the distinct words of a text: runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.array_sort(F.array_distinct(F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(SLOTS)).cast("int"))))


def fit(examples: DataFrame, topics: Sequence[str]) -> TopicModel:
    """Count words and texts by topic. ``examples`` has ``slots`` and ``shares``, one number per topic."""
    added = [F.sum(F.col("shares")[i]) for i in range(len(topics))]
    texts = np.array(examples.agg(*added).first(), dtype=float)
    counts = examples.select("shares", F.explode("slots").alias("slot")).groupBy("slot").agg(*added).toPandas()
    words = np.full((SLOTS, len(topics)), SMOOTHING)
    words[counts["slot"]] += counts.iloc[:, 1:].to_numpy(dtype=float)
    seen = max(len(counts), 1)
    totals = words[counts["slot"]].sum(axis=0) if len(counts) else np.ones(len(topics))
    texts = np.nan_to_num(texts)
    # A topic that no text has stays impossible.
    with np.errstate(divide="ignore"):
        before = np.log(texts / max(texts.sum(), 1e-300)) if texts.any() else np.zeros(len(topics))
    return TopicModel(tuple(topics), before, np.log(words / np.maximum(totals, SMOOTHING * seen)).astype(np.float32))


def topic_shares(examples: DataFrame, model: TopicModel, slots: str = "slots") -> Column:
    """Chance of each of the model's topics for every text, as an array."""
    shared = examples.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def judge(lists: pa.Array) -> pa.Array:
        return pa.array([shared.value.shares(words) for words in lists.to_pylist()], pa.list_(pa.float64()))

    return judge(F.col(slots))


def train(texts: DataFrame, text_col: str, seeds: Column, labels: Sequence[str], rounds: int = 4,
          unlabelled_weight: float = 0.3) -> TopicModel:
    """Learn ``labels`` and ``OTHER`` from all texts. ``seeds`` has the evidence for each label, all 0 where there is none."""
    total = F.aggregate("seeds", F.lit(0.0), lambda a, b: a + b)
    known = F.when(total > 0, F.concat(F.transform("seeds", lambda s: s / total), F.array(F.lit(0.0))))
    examples = stored(texts.select(word_slots(F.col(text_col)).alias("slots"), seeds.alias("seeds"))
                      .select("slots", known.alias("known")), "topic-texts")
    topics = [*labels, OTHER]
    guess = F.array(*[F.lit(0.0)] * len(labels), F.lit(1.0))
    for _ in range(rounds):
        weighted = F.transform(guess, lambda share: share * unlabelled_weight)
        model = fit(examples.select("slots", F.coalesce("known", weighted).alias("shares")), topics)
        guess = topic_shares(examples, model)
    return model


# --- topics of videos that the lexicon misses -----------------------------------------------

def without_keywords(text: Column, keywords: Sequence[str]) -> Column:
    """The text with a space for every character that lies in a keyword. Keywords may overlap."""
    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        masked = []
        for value in texts.to_pylist():
            letters = list(value)
            for keyword in keywords:
                at = value.find(keyword)
                while at >= 0:
                    letters[at:at + len(keyword)] = " " * len(keyword)
                    at = value.find(keyword, at + 1)
            masked.append("".join(letters))
        return pa.array(masked, pa.string())

    return mask(text)


def learned_topics(raw: DataFrame, test_from: str = "2026-11-01 00:00:00", source: str = "youtube") -> DataFrame:
    """Per video its lexicon topic, and the topic that its other words suggest (``predicted_topic``).

    Only videos stored before ``test_from`` teach. Keywords are removed from all texts first, so
    the prediction rests on what stands beside them.
    """
    snippet = F.from_json("payload", "snippet STRUCT<title: STRING, description: STRING>")["snippet"]
    first = (raw.where(F.col("source") == source).groupBy("external_id")
             .agg(F.min_by(F.struct("fetched_at", "payload"), "id").alias("_")).select("external_id", "_.*"))
    videos = first.select("external_id", snippet.alias("s"),
                          F.when(F.col("fetched_at") < F.lit(test_from).cast("timestamp"), "train").otherwise("test").alias("split"))
    keywords = sorted({keyword for _, words in rules.TOPIC_LEXICON for keyword in words})
    text = text_functions.lowered_title_text(F.col("s.title"), F.col("s.description"))
    labelled = text_functions.with_keyword_topics(videos, F.col("s.title"), F.col("s.description")).select(
        "external_id", "split", F.try_element_at("topics", F.lit(1)).alias("topic"),
        word_slots(without_keywords(text, keywords)).alias("slots"))
    labelled = stored(labelled, "topic-videos")

    topics = [topic for topic, _ in rules.TOPIC_LEXICON]
    shares = F.array(*[F.when(F.col("topic") == topic, 1.0).otherwise(0.0) for topic in topics])
    known = labelled.where("split = 'train' and topic is not null")
    if known.isEmpty():
        predicted = F.lit(None).cast("string")
    else:
        judged = topic_shares(labelled, fit(known.select("slots", shares.alias("shares")), topics))
        predicted = F.element_at(F.array(*map(F.lit, topics)), F.array_position(judged, F.array_max(judged)).cast("int"))
    return labelled.select("external_id", "split", "topic", predicted.alias("predicted_topic"))


def topic_accuracy(predictions: DataFrame) -> DataFrame:
    """Share of test videos with a topic that is predicted, beside the share of the topic most frequent in training."""
    known = predictions.where("topic is not null")
    usual = known.where("split = 'train'").groupBy("topic").count().orderBy(F.desc("count"), "topic").first()
    return known.where("split = 'test'").agg(
        F.count("*").alias("videos"), F.avg((F.col("topic") == F.col("predicted_topic")).cast("int")).alias("accuracy"),
        F.avg((F.col("topic") == F.lit(usual.topic if usual else None)).cast("int")).alias("most_frequent_accuracy"))
