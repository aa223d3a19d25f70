"""Topics learned from the words beside keywords."""

import random

import pytest
from pyspark.sql import functions as F

from reelsight.plans import inference, topic_model

# Made-up companions of each label's keyword. "None" texts are about neither.
COMPANIONS = {
    "Cloud Computing": ("kubernetes", "cluster pods region latency failover nodes ingress".split()),
    "Programming": ("python", "loops syntax compiler variable debug recursion snippet".split()),
    None: (None, "recipe guitar garden movie travel oven chorus".split()),
}
FILLER = "today we show how this works with a short video for everyone".split()


def made_up(draw, label, with_keyword):
    keyword, companions = COMPANIONS[label]
    words = draw.choices(FILLER, k=8) + draw.sample(companions, 3) + [keyword] * (with_keyword and keyword is not None)
    draw.shuffle(words)
    return " ".join(words)


def test_texts_without_keywords_are_labelled_by_their_other_words(spark):
    draw = random.Random(1)
    labels = list(COMPANIONS)
    texts = [(i, made_up(draw, label := draw.choice(labels), draw.random() < 0.5), label) for i in range(600)]
    held_out = [(i, made_up(draw, label := draw.choice(labels), False), label) for i in range(200)]
    schema = "id int, text string, label string"
    model = inference.train_topics(spark.createDataFrame(texts, schema), "text")
    test = spark.createDataFrame(held_out, schema)

    def share_right(scored):
        found = F.try_element_at("detected_topics", F.lit(1))
        return scored.agg(F.avg(found.eqNullSafe(F.col("label")).cast("int"))).first()[0]

    assert share_right(inference.with_learned_scores(test, "text", model)) > 0.95
    assert share_right(inference.score_texts(test, "text")) < 0.5


def test_learned_scores_of_odd_texts(spark):
    rows = [(1, "python loops"), (2, None), (3, "  "), (4, "!?"), (5, "python " * 5000)]
    texts = spark.createDataFrame(rows, "id int, text string")
    found = {r.id: r for r in inference.with_learned_scores(texts, "text", inference.train_topics(texts, "text")).collect()}
    assert found[1].detected_topics == ["Programming"] and found[5].detected_topics == ["Programming"]
    assert found[2].labels == found[3].scores == []
    assert all(0 <= sum(r.scores) <= 1 + 1e-9 for r in found.values())
    empty = texts.limit(0)
    assert inference.with_learned_scores(empty, "text", inference.train_topics(empty, "text")).collect() == []


def test_masked_text_has_no_keyword_letters(spark):
    rows = [("xaabab ab", ), ("", ), ("éab", )]
    masked = spark.createDataFrame(rows, "t string").select(topic_model.without_keywords(F.col("t"), ["aa", "ab", "bab"]))
    assert [r[0] for r in masked.collect()] == ["x        ", "", "é  "]


def test_lexicon_topics_are_learned(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.1/raw_content.parquet")
    found = topic_model.learned_topics(raw).cache()
    accuracy = topic_model.topic_accuracy(found).first()
    assert accuracy.videos > 2000 and accuracy.accuracy > 1.5 * accuracy.most_frequent_accuracy
    assert found.count() == raw.where("source = 'youtube'").select("external_id").distinct().count()
    assert found.where("predicted_topic is null").isEmpty()


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_predictions_come_from_training_topics(spark, data_dir, table):
    raw = spark.read.parquet(f"{data_dir}/{table}/raw_content.parquet")
    rows = topic_model.learned_topics(raw).collect()
    assert {r.predicted_topic for r in rows} <= {r.topic for r in rows if r.split == "train"}
    untaught = topic_model.learned_topics(raw, test_from="2000-01-01").collect()
    assert untaught and all(r.predicted_topic is None and r.split == "test" for r in untaught)
