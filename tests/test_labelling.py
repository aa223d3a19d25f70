"""Language labels and zero-shot topic scores."""

import pytest
from pyspark.sql import functions as F

from reelsight.plans import inference


def test_language_quality_on_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = inference.label_documents(docs)
    judged = docs.join(labels, "doc_id").where(
        F.col("lang").isNotNull() & (F.size(F.split(F.trim("text"), r"\s+")) >= 20))
    per_lang = {r["lang"]: r["acc"] for r in judged.groupBy("lang").agg(
        F.avg((F.col("language") == F.col("lang")).cast("double")).alias("acc")).collect()}
    overall = judged.agg(F.avg((F.col("language") == F.col("lang")).cast("double"))).first()[0]
    assert overall >= 0.85
    assert all(per_lang[lang] >= 0.80 for lang in ("en", "fr", "de", "es"))


def test_language_blank_and_stable(spark):
    df = spark.createDataFrame([(1, None), (2, "   "), (3, "the cat is on the mat and it was happy"),
                                (4, "the cat is on the mat and it was happy")], "doc_id long, text string")
    got = {r["doc_id"]: r["language"] for r in inference.label_documents(df).collect()}
    again = {r["doc_id"]: r["language"] for r in inference.label_documents(df.repartition(3)).collect()}
    assert got == again and got[1] == got[2] == "unknown" and got[3] == got[4] == "en"


def test_topic_scores_single_label_mode(spark):
    df = spark.createDataFrame([(1, "n8n workflow automation with python code"), (2, ""), (3, None)],
                               "id int, text string")
    rows = {r["id"]: r for r in inference.score_texts(df, "text").collect()}
    assert sum(rows[1]["scores"]) == pytest.approx(1.0)
    assert rows[1]["scores"] == sorted(rows[1]["scores"], reverse=True)
    assert set(rows[1]["detected_topics"]) <= set(rows[1]["labels"])
    assert all(s >= 0.3 for lbl, s in zip(rows[1]["labels"], rows[1]["scores"]) if lbl in rows[1]["detected_topics"])
    assert rows[2]["labels"] == [] and rows[3]["detected_topics"] == []
    # Scores do not depend on how the rows are partitioned.
    again = {r["id"]: r["scores"] for r in inference.score_texts(df.repartition(2), "text").collect()}
    assert again[1] == rows[1]["scores"]


def scored(spark, *texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [dict(zip(r.labels, r.scores)) | {"found": r.detected_topics}
            for r in inference.score_texts(df, "text").orderBy("id").collect()]


def test_topics_need_whole_words(spark):
    marathon, cloud, learning = scored(
        spark, "Training for a marathon", "Moving our shop to AWS", "Why deep-learning needs PyTorch")
    assert marathon["found"] == [] and cloud["found"] == ["Cloud Computing"]
    assert learning["found"][0] == "Machine Learning"


def test_rare_keywords_tell_more(spark):
    both = scored(spark, "python and kubernetes", *["python basics"] * 20)[0]
    assert both["Cloud Computing"] > both["Programming"] > both["N8N"]


def test_videos_are_classified_like_their_texts(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_content.parquet")
    rows = inference.classify_videos(raw).collect()
    assert len(rows) == raw.where("source = 'youtube'").count()
    for found in (r.ml_classification for r in rows):
        assert set(found.detected_topics) == {k for k, v in found.topic_scores.items() if v >= found.confidence_threshold}


def _word_counter():
    """A stand-in model made up for the test: the score of each label is its share of the text's words."""
    def score(texts):
        if any("broken" in t for t in texts):
            raise ValueError("this text can't be scored")
        return [[t.split().count(label) / len(t.split()) for label in ("x", "y")] for t in texts]

    return score


def test_a_text_that_fails_blanks_only_its_own_row(spark):
    texts = ["x x y", "broken", "y", "  ", None, "z broken z", "x"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    rows = inference.with_model_scores(df, "text", _word_counter, ("x", "y"), 0.5).orderBy("id").collect()
    assert [r.detected_topics for r in rows] == [["x"], [], ["y"], [], [], [], ["x"]]
    assert rows[0].scores == pytest.approx([2 / 3, 1 / 3]) and rows[1].labels == []
