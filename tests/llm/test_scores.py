import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsight.llm.quality_ranker import UNTRAINED, fit_preferences, quality_score, text_shape, train_ranker
from reelsight.llm.toxicity import fit_ftrl, toxicity_score, train_toxicity, word_patterns
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def labelled(make_documents, prose, spark):
    """Made-up texts: shouted ones are bad, ones with an invented insult are toxic; odd texts follow."""
    rows, labels = [], []
    for i in range(300):
        text, bad, toxic = prose(i), i % 4 == 0, i % 5 == 0
        text = text + " you glorp" * 2 if toxic else text
        rows.append((i, text.upper() + "!! ### $$$" if bad else text, "s"))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(1000 + i, text, None) for i, text in enumerate(ODD_TEXTS)] + [(None, "x", "s"), (1, rows[1][1], "s")]
    labels += [(None, 1, 0), (5000, None, None), (1, 1, 0)]
    return make_documents(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("train, score, label", [(train_ranker, quality_score, "quality"),
                                                 (train_toxicity, toxicity_score, "toxic")])
def test_held_out_accuracy(labelled, train, score, label):
    documents, labels = labelled
    model = train(documents, labels.where("doc_id % 3 <> 1"), label)
    scored = documents.select("doc_id", score(model).alias("score"))
    assert scored.count() == documents.count()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    judged = scored.join(labels.where("doc_id % 3 = 1").distinct(), "doc_id").select(
        F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("int"))).first()[0]
    assert judged > 0.95


def test_without_labels_of_both_kinds(labelled):
    documents, labels = labelled
    assert train_ranker(documents, labels.where("quality = 1")) is UNTRAINED
    assert train_ranker(documents.limit(0), labels) is UNTRAINED
    neutral = documents.select(quality_score(UNTRAINED).alias("s")).distinct().collect()
    assert [r.s for r in neutral] == [0.5]
    calm = train_toxicity(documents, labels.where("toxic = 0"))
    assert documents.where(toxicity_score(calm) >= 0.5).count() == 0


def test_strengths_follow_preferences():
    random = np.random.default_rng(0)
    shapes = random.normal(size=(400, 13))
    strength = shapes[:, 2] - 2 * shapes[:, 5]
    model = fit_preferences(shapes, (strength > np.quantile(strength, 0.3)).astype(int))
    assert ((model.scores(shapes) >= 0.5) == (strength > np.quantile(strength, 0.3))).mean() > 0.97


def test_ftrl_keeps_few_weights():
    texts = [np.unique(word_patterns(f"w{i} w{i * 7} {'glorp' if i % 3 == 0 else 'fine'} end")) for i in range(600)]
    toxic = np.array([float(i % 3 == 0) for i in range(600)])
    model = fit_ftrl(texts, toxic)
    assert 0 < len(model.weights) < 40
    assert model.score(word_patterns("Glorp!"), model.table()) > model.score(word_patterns("fine"), model.table())


def test_text_shape_is_bounded():
    assert all(np.isfinite(text_shape(t)).all() and len(text_shape(t)) == 13 for t in ODD_TEXTS)
