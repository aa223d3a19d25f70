import random

import numpy as np
from pyspark.sql import functions as F

from reelsight.llm.periodic_runs import RunFinder, periodic_runs
from reelsight.llm.queries import run_digest
from reelsight.llm.recompression import Grammar
from tests.llm.conftest import ODD_TEXTS


def runs_by_trial(words):
    """Every period tried at every place; a stretch counts with its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(draw, size):
    words = []
    while len(words) < size:
        phrase = [draw.randrange(draw.choice([1, 2, 3, 20])) for _ in range(draw.randrange(1, 6))]
        words += (phrase * draw.randrange(1, 9))[:draw.randrange(1, 40)]
    return words


def test_runs_equal_those_found_by_trial():
    draw = random.Random(3)
    for _ in range(300):
        documents = [repetitive(draw, draw.choice([0, 5, 30, 80])) for _ in range(draw.randrange(1, 6))]
        rows = RunFinder([np.array(words, dtype=np.int64) for words in documents]).runs().tolist()
        assert rows == [[i, *run] for i, words in enumerate(documents) for run in runs_by_trial(words)]


def test_words_that_come_back_only_in_the_next_document_are_no_run():
    """The last word of one document comes back every ten words in the one behind it, as do some words there."""
    first, second = np.arange(50), np.arange(100, 145)
    first[3] = first[20]
    first[49] = second[[8, 18, 28]] = 200
    for place in (1, 3, 7):
        second[[place, place + 10, place + 20]] = 201 + place
    assert RunFinder([first, second]).runs().tolist() == []


def test_common_stretches_on_the_grammar():
    draw = random.Random(5)
    text = np.array([-1, *repetitive(draw, 400), -2])
    grammar = Grammar(text)
    a, b = (np.array([draw.randrange(1, len(text) - 1) for _ in range(2000)]) for _ in range(2))
    a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
    for back, found in ((False, grammar.common(a, b)), (True, grammar.common(a, b, back=True))):
        for i, j, n in zip(a, b, found):
            left, right = (text[i - n:i], text[j - n:j]) if back else (text[i:i + n], text[j:j + n])
            assert (left == right).all()
            assert text[i - n - 1] != text[j - n - 1] if back else text[i + n] != text[j + n]


def test_collapsed_text_keeps_the_first_period(make_documents):
    rows = [(1, "x " + "ab  cd\n" * 5 + "y", "s"), (2, "z " * 5, "s"), (3, "z " * 6, "s"), (3, "z " * 6, "s")]
    found = make_documents(rows).select("doc_id", periodic_runs(F.col("text")).alias("_")).collect()
    assert [(r["doc_id"], [tuple(run) for run in r["_"].runs], r["_"].collapsed) for r in found] == [
        (1, [(1, 10, 2)], "x ab cd y"), (2, [], "z z z z z"), (3, [(0, 6, 1)], "z"), (3, [(0, 6, 1)], "z")]


def test_digest_of_odd_texts(make_documents):
    rows = [(i, text, None) for i, text in enumerate(ODD_TEXTS)] + [(None, "a b " * 30, "s")]
    found = {r.doc_id: r for r in run_digest(make_documents(rows)).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(ODD_TEXTS):
        runs = runs_by_trial((text or "").encode().split())
        assert found[i].n_runs == len(runs)
        assert found[i].start == (runs[0][0] if runs else None)
        assert found[i].runs_sha256 and found[i].collapsed_sha256
    assert (found[None].length, found[None].period, found[None].exponent_milli) == (60, 2, 30000)
    assert run_digest(make_documents([])).count() == 0
