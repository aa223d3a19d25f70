import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelsight.llm import collocations as module
from reelsight.llm.collocations import collocations, frequent_phrases
from tests.llm.conftest import ODD_TEXTS

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def counted(rows):
    """Every phrase of up to four words counted one by one, per language."""
    found, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                found[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return found, totals


def ranked(rows, least, top):
    expected = []
    found, totals = counted(rows)
    for lang, counts in found.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in phrases.items():
            joined = f" {' '.join(phrase)} "
            if any(len(p) > len(phrase) and joined in f" {' '.join(p)} " and 100 * b >= 80 * a for p, b in phrases.items()):
                continue
            score, k = min((2000000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        expected += [(lang, i, phrase.decode(), -a, left, right, totals[lang], -score)
                     for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(expected)


@pytest.fixture(scope="module")
def texts():
    """Made-up sentences with favourite word pairs, punctuation and odd texts, in three languages."""
    draw = random.Random(11)
    words = ["the", "Sea", "é", "of", "tall", "ship", "x|y", "\x1c", "New", "York", "ñandú"]
    rows = [(text, draw.choice(["en", None])) for text in ODD_TEXTS]
    for i in range(400):
        parts = []
        for _ in range(draw.randrange(1, 40)):
            parts += draw.choice([[draw.choice(words)], ["tall", "ship"], ["new", "York", "times"], ["go go go go"]])
            parts[-1] += draw.choice([""] * 9 + list(".,;:!?\n\r\x0b\t"))
        rows.append((draw.choice([" ", "  "]).join(parts), ["en", "en", "fr", None][i % 4]))
    return rows + rows[-20:]


@pytest.fixture
def documents(spark, texts):
    return spark.createDataFrame([(i // 2, text, lang, 1) for i, (text, lang) in enumerate(texts)],
                                 "doc_id long, text string, lang string, n int")


def test_ranking_equals_full_counts(documents, texts):
    found = sorted(map(tuple, collocations(documents, least=15, top=25).collect()))
    assert found == ranked(texts, 15, 25)
    assert len(found) > 40


def test_counts_stay_exact_in_small_blocks_and_with_a_full_filter(documents, texts, monkeypatch):
    monkeypatch.setattr(module, "_frequent_hashes", lambda *_: np.full(module.FILTER_BITS // 8, 255, np.uint8))
    phrases, words = frequent_phrases(documents, least=15, block_bytes=500)
    counts, totals = counted(texts)
    expected = {(lang, " ".join(p)): n for lang, c in counts.items() for p, n in c.items() if n >= 15}
    assert {(r.lang, r.phrase): r.n for r in phrases.collect()} == expected
    assert {r.lang: r.n for r in words.collect()} == totals


def test_hashes_are_counted_in_few_rows():
    words = module._words_of("en", [" ".join(f"w{i % 30000}" for i in range(50000)).encode()])
    rows = words.hash_counts()
    assert rows.num_rows <= module.FILTER_BITS // module.PART_BITS
    counts = dict(zip(*(np.concatenate(rows[name].to_numpy(zero_copy_only=False)) for name in ("hashes", "counts"))))
    assert counts == {h: 2 if i < 20000 else 1 for i, h in enumerate(words.hashes.view(np.int64))}


@pytest.fixture
def blocks(spark):
    """40 blocks in as many partitions, all with 50 frequent words and each with 10 of its own."""
    texts = [(" ".join([f"w{i}" for i in range(50)] * 3 + [f"own{block}x{i}" for i in range(10)]),) for block in range(40)]
    documents = spark.createDataFrame(texts, "text string").repartition(40).selectExpr("'en' as lang", "cast(text as binary) as text")
    everything = np.full(module.FILTER_BITS // 8, 255, np.uint8)
    return module._keep(documents, lambda batches: module._read_texts(batches, 100), everything)


def test_rows_of_the_count_do_not_grow_with_the_partitions(spark, blocks):
    assert module._task_counts(blocks, 10_000).count() <= 50 * spark.sparkContext.defaultParallelism + 400


@pytest.mark.parametrize("together", [1, 70, 150, 10_000])
def test_counts_stay_exact_where_few_phrases_are_held(blocks, together):
    expected = {f"w{i}": 120 for i in range(50)} | {f"own{block}x{i}": 1 for block in range(40) for i in range(10)}
    assert {r.phrase: r.n for r in module._phrase_counts(blocks, together).collect()} == expected


def test_no_documents_give_no_phrases(documents):
    assert collocations(documents.limit(0)).collect() == []
