import random
import re
from collections import Counter

import pytest

from reelsight.llm.line_rules import apply_line_rules
from reelsight.llm.mixing import document_sizes, mix, plan_mix, source_targets, with_copies
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    counts, covered = Counter(zip(*[words[k:] for k in range(5)])), set()
    for i in range(len(words) - 4):
        if counts[tuple(words[i:i + 5])] > 1:
            covered.update(range(i, i + 5))
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_measures_by_brute_force(make_documents):
    draw = random.Random(2)
    texts = ODD_TEXTS + ["".join(draw.choice("aab  \n#") for _ in range(draw.randrange(200))) for _ in range(150)]
    found = apply_line_rules(make_documents([(i, t, "s" if i % 2 else None) for i, t in enumerate(texts)])).collect()
    assert len(found) == len(texts)
    for r in found:
        expected = measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])


def test_documents_made_of_frequent_lines_are_rejected(make_documents, prose):
    menu = "Home About us Contact page 1\nAll rights reserved by this site 2020"
    rows = [(i, f"{menu}\nonly {i} here", "a") for i in range(8)]
    rows += [(10 + i, f"{menu}\n{prose(i, 60)}", "a") for i in range(5)]
    rows += [(20, f"{menu}\nonly here", "b"), (21, prose(1, 50), "a")]
    rows += [(30 + i, prose(77, 50), "a") for i in range(9)]
    kept = {r.doc_id: r.kept for r in apply_line_rules(make_documents(rows + rows[:1]), max_texts=5).collect()}
    assert not any(kept[i] for i in range(8)) and all(kept[i] for i in kept if i >= 10)


def test_texts_are_returned_without_frequent_lines(make_documents, prose):
    """Lines that differ only in digits, case and spaces are one; every other line stays as it is."""
    menus = [f"  HOME  About page {i}\n\n" if i % 2 else f"home about\tPage {i}\n\n" for i in range(10)]
    rows = [(i, f"{menu}{prose(i, 30)}\n {i} \n", "a") for i, menu in enumerate(menus)]
    rows += [(20, f"{menus[0]}x", "b"), (21, None, "a"), (22, "", None), (23, "\n\n", "a")]
    found = {r.doc_id: r.text_left for r in apply_line_rules(make_documents(rows)).collect()}
    assert found == {**{i: f"\n{prose(i, 30)}\n" for i in range(10)}, 20: f"{menus[0]}x", 21: "", 22: "", 23: "\n\n"}


def test_line_limit_follows_the_size_of_the_host(make_documents, prose):
    """A line that all pages of a small host share goes; one in a hundredth of a large host's texts stays."""
    menu = "Home About us Contact page 1 All rights reserved by this site"
    rows = [(i, f"{menu}\nonly {i} here", None if i % 2 else "small") for i in range(40)]
    rows += [(100 + i, f"{menu}\nonly {i} here" if i < 8 else prose(i, 12), "large") for i in range(800)]
    found = {r.doc_id: (r.kept, r.share_left) for r in apply_line_rules(make_documents(rows)).collect()}
    assert len(found) == len(rows)
    assert all(not found[i][0] and found[i][1] < 0.5 for i in range(40))
    assert all(found[i][1] == 1 for i in range(100, 900))


def test_targets_by_filling_step_by_step(spark):
    draw = random.Random(4)
    for count in (1, 2, 3, 7, 20):
        sizes = {None if i == 0 and count > 2 else f"s{i:02}": draw.choice([0, 1, 10, 500, 100000]) for i in range(count)}
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
        open_, target = set(order), {s: 0.0 for s in order}
        while open_:
            left = 1.5 * sum(sizes.values()) - sum(target[s] for s in order if s not in open_)
            level = left / sum(weight[s] for s in open_)
            full = {s for s in open_ if level * weight[s] >= 2 * sizes[s]}
            target.update({s: 2.0 * sizes[s] if s in full else level * weight[s] for s in open_})
            if not full:
                break
            open_ -= full
        found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r.source: r.target for r in found} == pytest.approx(target)


def test_mix_comes_near_its_targets(make_documents, prose):
    rows = [(i, prose(i, 5 + i % 50), ("a", "b", None)[i % 3 if i % 2 else 0]) for i in range(600)]
    rows += [(1000 + i, t, "odd") for i, t in enumerate(ODD_TEXTS)]
    documents = make_documents(rows)
    sizes = document_sizes(documents)
    plan = plan_mix(sizes)
    taken = Counter()
    for r in with_copies(sizes, plan).collect():
        assert r.copies <= 2
        taken[r.source] += r.copies * r.size
    for r in plan.where("source_size > 1000 or source is null").collect():
        assert taken[r.source] == pytest.approx(r.target, rel=0.03)
    mixed = mix(documents)
    assert mixed.columns == documents.columns
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len(WORD.findall(r.text or ""))
    assert words == taken
    assert mix(make_documents([])).count() == 0
