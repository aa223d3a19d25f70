import random
import re

from pyspark.sql import functions as F

from reelsight.llm.components import connected_components
from reelsight.llm.exact_duplicates import (build_index, duplicate_groups, insertions, read_buckets, remove_duplicates,
                                            text_entries)
from reelsight.llm.near_duplicates import least_matches, near_duplicate_groups, remove_near_duplicates
from tests.llm.conftest import ODD_TEXTS


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_groups_by_brute_force(make_documents, prose):
    rows = [(i, prose(i % 7, 20).replace(" ", " " * (i % 3 + 1)), "s") for i in range(60)]
    rows += [(100 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(squeezed(text), []).append((-len(text or ""), i))
    found = duplicate_groups(make_documents(rows), capacity=2, max_depth=4).collect()
    texts = {i: squeezed(t) for i, t, _ in rows}
    assert len(found) == len(rows)
    for row in found:
        group = groups[texts[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (min(group)[1], len(group), min(group)[1] == row.doc_id)


def test_exact_removal_leaves_one_row(make_documents):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (2, "ab", "t"), (None, "q", "s"), (None, "q", "s"), (3, None, "s"), (4, "", None)]
    kept = remove_duplicates(make_documents(rows))
    assert kept.columns == make_documents(rows).columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "q"), (1, "a b"), (3, "")]
    assert remove_duplicates(make_documents([])).count() == 0


def test_buckets_are_hash_ranges_of_bounded_size(spark, make_documents, tmp_path):
    texts = insertions(text_entries(make_documents([(i, f"text {i}", "s") for i in range(500)])))
    index = build_index(texts, str(tmp_path / "index"), capacity=40, max_depth=8).collect()
    assert len(index) == 500
    sizes, spans = {}, {}
    for row in index:
        sizes[row.bucket] = sizes.get(row.bucket, 0) + 1
        spans.setdefault(row.bucket, []).append(row.hash % 2**64)
    assert max(sizes.values()) <= 40 and len(sizes) > 8
    ranges = sorted((min(v), max(v)) for v in spans.values())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_texts_with_equal_hashes_form_a_chain(make_documents, tmp_path):
    """All texts get one of three hashes; the index still finds the copies of each, and owners need no further exchange."""
    entries = text_entries(make_documents([(i, f"text {i % 50}" + " " * (i % 4), "s") for i in range(300)]))
    inserted = insertions(entries.withColumn("hash", F.col("hash") % 3))
    index = build_index(inserted, str(tmp_path / "index"), capacity=10, max_depth=6).collect()
    assert len(index) == 50 and {row.group_size for row in index} == {6}
    longest = {i: min((-(j % 4), j) for j in range(i, 300, 50))[1] for i in range(50)}
    assert {row.keep_id for row in index} == set(longest.values())
    chains = {}
    for row in index:
        chains.setdefault(row.hash, []).append(row.chain)
    assert all(sorted(chain) == list(range(1, len(chain) + 1)) for chain in chains.values())


def test_a_later_batch_is_compared_with_the_stored_index(make_documents, tmp_path):
    paths = [str(tmp_path / name) for name in ("first", "second")]
    limits = {"capacity": 20, "max_depth": 8}
    first = make_documents([(i, f"text {i}", "s") for i in range(400)])
    assert duplicate_groups(first, paths[0], **limits).where("kept").count() == 400
    second = make_documents([(1000, "text  7", "s"), (1001, "new", "s"), (1002, "n e w", "s"), (1003, None, "s")])
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in duplicate_groups(second, paths[1], paths[:1], **limits).collect()}
    assert found == {1000: (7, 2, False), 1001: (1002, 2, False), 1002: (1002, 2, True), 1003: (1003, 1, True)}
    third = make_documents([(2000, "text 7", "s"), (2001, "new", "s"), (2002, "newer", "s")])
    found = {r.doc_id: (r.keep_id, r.kept) for r in duplicate_groups(third, None, paths, **limits).collect()}
    assert found == {2000: (7, False), 2001: (1002, False), 2002: (2002, True)}
    # Three texts fall into at most three buckets, and only their files are read.
    read, stored = read_buckets(text_entries(third), paths[0], 8), list((tmp_path / "first").glob("bucket=*"))
    assert len(read.select(F.input_file_name()).distinct().collect()) <= 3 < len(stored)


def test_components_of_random_graphs(spark):
    draw = random.Random(5)
    for nodes, links in ((60, 30), (60, 90), (40, 39)):
        pairs = [(i, i + 1) for i in range(links)] if links == 39 else [
            (draw.randrange(nodes), draw.randrange(nodes)) for _ in range(links)]
        pairs = [p for p in pairs if p[0] != p[1]]
        least = {n: n for p in pairs for n in p}
        for _ in least:
            for a, b in pairs:
                least[a] = least[b] = min(least[a], least[b])
        found = connected_components(spark.createDataFrame(pairs, "a long, b long"))
        assert sorted(map(tuple, found.collect())) == sorted(least.items())


def shingles(text, words):
    parts = (text or "").encode().lower().split()
    return {tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()


def test_near_groups_by_brute_force(make_documents, prose):
    """Copies of one text with some words changed, chains of edits, exact copies, shared halves and odd texts."""
    draw, rows = random.Random(9), []

    def changed(text, count):
        parts = text.split()
        for _ in range(count):
            parts[draw.randrange(len(parts))] = f"new{draw.randrange(10**6)}"
        return " ".join(parts)

    rows += [(i, changed(prose(1), draw.randrange(6)), "s") for i in range(60)]
    chain = prose(2)
    for i in range(60, 75):
        chain = changed(chain, 2)
        rows.append((i, chain, "s"))
    rows += [(i, prose(3).upper() if i % 2 else prose(3), "s") for i in range(75, 80)]
    rows += [(i, prose(4, 60) + " " + prose(i, 60), "s") for i in range(80, 95)]
    rows += [(100 + i, t, None) for i, t in enumerate(ODD_TEXTS)] + [(120, "One  two three", "s"), (0, rows[0][1], "s")]
    sets = {i: shingles(t, 4) for i, t, _ in rows}
    least = {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(len(least)):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    found = near_duplicate_groups(make_documents(rows + [(None, "x", "s")]), words=4).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(sets[i]), least[i], least[i] == i) for i in sets}


def test_near_removal_without_documents(make_documents):
    assert remove_near_duplicates(make_documents([])).count() == 0
    assert remove_near_duplicates(make_documents([(None, "x", "s"), (1, None, "s")])).count() == 2


def test_pruning_spares_pairs_at_the_threshold():
    limits = least_matches(0.8, miss=1e-6, batch=42, total=252)
    draw = random.Random(1)
    for _ in range(3000):
        matches = [draw.random() < 0.8 for _ in range(252)]
        assert all(sum(matches[:42 * (i + 1)]) >= limit for i, limit in enumerate(limits))
    assert limits[-1] > 0.6 * 252
