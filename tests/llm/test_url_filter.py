import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsight.llm.url_filter import Rule, Segmenter, judge_urls, learn_words, rule_for, url_host_and_path

RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow")]


def split_url(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url[url.index("://") + 3:]
    end = min([i for i, c in enumerate(rest) if c in "/?#"] + [len(rest)])
    stop = min([i for i, c in enumerate(rest) if c in "?#"] + [len(rest)])
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), rest[end:stop]


def rule_by_hand(host, path):
    fitting = [rule for rule in RULES for name, _, rest in [rule.text.partition("/")]
               if (host == name or host.endswith("." + name)) and path.startswith("/" + rest)]
    return max(fitting, key=lambda rule: len(rule.text), default=None)


def test_parts_and_rules_of_odd_urls(spark):
    draw = random.Random(2)
    urls = [None, "", "no scheme/x", "http://", "://", "HTTP://A.NET", "http://a.net/", "http://anet/", "http://net/x?y#z",
            "http://É.Example.NET/en/", "http://example.net?/en/", "http://x.org/fr", "http://x.org/fr/#", "a://b://c/d",
            "http://example.net:80/en/", "http://\n.net/\n?"]
    parts = ["http://", "example", ".", "net", "org", "com", "/", "en/", "de/", "fr/", "?", "#", "X"]
    urls += ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 9))) for _ in range(500)]
    host, path = url_host_and_path(F.col("url"))
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(
        "url", host.alias("host"), path.alias("path"), rule_for(host, path, RULES).alias("rule")).collect()
    for row in rows:
        assert (row.host, row.path) == split_url(row.url)
        expected = rule_by_hand(row.host, row.path)
        assert (tuple(row.rule) if row.rule else None) == (tuple(expected) if expected else None)


def test_best_split_equals_trying_all_splits():
    segmenter = Segmenter(np.array([], int), np.array([], np.uint32), np.array([]), ["the", "rapist", "therapist", "cheap", "pill", "pills"])
    segmenter.known.update({"the": -1.0, "rapist": -9.0, "therapist": -8.0, "s": -5.0})

    def splits(name):
        return [[name[:i], *rest] for i in range(1, len(name) + 1) for rest in splits(name[i:])] if name else [[]]

    for name in ["therapist", "cheappills", "pillsthe", "xthex", "a"]:
        best = max(sum(map(segmenter.chance, words)) for words in splits(name))
        assert sum(map(segmenter.chance, segmenter.words(name))) == pytest.approx(best)
    assert segmenter.all_words("CheapPills/therapist-7") == ["cheap", "pills", "therapist"]


@pytest.fixture
def pages(spark):
    """Made-up pages: plain sites, and sites that run unwanted subjects together with other words."""
    text = "<p>cheap garden tools and win a free holiday with the river farm</p><script>skip()</script>"
    rows = [(i, f"http://{name}.example.com/en/{i}", text, 1.5) for i in range(40)
            for name in ("rivergarden", "holidaytools", "thefarmgarden")]
    rows += [(i, f"http://www.{name}.example.com/en/{i}", text, 1.5) for i in range(10) for name in ("freecasino", "wincasino", "winfree")]
    return spark.createDataFrame(rows + [(None, None, None, None), (7, "", "", None), (7, "", "", None)],
                                 "page_id long, url string, html string, verdict double")


def test_unwanted_hosts_are_found_by_their_words(pages):
    rows = judge_urls(pages, RULES).collect()
    assert len(rows) == pages.count()
    verdicts = {}
    for row in rows:
        verdicts.setdefault(row.host.removeprefix("www.").split(".")[0], set()).add(row.verdict)
    assert verdicts == {"rivergarden": {"allow"}, "holidaytools": {"allow"}, "thefarmgarden": {"allow"}, "": {"allow"},
                        "freecasino": {"block"}, "wincasino": {"block"}, "winfree": {"block"}}
    assert {tuple(r.words) for r in rows if "thefarm" in r.host} == {("the", "farm", "garden", "example", "com", "en")}


def test_words_of_one_host_do_not_count(spark):
    rows = [("http://a.com/", "<b>shared</b> ownname"), ("http://a.com/2", "ownname"), ("http://b.com/", "shared")]
    words = learn_words(spark.createDataFrame(rows, "url string, html string"), known=())
    assert np.isfinite(words.chances).sum() == 1


def test_no_pages(pages):
    assert judge_urls(pages.limit(0), RULES).collect() == []
