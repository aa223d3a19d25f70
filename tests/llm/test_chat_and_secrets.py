import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from reelsight.llm.chat_format import (canonical_turns, chat_digest, format_conversations, read_chat, turn_table_digest,
                                       unescape, write_chat)
from reelsight.llm.secret_scan import KINDS, evidence, find_secrets, span_list
from tests.llm.conftest import ODD_TEXTS

# Made-up chat records, one per layout.
RECORDS = [
    '{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}',
    '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}',
    '{"response": "b", "prompt": "a"}',
    '{"prompt": "a", "completion": "b"}',
    '{"instruction": "a", "output": "b"}',
    '{"instruction": "a", "input": "", "output": "b"}',
]


def test_all_layouts_give_the_same_turns(spark):
    records = spark.createDataFrame(list(enumerate(RECORDS + ['{"other": 1}', None])), "record_id int, json string").select(
        "record_id", F.parse_json("json").alias("record"))
    turns = canonical_turns(records)
    chats = {r.conversation: r.formatted for r in format_conversations(turns).collect()}
    assert len(chats) == len(RECORDS)
    assert all(read_chat(text) == [("user", "a"), ("assistant", "b")] for text in chats.values())
    assert turns.where("layout is null").count() == 2


def test_marks_inside_texts_survive():
    """Invented texts that imitate the marks and their escapes."""
    draw = random.Random(1)
    parts = ["\\", "<", ">", "\\l", "</turn>\n", "<turn assistant>", "x", "\n", "é"]
    for _ in range(500):
        turns = [(draw.choice(["user", "assistant", "", "a>b\\<"]), "".join(draw.choices(parts, k=draw.randrange(8))))
                 for _ in range(draw.randrange(5))]
        text, spans = write_chat(turns)
        assert read_chat(text) == turns
        assert [unescape(text[a:b]) for a, b in spans] == [t for role, t in turns if role == "assistant"]


def test_turn_table_with_nulls_and_ties(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "q"), (1, 1, "assistant", None), (2, None, None, "x"), (3, 0, "assistant", "é<")]
    found = {r.conv_id: r for r in turn_table_digest(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {i: (r.n_turns, r.loss_chars) for i, r in found.items()} == {1: (3, 0), 2: (1, 0), 3: (1, 2)}


def test_long_conversations_are_written_in_stretches(spark):
    """Made-up turns, most of them without a conversation's name."""
    rows = [(None if i % 4 else f"c{i % 3}", i, 0, ("user", "assistant")[i % 2], f"<{i}> é" * (i % 7), "turn") for i in range(3000)]
    turns = spark.createDataFrame(rows, "conversation string, position long, item int, role string, text string, layout string")
    formatted = format_conversations(turns.repartition(5), stretch_chars=500)
    stretches = formatted.collect()
    assert max(len(read_chat(r.formatted)) for r in stretches) < 100
    digests = {r.conversation: r for r in chat_digest(formatted).collect()}
    assert len(digests) == 4
    for name, found in digests.items():
        said = [(role, text) for conversation, _, _, role, text, _ in rows if conversation == name]
        learned = "".join(text for role, text in said if role == "assistant")
        whole = "".join(r.formatted for r in sorted((r for r in stretches if r.conversation == name), key=lambda r: r.start))
        assert whole == write_chat(said)[0]
        assert found[1:] == (len(said), sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest(),
                             len(learned), sha256(learned.encode()).hexdigest(), len(whole))


ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def pattern_spans(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def test_pattern_spans_by_brute_force(make_documents):
    """Invented credentials between odd characters."""
    draw = random.Random(6)
    parts = ["password", "Token", "API_KEY", "secret", "=", ": ", '"', "abc", "x1y2z3", "AKIA", "ABCDEFGH12345678", "🎉", " ", "é",
             "0123456789abcdef", "deadbeef", "\n"]
    texts = ODD_TEXTS + ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(300)]
    found = find_secrets(make_documents([(i, t, "s") for i, t in enumerate(texts)])).select(
        "doc_id", span_list(F.col("spans")).alias("spans")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.spans == pattern_spans(texts[row.doc_id] or "")
    assert find_secrets(make_documents([])).count() == 0


def test_random_strings_are_found_and_names_are_not(make_documents, spark):
    """Invented keys, and identifiers as long as they."""
    draw = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(draw.choices(letters, k=48)) for _ in range(40)]
    names = ["the_interesting_internet_settings_2_entries", "session-seventeen-essence-2020-stretched-needles",
             "aaaaaaaaaaaaaaaa1111111111111111aaaaaaaaaaaaaaaa", letters[:48] + "0"] * 10
    scores = spark.createDataFrame([(k,) for k in keys + names], "s string").select("s", evidence(F.col("s")).alias("p")).collect()
    assert max(sorted(r.p for r in scores if r.s in keys)[:36]) < min(r.p for r in scores if r.s in names)
    rows = [(i, f"é see {text} here", "s") for i, text in enumerate(keys + names)]
    found = {r.doc_id: [(s.start, s.end) for s in r.random] for r in find_secrets(make_documents(rows)).collect()}
    assert sum(found[i] == [(6, 54)] for i in range(40)) >= 35
    assert not any(found[i] for i in range(40, 80))


def test_random_strings_are_found_in_every_encoding(make_documents):
    """Invented keys of several lengths, and ordinary identifiers that use the same characters."""
    draw = random.Random(9)
    digits, upper = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    alphabets = {"hex": digits + "ABCDEF", "base-32": upper + "234567", "letters and digits": upper + upper.lower() + digits,
                 "base-64": upper + upper.lower() + digits + "+/"}
    keys = [(name, length, "".join(draw.choices(letters, k=length)) + "======" * (name == "base-32" and i % 2))
            for name, letters in alphabets.items() for length in (20, 32, 40, 64) for i in range(50)]
    names = ["CUSTOMERACCOUNTSETTINGS22", "MAXIMUMRETRYINTERVAL256", "EXPORTQUARTERLYREPORTS2023", "DE00123400560078009000",
             "20240115093000000000E", "ACCEDED2FACADE2DECADE2BEADED", "ABABABABAB12121212121212ABABABAB", "VERKEHRSZEICHENLISTE2345",
             "ZEITZONENKONFIGURATION27", "SOLICITUDDEPRESUPUESTO2025"]
    rows = [(i, f"see {text} here", "s") for i, text in enumerate([key for *_, key in keys] + names)]
    found = {r.doc_id: [(s.start, s.end) for s in r.random] for r in find_secrets(make_documents(rows)).collect()}
    hits = {}
    for i, (name, length, key) in enumerate(keys):
        hits[name, length] = hits.get((name, length), 0) + (found[i] == [(4, 4 + len(key))])
    least = {20: 30, 32: 43, 40: 45, 64: 47}
    assert not {group: n for group, n in hits.items() if n < least[group[1]]}
    assert not [text for i, text in enumerate(names, len(keys)) if found[i]]


def test_more_ordinary_candidates_ask_for_more_evidence(make_documents, spark):
    """An invented string of middling evidence is a secret alone, but not among hundreds of long words."""
    draw = random.Random(10)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    strings = spark.createDataFrame([("".join(draw.choices(letters, k=20)),) for _ in range(200)], "s string")
    middling = strings.where(evidence(F.col("s")).between(0.001, 0.007)).first().s
    words = [(i, "interdepartmentally" + "abcdefghij"[i % 10], "s") for i in range(1, 300)]
    for others, expected in ([], 1), (words, 0):
        found = find_secrets(make_documents([(0, middling, "s")] + others)).collect()
        assert sum(len(r.random) for r in found) == expected
