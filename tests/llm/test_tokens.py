import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelsight.llm.elias_fano import EliasFano, encode
from reelsight.llm.token_files import (ChunkEncoder, TokenFile, read_token_index, with_global_start,
                                       write_token_files)
from reelsight.llm.word_bpe import encoded_text, load
from tests.llm.conftest import ODD_TEXTS


def mixed_texts(count: int) -> list[str]:
    """Made-up texts that mix scripts, white space of all kinds and special tokens."""
    draw = random.Random(3)
    parts = ["a", "b", "th", "e", " ", "  ", "\n", "\t", "'s", "'LL", "1", "½", "é", "ß", "Σ", "İ", "́", "🎉", "日本", ".",
             "!!", "<|", "<|endoftext|>", "\x1c", "\x85", " ", "　", "", "</w>"]
    return [t or "" for t in ODD_TEXTS] + ["".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(count)]


def test_word_bpe_equals_the_library(vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), load(path)
    for text in mixed_texts(5000):
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == " ".join(map(str, ids)), text
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False), text


def test_encoded_column(make_documents, vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    rows = make_documents([(i, t, "s") for i, t in enumerate(ODD_TEXTS)]).select("doc_id", encoded_text(path).alias("e"))
    library = Tokenizer.from_file(path)
    for row in rows.collect():
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.e.n_tokens, row.e.ids) == (len(ids), ids)


def test_chunks_equal_whole_texts(vocabularies):
    encoder = ChunkEncoder(os.path.join(vocabularies, "byte_bpe_50k.json"), limit=50)
    texts = mixed_texts(5000)
    for at in range(0, len(texts), 100):
        for text, found in zip(texts[at:at + 100], encoder.encode(texts[at:at + 100])):
            assert np.frombuffer(found, "<u2").tolist() == encoder.library.encode(text, add_special_tokens=False).ids, text


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(-2**62, 2**62), max_size=300), st.integers(0, 61))
def test_elias_fano_round_trip(values, shift):
    values = sorted(v >> shift for v in values)
    data = encode(np.array(values, dtype=np.int64))
    read = EliasFano(data + b"rest")
    assert read.nbytes == len(data) and read.all().tolist() == values
    assert [read.select(i) for i in range(len(values))] == values


def test_elias_fano_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 1000, 20_000))
    assert len(encode(ends)) * 8 / len(ends) < 2.2 + np.log2(ends[-1] / len(ends))


def test_token_files(spark, make_documents, vocabularies, tmp_path):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    texts = [(i * 3 - 20, t, "s") for i, t in enumerate(mixed_texts(150))] + [(None, "none", "s"), (4, "again", "s"), (4, "again", "s")]
    write_token_files(make_documents(texts), path, str(tmp_path / "t"), end_id=2, file_bytes=500)
    index = with_global_start(read_token_index(spark, str(tmp_path / "t"))).orderBy("start").collect()
    library = Tokenizer.from_file(path)
    expected = sorted(((i is not None, i or 0), library.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in texts)
    at = 0
    for row in index:
        assert row.start == at
        at += row.n_tokens
    found = sorted(((r.doc_id is not None, r.doc_id or 0), r.n_tokens, r.ids_crc32) for r in index)
    assert found == sorted((i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in expected)
    assert [r.doc_id for r in index] == sorted((r.doc_id for r in index), key=lambda i: (i is not None, i or 0))
    data = next((tmp_path / "t").glob("*.txt")).read_bytes()
    file = TokenFile(data)
    assert all(file.document(i)[1][-1] == 2 for i in range(len(file)))


def test_no_token_files_for_no_documents(spark, make_documents, vocabularies, tmp_path):
    write_token_files(make_documents([]), os.path.join(vocabularies, "byte_bpe_50k.json"), str(tmp_path / "e"), end_id=2)
    assert with_global_start(read_token_index(spark, str(tmp_path / "e"))).count() == 0
