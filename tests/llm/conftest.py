import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, source string, lang string, copies int, size string"


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents with columns whose names the operators also use."""
    def make(rows):
        return spark.createDataFrame([(i, text, source, None, 7, "x") for i, text, source in rows], DOCUMENTS)
    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences from a fixed vocabulary, different for each seed."""
    words = [a + b for a in ("ba", "ro", "ti", "len", "mos", "ka") for b in ("n", "ther", "lo", "sing", "de", "va", "rt")]

    def write(seed: int, length: int = 120) -> str:
        draw = random.Random(seed)
        return " ".join(draw.choice(words) + str(draw.randrange(40)) * (draw.random() < 0.3) for _ in range(length))
    return write


ODD_TEXTS = [None, "", " \n\t ", "a", "é" * 3000, "one two three", "\x1c x\x85y z", "tie\n" * 50, "<|endoftext|>"]
