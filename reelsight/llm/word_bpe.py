"""Exact byte-pair encoding by dynamic programming over prefixes.

BPE gives every prefix of a word exactly one encoding, and the encoding of the
whole word is found without replaying merges:

* an automaton over the vocabulary reports, at every position, all tokens that
  are suffixes of the prefix ending there;
* a token can end that prefix only if it may follow the last token of the
  prefix before it, that is if BPE never merges across their border;
* exactly one token passes, and it is stored as the prefix's last token.

Following these back-pointers from the end of the word gives its ids. Texts
are cut at white space first; each distinct piece is encoded once per task
process and remembered, up to a bound.

The vocabulary file is a ``tokenizers`` JSON file of kind BPE with an
end-of-word suffix and no decoder, so a decoded text is its tokens' strings
joined by one space. Null counts as empty text: no ids, empty decoded text.
Special tokens written out in a text count as special tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

# Marks the end of a word, in place of the vocabulary's end-of-word suffix.
_END = "\ue000"
_NEVER = 1 << 60


class Remembered(dict):
    """Results of ``compute`` by argument. Keeps the first ``limit``, which are mostly the frequent ones."""

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) < self.limit:
            self[key] = value
        return value


class PrefixEncoder:
    """Encodes pre-tokenised words with the merge rules of one vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self.spelling = {token: self._spell(token, suffix) for token in vocabulary}
        self.ids = {self.spelling[token]: i for token, i in vocabulary.items()}
        # For each merged token: when it is merged and from what.
        self.rank: dict[str, int] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        self.pairs: dict[tuple[str, str], int] = {}
        for rank, (left, right) in enumerate(merges):
            left, right = self._spell(left, suffix), self._spell(right, suffix)
            self.pairs[left, right] = rank
            if left + right not in self.rank:
                self.rank[left + right], self.parts[left + right] = rank, (left, right)
        self.automaton = ahocorasick.Automaton()
        for spelling in self.ids:
            if spelling in self.parts or len(spelling.removesuffix(_END)) == 1:
                self.automaton.add_word(spelling, spelling)
        self.automaton.make_automaton()
        self.may_follow = Remembered(self._may_follow, 200_000)

    @staticmethod
    def _spell(token: str, suffix: str) -> str:
        return token.removesuffix(suffix) + _END if suffix and token.endswith(suffix) else token

    def _may_follow(self, pair: tuple[str, str]) -> bool:
        """Whether BPE keeps the border between two tokens.

        Undo the merges of both tokens, latest first. Two neighbours at the
        border exist together until the earlier of the merges that use them
        up; a merge of the two with a lower rank would have come first. With
        equal ranks the leftmost pair merges first.
        """
        left, right = pair
        left_used = right_used = _NEVER
        while True:
            crossing = self.pairs.get((left, right), _NEVER)
            if crossing < left_used and crossing <= right_used and crossing != _NEVER:
                return False
            left_made, right_made = self.rank.get(left, -1), self.rank.get(right, -1)
            if left_made < 0 and right_made < 0:
                return True
            # With equal ranks the left token was made first, so the right one is undone first.
            if left_made > right_made:
                left, left_used = self.parts[left][1], left_made
                right_used = _NEVER if right_used > left_made else right_used
            else:
                right, right_used = self.parts[right][0], right_made
                left_used = _NEVER if left_used > right_made else left_used

    def encode(self, word: str) -> list[str]:
        """Tokens of one word, spelled with the end mark."""
        length = len(word) + 1
        last: list[str | None] = [""] + [None] * length
        may_follow = self.may_follow
        for end, token in self.automaton.iter(word + _END):
            end += 1
            if last[end] is None:
                before = last[end - len(token)]
                if before is not None and (not before or may_follow[before, token]):
                    last[end] = token
        if last[length] is None:
            raise ValueError(f"the vocabulary can't spell {word!r}")
        reached = length
        tokens = []
        while reached:
            tokens.append(last[reached])
            reached -= len(last[reached])
        return tokens[::-1]


# Letters up to here are their own canonical composition and have simple lower-case forms.
_LAST_PLAIN = "\u024f"
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Python also cuts at these four, which are not white space to the vocabulary.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACE = regex.compile(r"[^\S\x1c-\x1f]+")


class WordBpe:
    """Whole-text encoder and decoder for one vocabulary file."""

    def __init__(self, path: str, remembered: int = 300_000):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.library = Tokenizer.from_file(path)
        self.suffix = model["end_of_word_suffix"] or ""
        self.encoder = PrefixEncoder(model["vocab"], [tuple(m) for m in model["merges"]], self.suffix)
        self.special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.tokens = {str(i): t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.numbers = {spelling: str(i) for spelling, i in self.encoder.ids.items()}
        # The vocabulary spells bytes as printable characters.
        self.byte_letters = {b: c for b, c in enumerate(self._byte_spelling()) if chr(b) != c}
        self.words = Remembered(self._word, remembered)
        self.pieces = Remembered(self._piece, remembered)

    @staticmethod
    def _byte_spelling() -> list[str]:
        """Printable Latin-1 characters stand for themselves, the others for 256, 257 and so on."""
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = iter(range(256, 512))
        return [chr(b if b in printable else next(others)) for b in range(256)]

    def _segments(self, piece: str):
        """Cut out special tokens: (is special, text)."""
        while piece:
            found = min(((at, s) for s in self.special if (at := piece.find(s)) >= 0), default=None)
            if not found:
                yield False, piece
                return
            at, special = found
            if at:
                yield False, piece[:at]
            yield True, special
            piece = piece[at + len(special):]

    def _split(self, text: str) -> list[str]:
        """Words of text without white space, normalised and spelled in bytes."""
        if max(text) <= _LAST_PLAIN:
            words = _SPLIT.findall(text.lower())
            return words if text.isascii() and text.isprintable() else [
                w.encode().decode("latin-1").translate(self.byte_letters) for w in words]
        normal = self.library.normalizer.normalize_str(text)
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def _word(self, word: str) -> str:
        return " ".join(map(self.numbers.__getitem__, self.encoder.encode(word)))

    def _piece(self, piece: str) -> str:
        """Decimal ids of text between white space."""
        if "<|" not in piece:
            return " ".join(map(self.words.__getitem__, self._split(piece)))
        return " ".join(str(self.special[text]) if special else " ".join(map(self.words.__getitem__, self._split(text)))
                        for special, text in self._segments(piece))

    def encode(self, text: str | None) -> str:
        """Decimal ids of a whole text, joined by one space."""
        text = text or ""
        pieces = text.split()
        if any(c in text for c in _SEPARATORS):
            pieces = [piece for piece in _SPACE.split(text) if piece]
        return " ".join(map(self.pieces.__getitem__, pieces))

    def decode(self, ids: str) -> str:
        """Text of decimal ids: their token strings joined by one space."""
        return " ".join(map(self.tokens.__getitem__, ids.split()))


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """One encoder per task process."""
    return WordBpe(path)


def encoded_text(vocabulary_file: str, text: str = "text") -> Column:
    """Struct of ``n_tokens``, ``ids`` (array of int) and ``decoded`` text."""
    @F.pandas_udf("n_tokens long, ids array<int>, decoded string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        bpe = load(vocabulary_file)
        ids, decoded = [], []
        for text in texts:
            found = bpe.encode(text)
            ids.append(np.array(found.split(), dtype=np.int32))
            decoded.append(bpe.decode(found))
        return pd.DataFrame({"n_tokens": [len(i) for i in ids], "ids": ids, "decoded": decoded})

    return encode(F.col(text))


def encode_documents(documents: DataFrame, vocabulary_file: str, rows: int = 500) -> DataFrame:
    """``documents`` with ``n_tokens``, ``ids`` and ``decoded_sha256`` in place of ``text``.

    Only ``rows`` results are held at a time, and copies of a text that follow each other are encoded once."""
    kept = documents.drop("text", "n_tokens", "ids", "decoded_sha256")
    names = kept.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, last, result = load(vocabulary_file), None, None
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part, results = batch.slice(start, rows), []
                for text in part.column("text"):
                    text = text.as_py() or ""
                    if text != last or result is None:
                        found = bpe.encode(text)
                        last, result = text, (np.array(found.split(), dtype=np.int32), sha256(bpe.decode(found).encode()).hexdigest())
                    results.append(result)
                ids = pa.array([ids for ids, _ in results], pa.list_(pa.int32()))
                yield pa.record_batch([*map(part.column, names), pa.array([len(i) for i, _ in results], pa.int64()), ids,
                                       pa.array([digest for _, digest in results])], [*names, "n_tokens", "ids", "decoded_sha256"])

    schema = StructType([*kept.schema.fields, StructField("n_tokens", LongType()), StructField("ids", ArrayType(IntegerType())),
                         StructField("decoded_sha256", StringType())])
    return documents.select(*names, "text").mapInArrow(encode, schema)


def encoding_digest(vocabulary_file: str, text: str = "text") -> Column:
    """Struct of ``n_tokens`` and the SHA-256 of the ids (decimal, joined by a space) and of the decoded text."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        bpe = load(vocabulary_file)
        rows = [(len(ids.split()), sha256(ids.encode()).hexdigest(), sha256(bpe.decode(ids).encode()).hexdigest())
                for ids in map(bpe.encode, texts)]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(F.col(text))
