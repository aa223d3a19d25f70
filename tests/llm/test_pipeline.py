"""The stages that turn documents into training tokens, one after the other."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelsight.llm import word_bpe

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_encoding_keeps_other_columns_and_copies(make_documents, vocabularies, prose):
    path = f"{vocabularies}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    texts = [prose(1), prose(1), None, "", prose(2), prose(1), "ünïcode <|x|>"]
    found = word_bpe.encode_documents(make_documents([(i, t, "s") for i, t in enumerate(texts)]), path, rows=2).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.n_tokens, row.copies) == (ids, len(ids), 7)
        assert row.decoded_sha256 == sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_each_stage_works_on_what_the_last_one_kept(spark, data_dir, table):
    root = f"{data_dir}/{table}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, words = docs.columns, lambda rows: Counter((r.text or "").translate({i: None for i in [32, *range(9, 14)]}) for r in rows)
    before = docs.collect()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root).collect()
        assert after and set(after) <= set(before), name
        assert list(after[0].asDict()) == columns
        if name == "exact_copies":
            assert max(words(after).values()) == 1 and set(words(after)) == set(words(before))
        docs, before = spark.createDataFrame(after, docs.schema), after
    encoded = corpus_pipeline.encode_texts(spark, docs, root)
    assert encoded.count() == len(before)
    assert encoded.where(F.size("ids") != F.col("n_tokens")).isEmpty()


def test_no_documents_pass_every_stage(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0, name
