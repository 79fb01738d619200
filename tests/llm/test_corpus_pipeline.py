"""The stages of the corpus pipeline on small made-up rows."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from civicmart.llm.tokens import tokenizer_path


def test_each_row_is_judged_and_grouped_by_itself(spark, monkeypatch):
    rnd = random.Random(4)
    texts = [" ".join(rnd.choices([f"w{k}" for k in range(500)], k=60)) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (2, texts[3]), (2, "too short"), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: spark.createDataFrame([], "doc_id long, quality int"))
    good = corpus_pipeline.good_documents(spark, docs, "")
    assert sorted(map(str, map(tuple, good.collect()))) == sorted(str(x) for x in rows if x[1] != "too short")
    left = corpus_pipeline.distinct_documents(spark, good, "")
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [(1, texts[0]), (None, texts[1]), (None, texts[2]), (2, texts[3])]))


def test_whole_pipeline_packs_each_text_once(spark, scratch):
    """Copies, a near copy, a shared passage and poor texts, with columns named like those that the stages use."""
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdefghij", k=rnd.randint(3, 8))) for _ in range(4000)]
    own = [" ".join(rnd.choices(words, k=120)) for _ in range(12)]
    passage = " ".join(rnd.choices(words, k=60))
    more = [" ".join(rnd.choices(words, k=90)) for _ in range(2)]
    near = own[2].rsplit(" ", 1)[0] + " changed"
    texts = [*own, own[0], own[0], near, f"{more[0]}, {passage} one", f"{more[1]}! {passage} two", "too short", "", None, "same words " * 80]
    rows = [(k, text, 9 * k, "x", k) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, row long, document string, node int").write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    pieces = corpus_pipeline.run(spark, scratch).toPandas().sort_values(["doc_id", "start"])
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    got = {}
    for doc_id, piece in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(piece["ids"]), "<u4").tolist()
        assert ids[-1] == 1
        got[doc_id] = tokenizer.decode(ids[:-1])
    assert got == {k: text for k, text in enumerate(own)} | {15: texts[15], 16: f"{more[1]}!two"}  # the spaces around the passage repeat, too
