"""Encoding, packing and recounting against the tokenizer library itself. All texts are made up."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicmart.llm import bpe, packing, recount
from civicmart.llm.tokens import tokenizer_path

PARTS = ["a", "b", "the", "ing", "é", "e\u0301", "'s", "'", "1", "23", "!", "?!", "日本", "😀", "\n", " ", "  ", "Σ", "ß", "<|endoftext|>", "\x1c", "\u0085", "\x01", ",", ".\n"]
SCHEMA = "doc_id long, text string"


def texts():
    rnd = random.Random(2)
    made = ["".join(rnd.choices(PARTS, k=rnd.randint(0, 80))) for _ in range(150)]
    made += ["".join(rnd.choices(["ing", "the", "a", "e", "th"], k=600)) for _ in range(10)]  # long and without a space
    return [None, "", " ", "x" * 3000, *made]


def reference(name, special=False):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = special
    return tokenizer


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoded_in_leaves_as_in_one_piece(spark, name):
    path, rows = tokenizer_path(name), list(enumerate(texts()))
    docs = spark.createDataFrame(rows + rows[5:7], SCHEMA).selectExpr("*", "1 as ids", "2 as leaf")
    got = bpe.encode_texts(docs, path, leaf=100).collect()
    tokenizer = reference(name)
    assert len(got) == len(rows) + 2
    for row in got:
        ids = tokenizer.encode(rows[row.doc_id][1] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_packed_pieces_hold_every_id_once_within_all_limits(spark):
    rnd = random.Random(4)
    limits = packing.Limits(tokens=64, segments=5, loss_tokens=40)
    made = {k: (np.arange(rnd.choice([0, 1, 3, 20, 64, 300]), dtype="<u4") + k, rnd.randint(0, 30)) for k in range(300)}
    examples = spark.createDataFrame([(k, ids.tobytes(), start) for k, (ids, start) in made.items()] + [(999, None, None)], "doc_id long, ids binary, loss_from int")
    pieces = packing.pack(examples, limits).toPandas()
    for key, own in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(own["ids"]) == made[key][0].tobytes()
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
    assert set(pieces["doc_id"]) == {k for k, (ids, _) in made.items() if len(ids)}
    pieces["loss"] = [max(0, r.start + r.length - max(r.start, made[r.doc_id][1])) for r in pieces.itertuples()]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        length = own["length"].sum()
        assert length <= 64 and len(own) <= 5 and own["loss"].sum() <= 40
        assert length & (length - 1) == 0  # no padding
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]


def test_recounts_equal_counts_of_the_edited_text(spark):
    rnd, rows = random.Random(6), []
    for key, text in enumerate(texts()):
        edits, at = [], 0
        while rnd.random() < 0.9:
            skip = rnd.randint(0, min(rnd.choice([0, 3, 90]), len(text or "") - at))
            length = rnd.randint(0, min(5, len(text or "") - at - skip))
            edits.append((skip, length, "".join(rnd.choices(PARTS, k=rnd.randint(0, 3)))))
            at += skip + length
        rows.append((key, text, edits or None))
    docs = spark.createDataFrame(rows, f"{SCHEMA}, changes array<struct<skip:int,length:int,replacement:string>>")
    tokenizer = reference("byte_bpe_50k.json", special=True)
    for row in recount.recount(docs, F.col("changes"), tokenizer_path("byte_bpe_50k.json")).collect():
        _, text, edits = rows[row.doc_id]
        text = text or ""
        assert row.tokens_before == len(tokenizer.encode(text, add_special_tokens=False).ids)
        at, edited = 0, ""
        for skip, length, replacement in edits or []:
            edited += text[at:at + skip] + replacement
            at += skip + length
        text = edited + text[at:]
        assert (row.text, row.tokens_after) == (text, len(tokenizer.encode(text, add_special_tokens=False).ids))


def test_empty_tables(spark):
    docs, path = spark.createDataFrame([], SCHEMA), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert bpe.encode_texts(docs, path).count() == 0
    assert packing.pack(packing.tokenized(docs, path, 1)).count() == 0
    assert recount.recount(docs, F.lit(None).cast("array<struct<skip:int,length:int,replacement:string>>"), path).count() == 0
