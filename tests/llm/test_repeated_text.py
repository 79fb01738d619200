import random

import numpy as np
import pyarrow as pa
import pytest

from civicmart.llm import repeated_text
from civicmart.llm.suffix_sort import sort_suffixes


def brute_force(rows, length):
    data = sorted((doc_id, (text or "").encode()) for doc_id, text in rows)
    seen, out = {}, {}
    for doc_id, text in data:
        for start in range(len(text) - length + 1):
            key = text[start:start + length]
            seen[key] = min(seen.get(key, (doc_id, start)), (doc_id, start))
    for doc_id, text in data:
        gone = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if seen[text[start:start + length]] < (doc_id, start):
                gone[start:start + length] = True
        out[doc_id] = (bytes(b for b, g in zip(text, gone, strict=True) if not g), int(gone.sum()))
    return out


def made_up_rows():
    """Invented texts that share passages, flanks and periods."""
    rnd = random.Random(3)
    letters = "abcdefghij é\n"
    passages = ["".join(rnd.choices(letters, k=k)) for k in (60, 99, 100, 101, 150, 400)]
    rows = [(k, "".join(rnd.choice([rnd.choice(passages), "".join(rnd.choices(letters, k=rnd.randint(1, 120)))]) for _ in range(8)))
            for k in range(60)]
    odd = [None, "", "x" * 99, "x" * 100, "x" * 101, "x" * 1000, "ab" * 300, passages[4] * 3,
           ("".join(rnd.choices(letters[:10], k=69))) * 5, ("".join(rnd.choices(letters[:10], k=68))) * 5, passages[5][:250], rows[3][1]]
    return rows + [(100 + k, text) for k, text in enumerate(odd)]


@pytest.mark.parametrize("chunk", [None, 40])
def test_kept_bytes_equal_brute_force(spark, monkeypatch, chunk):
    rows = made_up_rows()
    if chunk:  # anchors then go on over many chunks
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
        monkeypatch.setattr(repeated_text, "CHUNK_RUNS", chunk)
        monkeypatch.setattr(repeated_text, "CHUNK_BYTES", 2000)
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string").selectExpr("doc_id", "text", "'x' as version", "1 as runs", "2 as anchor")
    try:
        got = repeated_text.without_repeats(docs).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = brute_force(rows, 100)
    assert len(got) == len(rows) + 2
    for row in got:
        assert (bytes(row.kept), sum(s.end - s.start for s in row.removed)) == want[row.doc_id]


def test_empty_table(spark):
    assert repeated_text.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffixes_are_sorted():
    rnd = random.Random(1)
    text = "".join(rnd.choice(["ab", "abcabcabc" * 8, "zz", "q" * 70, rnd.choice("abcz")]) for _ in range(120)).encode()
    starts = np.arange(len(text) - 100)
    order, group = sort_suffixes(np.frombuffer(text, np.uint8), starts, 100)
    strings = [text[s:s + 100] for s in starts[order]]
    assert strings == sorted(strings)
    assert all((a == b) == (g == h) for a, b, g, h in zip(strings, strings[1:], group, group[1:], strict=False))


def test_long_periodic_text_is_divided_for_sorting():
    """A run as long as its text would be sorted by one task, and such tasks grow with the input."""
    text = b"ab" * 20_000
    runs = [{"anchor": 1, "start": 0, "count": len(text) - 99, "place": -1}]
    batch = pa.RecordBatch.from_pylist([{"doc_id": 1, "version": 1, "text": text, "runs": runs}])
    parts = [row for out in repeated_text._slices(100)(iter([batch])) for row in out.to_pylist()]
    assert [k for p in parts for k in range(p["start"], p["start"] + p["count"])] == list(range(len(text) - 99))
    assert all(p["bytes"] == text[p["start"]:p["start"] + p["count"] + 99] and len(p["bytes"]) < 200 for p in parts)
