"""Quality rules and vector search against brute force, on made-up rows."""

import random
import re

import numpy as np

from civicmart.llm import metric_search, quality


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    at = {}
    for k in range(len(words) - 4):
        at.setdefault(tuple(words[k:k + 5]), []).append(k)
    repeated = {k + j for places in at.values() if len(places) > 1 for k in places for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def made_up_documents():
    rnd = random.Random(8)
    words = [f"w{k}" for k in range(300)]
    rows = [(k, " ".join(rnd.choices(words, k=rnd.randint(20, 200))), 1) for k in range(300)]
    rows += [(1000 + k, " ".join(w + rnd.choice(["#", "%%", "&"]) for w in rnd.choices(words, k=60)), 0) for k in range(60)]
    rows += [(2000 + k, "\n".join([" ".join(rnd.choices(words, k=4))] * 20), 0) for k in range(60)]
    return rows


def test_statistics_equal_brute_force(spark):
    odd = [None, "", " \n\t", "a b c d e", "a b c d e f", "a a a a a a a a", "x y z u v x y z u v", "1 2 3 4 5 6 1 2 3 4 5 6 7\n\nl\nl\n l", "é日 #*$%&|<> \x0b\x0c\r", "a\u00a0b c"]
    rows = list(enumerate(odd + [text for _, text, _ in made_up_documents()]))
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string").selectExpr("*", "1 as words", "2 as n_words")
    got = quality.text_statistics(docs).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(rows[r.doc_id][1])


def test_rules_hold_on_documents_without_labels(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2] if r[0] % 7 else None) for r in rows if r[0] % 2], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judged(docs, labels).collect()}
    right = [kept[doc_id] == bool(good) for doc_id, _, good in rows if not doc_id % 2]
    assert np.mean(right) > 0.97
    assert all(r.verdict == "keep" for r in quality.judged(docs.limit(20), labels.limit(0)).collect())
    assert quality.judged(docs.limit(0), labels).count() == 0


def test_highest_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "QUERIES", 7)
    rnd = np.random.default_rng(3)
    vectors = np.concatenate([rnd.normal(size=(700, 8)), np.tile(rnd.normal(size=8), (300, 1)), np.zeros((20, 8))])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(5000, None), (5100, []), (5200, [None] * 8), (5300, [float("nan")] * 8), (5400, [float("inf")] * 8)]
    table = metric_search.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    got = sorted(map(tuple, metric_search.nearest(table, table.where("vec_id % 50 = 0")).collect()))
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, len(rows), 50):
        scores = sorted((-s, k) for k, s in enumerate((whole @ whole[q]).tolist()) if k != q)[:10]
        want += [(q, rank + 1, k, -s) for rank, (s, k) in enumerate(scores)]
    assert got == want
    assert metric_search.nearest(table.limit(0), table.limit(0)).count() == 0


def test_products_of_vectors_of_unequal_length_and_repeated_rows(spark):
    rows = [(0, [1, 2, 3, 4]), (1, [5]), (2, [1, 1]), (3, [0, 0, 0, 9]), (3, [0, 0, 0, 9]), (4, [-1, 0, 2])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(1)
    queries = spark.createDataFrame([rows[0], rows[0], rows[1], (7, [0, 0, 0, 0, 0, 3])], "vec_id long, vector array<long>")
    got = sorted(map(tuple, metric_search.nearest(table, queries, k=3).collect()))
    assert got == [(0, 1, 3, 36), (0, 2, 3, 36), (0, 3, 1, 5), (1, 1, 0, 5), (1, 2, 2, 5), (1, 3, 3, 0), (7, 1, 0, 0), (7, 2, 1, 0), (7, 3, 2, 0)]
