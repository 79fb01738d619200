"""Vector codes, approximate neighbours and infilling against plain versions. All rows are made up."""

import math
import random
import re
from hashlib import sha256

import numpy as np
import pytest

from civicmart.llm import fill_in_middle, hash_search, vector_codes

TEXT = "doc_id long, text string, n long, output string"
VECTORS = "vec_id long, embedding array<float>, code long, row int"
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def made_up_texts():
    rnd = random.Random(3)
    parts = ["a", "word", " ", "  ", "\n", "\t", "é", "日本", "😀", " ", "\x08", "\x0e", "\x1f", "!", "<P", "P>", "<", "M>"]
    texts = ["".join(rnd.choices(parts, k=rnd.choice([1, 3, 8, 40, 300]))) for _ in range(400)]
    return [None, "", " ", "\n\n", "x", " x ", "x" * 5000, "a <P> b", "a b <S>", "<M>", " " * 9, "word " * 3000, *texts, *texts[:3]]


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    h = [int(sha256(f"42:{doc_id}".encode()).hexdigest()[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_plain_version_and_can_be_restored(spark):
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(k, text, 1, "") for k, text in rows + rows[9:12]], TEXT)
    made = fill_in_middle.rearrange(docs)
    got = made.select("*", fill_in_middle.restored(made.form, made.output).alias("restored")).collect()
    assert len(got) == len(rows) + 3 and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, rows[r.doc_id][1])
        assert r.restored == (rows[r.doc_id][1] or "")


def plain_codes(rows, rounds=6):
    kept = sorted((k, v) for k, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = -(-max(len(v) for _, v in kept) // 8) * 8
    points = np.array([[math.floor(4096 * float(np.float32(x))) for x in v] + [0] * (width - len(v)) for _, v in kept], np.int64).reshape(len(kept), 8, -1)
    books = points[:16].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        gap = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = gap.argmin(axis=2)
        if not last:
            for part in range(8):
                for entry in range(books.shape[1]):
                    if (own := points[code[:, part] == entry, part]).size:
                        books[part, entry] = own.sum(axis=0) // len(own)
    return {(k, bytes(c.tolist()), int(e)) for (k, _), c, e in zip(kept, code, gap.min(axis=2).sum(axis=1), strict=True)}, books


@pytest.mark.parametrize("count", [5, 3000])
def test_codes_equal_plain_rounds(spark, monkeypatch, count):
    monkeypatch.setattr(vector_codes, "TREE", 700)
    rnd = np.random.default_rng(1)
    centres = rnd.normal(size=(30, 16))
    made = (centres[rnd.integers(0, 30, count)] + rnd.normal(size=(count, 16)) * rnd.choice([0.01, 0.5], (count, 1))).round(2)
    made[count // 2:count // 2 + 200] = made[0]  # copies
    rows = [(k * 3, v.tolist(), 7, 8) for k, v in enumerate(made)]
    rows += [(1, None, 1, 1), (4, [], 1, 1), (7, [1.0, None] * 8, 1, 1), (10, [math.nan] * 16, 1, 1), (13, [math.inf] * 16, 1, 1), (16, [0.5] * 9, 1, 1)]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, VECTORS).repartition(3))
    expected_codes, expected_books = plain_codes(rows)
    assert {(r.vec_id, bytes(r.code), r.error) for r in coded.collect()} == expected_codes
    assert (books == expected_books).all()


def test_no_vectors(spark):
    nothing = spark.createDataFrame([(1, None, 1, 1)], VECTORS)
    assert vector_codes.compress(nothing)[0].count() == 0
    assert hash_search.nearest(nothing, nothing).count() == 0


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_neighbours_are_found_with_exact_scores(spark, monkeypatch, spread):
    """Clustered vectors and others without any structure, of differing length."""
    monkeypatch.setattr(hash_search, "BLOCK", 900)
    monkeypatch.setattr(hash_search, "QUERIES", 50)
    rnd = np.random.default_rng(2)
    made = (rnd.normal(size=(60, 24))[rnd.integers(0, 60, 3000)] + spread * rnd.normal(size=(3000, 24))) * rnd.uniform(0.5, 1.5, (3000, 1))
    made[100:130] = made[99]  # copies tie
    rows = [(k, v.tolist(), 1, 1) for k, v in enumerate(made.astype(np.float32))]
    rows += [(9000, None, 1, 1), (9020, [0.0] * 24, 1, 1), (9040, [math.nan] * 24, 1, 1), (9060, [1.0], 1, 1)]
    vectors = spark.createDataFrame(rows, VECTORS)
    got = hash_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20).toPandas()
    exact = made.astype(np.float32).astype(float)
    exact = np.concatenate([exact, [[1.0] + [0.0] * 23]])
    ids = np.array([*range(3000), 9060])
    assert set(got["query_id"]) == {*range(0, 3000, 20), 9060}
    hits = 0
    for query, own in got.groupby("query_id"):
        own = own.sort_values("rank")
        scores = exact @ exact[np.flatnonzero(ids == query)[0]]
        scores[ids == query] = -np.inf
        assert own["rank"].tolist() == [*range(1, 21)] and query not in own["vec_id"].tolist()
        assert np.allclose(own["score"], scores[np.searchsorted(ids, own["vec_id"])], rtol=1e-12)
        assert sorted(zip(-own["score"], own["vec_id"])) == list(zip(-own["score"], own["vec_id"]))
        hits += len(set(own["vec_id"]) & set(ids[np.lexsort((ids, -scores))[:20]].tolist()))
    assert hits >= 0.9 * len(got)
