import random
import re

from civicmart.llm import ngram_join
from civicmart.llm.components import connected_components

SCHEMA = "doc_id long, text string"


def brute_force(rows, n, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


def made_up_rows():
    """Invented texts: variants of a few bases, exact copies, and odd rows."""
    rnd = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    rows, doc_id = [], 0
    for base in range(6):
        text = rnd.choices(words, k=rnd.choice([30, 80, 200]))
        for _ in range(25):
            copy = list(text)
            for _ in range(rnd.choice([0, 0, 1, 1, 2, 4])):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            rows.append((doc_id, " ".join(copy)))
            doc_id += 1
    odd = [None, "", " \n\t ", "one", "ONE", "two words", "Two  words", " ", "Äpfel äpfel x", "äpfel äpfel x"]
    rows += [(doc_id + k, text) for k, text in enumerate(odd)]
    return rows + rows[3:5]


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 8)  # several blocks per column
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("text", "text").selectExpr("doc_id", "text", "1 as node", "2 as size")
    for n, percent in ((3, 90), (5, 80)):
        got = sorted(map(tuple, ngram_join.jaccard_groups(docs, n, percent).collect()))
        assert got == brute_force(rows, n, percent)


def test_links_do_not_depend_on_how_rows_arrive(spark, monkeypatch):
    """Clusters that exceed a batch and every limit in bytes are still compared as a whole."""
    monkeypatch.setattr(ngram_join, "TEXT_BYTES", 64)
    monkeypatch.setattr(ngram_join, "ROWS", 4)
    rows = made_up_rows()[:60]
    docs = spark.createDataFrame(rows, SCHEMA)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "5")
    try:
        for size in (ngram_join.BLOCK_BYTES, 4096):  # one block, and several by their bytes
            monkeypatch.setattr(ngram_join, "BLOCK_BYTES", size)
            assert sorted(map(tuple, ngram_join.jaccard_groups(docs, 3, 90).collect())) == brute_force(rows, 3, 90)
    finally:
        spark.conf.set(setting, before)


def test_empty_table(spark):
    assert ngram_join.jaccard_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    chain = [(k, k + 1) for k in range(40)]
    star = [(150, 100 + k) for k in range(30)]
    ring = [(200 + k, 200 + (k + 7) % 20) for k in range(20)]
    links = spark.createDataFrame([*chain, *star, *ring, (300, 300), (None, 5)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert {got[k] for k in range(41)} == {0}
    assert {got[k] for k in [*range(100, 130), 150]} == {100}
    assert {got[k] for k in range(200, 220)} == {200}
