"""Approximate search for the highest inner products, by multi-index hashing.

Vectors get binary codes: each bit says on which side of a plane a vector lies. The planes
are rotations, learned on a sample, that keep vectors away from them. The share of bits in
which two codes differ then follows the angle between the vectors.

Codes are cut into substrings, each with an index of its own. Two codes that differ in fewer
than ``m (s + 1)`` bits differ in at most ``s`` bits in one of their ``m`` substrings, so looking
up every substring that near finds all of them. What is found is ranked by the vectors
themselves. The worst result kept tells how far better ones may lie, and the search ends when
all codes that near have been looked up. Where that would take more lookups than there are codes,
the codes are compared one after another instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicmart.llm.common import has_numbers, padded, staged

#: Vectors and queries that are compared in one task.
BLOCK, QUERIES = 16_384, 8_192
#: Vectors on which the rotations are learned.
SAMPLE = 10_000
#: Bits of a code, at least, and of its substrings.
BITS, PIECE = 256, 16
#: Differing bits within a substring that are looked up.
NEAR = 1
#: Standard deviations by which the codes of near vectors may differ more than expected.
MARGIN = 1.7


def learned_rotations(sample: np.ndarray, bits: int = BITS, rounds: int = 15) -> np.ndarray:
    """Directions whose signs make up a code: enough rotations, each fitted to the signs that it gives."""
    width = sample.shape[1]
    random, found = np.random.default_rng(7), []
    for _ in range(-(-bits // width)):
        rotation = np.linalg.qr(random.normal(size=(width, width)))[0]
        for _ in range(rounds if len(sample) else 0):
            left, _, right = np.linalg.svd(sample.T @ np.where(sample @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        found.append(rotation)
    return np.concatenate(found, axis=1)[:, :bits]


def with_norm(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors of equal length ``longest``: one more component makes up for what each lacks, so angles order inner products."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, rest]) / longest


class Index:
    """The codes of a block of vectors, by each of their substrings."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, planes: np.ndarray, longest: float):
        self.ids, self.vectors, self.planes, self.longest = ids, vectors, planes, longest
        self.bits = planes.shape[1]
        self.pieces = self._code(with_norm(vectors, longest))
        self.words = np.ascontiguousarray(self.pieces).view(np.uint64)
        self.order = np.argsort(self.pieces, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.pieces, self.order, axis=0)
        flips = [0, *(sum(1 << k for k in bits) for n in range(1, NEAR + 1) for bits in combinations(range(PIECE), n))]
        self.flips = [np.array([f for f in flips if f.bit_count() == n], np.uint16) for n in range(NEAR + 1)]

    def _code(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.planes > 0, axis=1).view(np.uint16)

    def lookup(self, code: np.ndarray, apart: int) -> np.ndarray:
        """The vectors that have a substring which differs from that of ``code`` in exactly ``apart`` bits."""
        found = []
        for piece, own in enumerate(code):
            values = own ^ self.flips[apart]
            column = self.sorted[:, piece]
            for a, b in zip(np.searchsorted(column, values), np.searchsorted(column, values, side="right"), strict=True):
                if a < b:
                    found.append(self.order[a:b, piece])
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)

    def reach(self, score: float, length: float) -> float:
        """In how many bits the code of a vector with this inner product or a higher one differs, with few exceptions."""
        share = np.arccos(np.clip(score / (length * self.longest), -1, 1)) / np.pi
        return self.bits * share + MARGIN * np.sqrt(self.bits * share * (1 - share)) + 1

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` ids with the highest inner products, best first, and those products."""
        length = float(np.sqrt((query ** 2).sum()))
        code = self._code(np.append(query / length, 0.0)[None])[0]
        seen = self.ids == own
        best, scores = np.zeros(0, np.int64), np.zeros(0)

        def look(at: np.ndarray) -> None:
            nonlocal best, scores
            at = at[~seen[at]]
            seen[at] = True
            all_, all_scores = np.append(best, at), np.append(scores, (self.vectors[at] * query).sum(axis=1))
            by = np.lexsort((self.ids[all_], -all_scores))[:k]
            best, scores = all_[by], all_scores[by]

        def missing(radius: float) -> bool:
            return len(best) < k or self.reach(scores[-1], length) > radius

        for apart in range(NEAR + 1):
            look(self.lookup(code, apart))
            if not missing(len(code) * (apart + 1) - 1):
                return self.ids[best], scores
        differ = np.bitwise_count(self.words ^ code.view(np.uint64)).sum(axis=1, dtype=np.int64)
        nearest = min(len(differ), 4 * k + 1)
        look(np.argpartition(differ, nearest - 1)[:nearest])
        look(np.flatnonzero(differ <= (self.reach(scores[-1], length) if len(best) == k else self.bits)))
        return self.ids[best], scores


def _compared(k: int, width: int, planes: np.ndarray, longest: float):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if len(vectors) and len(queries):
            index = Index(vectors["vec_id"].to_numpy(), padded(vectors["embedding"].combine_chunks(), width), planes, longest)
            for own, query in zip(queries["vec_id"].to_pylist(), padded(queries["embedding"].combine_chunks(), width), strict=True):
                ids, scores = index.search(own, query, k)
                out.append((np.full(len(ids), own), ids, scores))
        query_id, vec_id, score = (np.concatenate(c) for c in zip(*out, strict=True)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    return run


def _dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
    """Deal rows into ``blocks`` of one side, each to meet every block of the other side."""
    return rows.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each row of ``queries`` about the ``k`` rows of ``vectors`` with the highest inner product.

    Both have ``vec_id`` and ``embedding``. Vectors that are null, zero or empty or hold a null or
    non-finite component take no part; shorter ones count as continued with zeros. A query never
    finds its own ``vec_id``; ties go to the smaller one. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; fewer than ``k`` rows where there are no more vectors.
    """
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    vectors, queries = (rows.select("vec_id", "embedding").where(has_numbers("embedding")).where(F.exists("embedding", lambda x: x != 0)) for rows in (vectors, queries))
    vectors = staged(vectors.withColumn("length", length), "vectors")
    count, longest, width = vectors.agg(F.count("*"), F.max("length"), F.max(F.size("embedding"))).first()
    asked, widest = queries.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count or not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = max(width, widest)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(-(-count // SAMPLE))) == 0).select("embedding").limit(2 * SAMPLE).toArrow()
    planes = learned_rotations(with_norm(padded(sample["embedding"].combine_chunks(), width), longest))

    blocks, query_blocks = -(-count // BLOCK), -(-asked // QUERIES)
    keys = ["block", "query_block"]
    found = (_dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*keys)
             .cogroup(_dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*keys))
             .applyInArrow(_compared(k, width, planes, longest), "query_id long, vec_id long, score double"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
