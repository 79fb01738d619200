"""Exact search for the highest inner products, with M-trees.

The vectors of each task are put into M-trees. A node has a centre, the radius around it that
covers everything below, and the distance to its parent's centre. For a query ``q`` and a
node with centre ``c`` and radius ``r``, no product below exceeds ``q.c + |q| r``. A search
opens the nodes with the highest such bound first and ends when none can beat the results
it has. Stored parent distances bound a child before anything is computed with its centre.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicmart.llm.common import has_numbers, padded, staged

#: Vectors in a leaf page, and in one tree.
PAGE, TREE = 128, 16_384
#: Queries that are sent to all tasks at a time.
QUERIES = 20_000


@dataclass
class Node:
    """A page: either child nodes or vectors, both by falling distance from ``centre``."""

    centre: np.ndarray
    radius: float
    distances: np.ndarray  # of the children's centres, or of the vectors
    children: list["Node"]
    reach: np.ndarray  # distance plus the child's own radius
    ids: np.ndarray
    vectors: np.ndarray


def build(ids: np.ndarray, vectors: np.ndarray, page: int = PAGE) -> Node:
    """An M-tree over ``vectors``. A full page is split between objects that lie far apart."""
    centre = vectors[len(vectors) // 2].astype(float)
    distance = np.sqrt(((vectors - centre) ** 2).sum(axis=1, dtype=float))
    if len(ids) <= page or not distance.any():
        by = np.lexsort((ids, -distance))
        return Node(centre, float(distance.max()), distance[by], [], distance[by], ids[by], vectors[by])
    routes = [int(distance.argmax())]
    nearest = np.full(len(ids), np.inf)
    while True:
        nearest = np.minimum(nearest, np.sqrt(((vectors - vectors[routes[-1]]) ** 2).sum(axis=1, dtype=float)))
        if len(routes) == 16 or not nearest.any():
            break
        routes.append(int(nearest.argmax()))
    gap = np.stack([((vectors - vectors[r]) ** 2).sum(axis=1, dtype=float) for r in routes])
    home = gap.argmin(axis=0)
    children = [build(ids[home == k], vectors[home == k], page) for k in range(len(routes)) if (home == k).any()]
    apart = np.array([np.sqrt(((c.centre - centre) ** 2).sum()) for c in children])
    reach = apart + [c.radius for c in children]
    by = np.argsort(-reach)
    return Node(centre, float(distance.max()), apart[by], [children[k] for k in by], reach[by], ids[:0], vectors[:0])


def search(tree: Node, own: int, query: np.ndarray, k: int, best: list[tuple[int, int]]) -> None:
    """Bring ``best``, up to ``k`` of (-score, id) in order, up to date with the vectors in ``tree``."""
    length = float(np.sqrt((query.astype(float) ** 2).sum()))
    slack = 1e-9 * (1 + length * float(np.abs(tree.centre).sum() + tree.radius))  # for rounding in bounds
    product = float(query @ tree.centre)
    todo = [(-(product + length * tree.radius), 0, product, tree)]
    count = 0
    while todo:
        bound, _, product, node = heappop(todo)
        least = -best[-1][0] if len(best) == k else -np.inf
        if -bound + slack < least:
            return
        # the parent distance alone rules out what lies too near the centre to reach the score needed
        near = int(np.searchsorted(-node.reach, -(least - slack - product) / length, side="right")) if length and least > -np.inf else len(node.reach)
        if not near:
            continue
        if node.children:
            for child in node.children[:near]:
                there = float(query @ child.centre)
                count += 1
                heappush(todo, (-(there + length * child.radius), count, there, child))
            continue
        ids, scores = node.ids[:near], node.vectors[:near] @ query
        good = np.flatnonzero((scores >= least) & (ids != own))
        if len(good):
            good = good[np.lexsort((ids[good], -scores[good]))[:k]]
            best[:] = sorted([*best, *zip((-scores[good]).tolist(), ids[good].tolist(), strict=True)])[:k]


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: each component ``x`` as floor(1024 x).

    Rows with a null or non-finite component, or no vector, are left out.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    return embeddings.where(F.col("vec_id").isNotNull() & has_numbers("embedding")).select("vec_id", F.transform(value, lambda x: F.floor(x * 1024)).alias("vector"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the highest inner product.

    Both have ``vec_id`` and ``vector`` (whole numbers; a shorter vector goes on with zeros). A
    query never finds its own ``vec_id``; ties go to the smaller one. Of queries that repeat a
    ``vec_id`` the smallest vector counts, while each repeated row of ``vectors`` can be found.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer than ``k`` rows where
    there are no more vectors.
    """
    spark = vectors.sparkSession
    vectors = staged(vectors, "vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    rows, found = queries.groupBy("vec_id").agg(F.min("vector").alias("vector")).toLocalIterator(), None
    while block := list(islice(rows, QUERIES)):
        points = np.zeros((len(block), max(width, *(len(r.vector) for r in block), 0)), np.int64)
        for point, row in zip(points, block, strict=True):
            point[:len(row.vector)] = row.vector
        sent = spark.sparkContext.broadcast((np.array([r.vec_id for r in block]), points[:, :width]))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, points = sent.value
            best: list[list] = [[] for _ in ids]

            def look(held: list[pa.RecordBatch]) -> None:
                table = pa.Table.from_batches(held).combine_chunks()
                tree = build(table["vec_id"].to_numpy(), padded(table["vector"].combine_chunks(), width, np.int64))
                for own, query, results in zip(ids.tolist(), points, best, strict=True):
                    search(tree, own, query, k, results)

            held: list[pa.RecordBatch] = []
            for batch in batches:
                for start in range(0, len(batch), TREE):
                    held.append(batch.slice(start, TREE))
                    if sum(map(len, held)) >= TREE:
                        look(held)
                        held = []
            if held:
                look(held)
            out = [(own, vec_id, -score) for own, results in zip(ids.tolist(), best, strict=True) for score, vec_id in results]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names=["query_id", "vec_id", "score"])

        part = staged(vectors.mapInArrow(run, "query_id long, vec_id long, score long"), "nearest")
        sent.unpersist()
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
