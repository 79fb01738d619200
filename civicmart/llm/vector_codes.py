"""Compressing vectors to short codes by product quantisation.

A vector is cut into equal parts, and each part becomes the index of the nearest of a few
typical ones, its codebook entry. The codebooks are found by Lloyd's rounds. The parts of a
task's vectors are put into cover trees once. A node covers its points within a radius around
its centre. If its centre is nearer to one entry than to any other by more than twice that
radius, so are all its points, and running sums give their total at once. Only
ambiguous nodes are opened, and only the points of ambiguous leaves are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.common import Workspace, has_numbers, padded

#: Whole numbers per unit of a component. Components beyond ``LARGEST`` count as that, which keeps squares exact.
SCALE, LARGEST = 4096, 1 << 26
#: Vectors in one tree, and points that a node need not divide further.
TREE, LEAF = 4096, 16


@dataclass
class CoverTree:
    """Points in an order in which each node's are neighbours, and the nodes, level by level."""

    points: np.ndarray
    start: np.ndarray
    end: np.ndarray
    centre: np.ndarray  # the place of a point
    radius: np.ndarray
    child: np.ndarray  # the first child; the others follow it
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple["CoverTree", np.ndarray]:
        """A tree, and the number that each of its points had in ``points``."""
        order = np.arange(len(points))
        far = np.sqrt(((points - points[0]) ** 2).sum(axis=1, dtype=float))
        nodes, families = [(0, len(points), 0, far)], []
        for start, end, centre, far in nodes:  # grows on the way
            family = len(nodes)
            if end - start > LEAF and far.max() > 0:
                members, cover = order[start:end], far.max() / 2
                home, gap = np.zeros(len(members), np.int64), far
                centres, open_ = [centre], far > cover
                while open_.any():  # centres lie further apart than each covers
                    new = int(np.argmax(np.where(open_, gap, -1)))
                    distance = np.sqrt(((points[members] - points[members[new]]) ** 2).sum(axis=1, dtype=float))
                    closer = distance < gap
                    home[closer], gap = len(centres), np.minimum(gap, distance)
                    centres.append(members[new])
                    open_ = gap > cover
                by = np.argsort(home, kind="stable")
                order[start:end], gap = members[by], gap[by]
                sizes = np.bincount(home, minlength=len(centres))
                at = 0
                for point, size in zip(centres, sizes.tolist(), strict=True):
                    if size:
                        nodes.append((start + at, start + at + size, point, gap[at:at + size]))
                        at += size
            families.append((family, len(nodes) - family))
        place = np.argsort(order)
        start, end, centre = (np.array([node[k] for node in nodes], np.int64) for k in range(3))
        child, children = np.array(families, np.int64).T
        return cls(points[order], start, end, place[centre], np.array([node[3].max() for node in nodes]), child, children), order

    @cached_property
    def sums(self) -> np.ndarray:
        return np.concatenate([np.zeros((1, self.points.shape[1]), np.int64), np.cumsum(self.points, axis=0)])

    def assign(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Whole nodes and single points with their nearest entry of ``book``: (node, entry, point, entry). The first of equally near ones counts."""
        whole, single = [], []
        level = np.zeros(1, np.int64)
        while len(level):
            gap = np.sqrt(((self.points[self.centre[level], None] - book) ** 2).sum(axis=2, dtype=float))
            nearest = gap.argmin(axis=1)
            least = gap[np.arange(len(level)), nearest]
            gap[np.arange(len(level)), nearest] = np.inf
            sure = gap.min(axis=1) - least > 2 * self.radius[level] + 1e-6 * (1 + least)  # more than roots are rounded by
            whole.append(np.stack([level[sure], nearest[sure]]))
            level = level[~sure]
            leaves = level[self.children[level] == 0]
            at = _ranges(self.start[leaves], self.end[leaves])
            if len(at):
                single.append(np.stack([at, _distances(self.points[at], book).argmin(axis=1)]))
            inner = level[self.children[level] > 0]
            level = _ranges(self.child[inner], self.child[inner] + self.children[inner])
        return (*np.concatenate(whole, axis=1), *np.concatenate(single or [np.zeros((2, 0), np.int64)], axis=1))

    def totals(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many points each entry gets, and their sum."""
        node, own, point, entry = self.assign(book)
        count, total = np.zeros(len(book), np.int64), np.zeros_like(book)
        np.add.at(count, own, self.end[node] - self.start[node])
        np.add.at(total, own, self.sums[self.end[node]] - self.sums[self.start[node]])
        np.add.at(count, entry, 1)
        np.add.at(total, entry, self.points[point])
        return count, total

    def entries(self, book: np.ndarray) -> np.ndarray:
        """The nearest entry of every point."""
        node, own, point, entry = self.assign(book)
        out = np.zeros(len(self.points), np.int64)
        out[_ranges(self.start[node], self.end[node])] = np.repeat(own, self.end[node] - self.start[node])
        out[point] = entry
        return out


def _distances(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return ((points[:, None] - book) ** 2).sum(axis=2)


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end."""
    size = end - start
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _whole_numbers(column: pa.ListArray, width: int, parts: int) -> np.ndarray:
    """Vectors as (part, vector, component) in whole numbers."""
    values = np.clip(np.floor(padded(column, width) * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return values.reshape(len(values), parts, width // parts).transpose(1, 0, 2)


FIELDS = [f.name for f in fields(CoverTree)]


def _trees(width: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), TREE):
                for part, points in enumerate(_whole_numbers(batch["embedding"].slice(first, TREE), width, parts)):
                    tree, _ = CoverTree.build(points)
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([getattr(tree, f).tobytes()]) for f in FIELDS)], names=["part", *FIELDS])

    return run


def _totals(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
        for batch in batches:
            for row in batch.to_pylist():
                arrays = {f: np.frombuffer(row[f], float if f == "radius" else np.int64) for f in FIELDS}
                tree = CoverTree(**arrays | {"points": arrays["points"].reshape(-1, books.shape[2])})
                n, s = tree.totals(books[row["part"]])
                count[row["part"]] += n
                total[row["part"]] += s
        part, entry = np.nonzero(count)
        for at in range(books.shape[2]):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array([at] * len(part), pa.int64()), pa.array(total[part, entry, at]), pa.array(count[part, entry])],
                                             names=["part", "entry", "at", "total", "n"])

    return run


def _coded(books: np.ndarray, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), TREE):
                batch = whole.slice(first, TREE)
                code, error = np.zeros((len(batch), len(books)), np.uint8), np.zeros(len(batch), np.int64)
                for part, points in enumerate(_whole_numbers(batch["embedding"], width, len(books))):
                    tree, order = CoverTree.build(points)
                    entry = tree.entries(books[part])
                    code[order, part] = entry
                    error[order] += ((tree.points - books[part][entry]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch["row"], pa.array(map(bytes, code), pa.binary()), pa.array(error)], names=["row", "code", "error"])

    return run


def first_codebooks(vectors: DataFrame, width: int, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids: (part, entry, component)."""
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    return _whole_numbers(pa.array([row.embedding for row in first], pa.list_(pa.float64())), width, parts)


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors in ``embedding``, and the codebooks: (part, entry, component).

    Adds to each row ``code`` (a byte per part) and ``error`` (the squared distance from what the
    code stands for, in whole numbers). Vectors that are null, empty or hold a null or
    non-finite component are left out. Shorter vectors count as continued with zeros, to a
    multiple of ``parts``. With fewer than ``entries`` vectors the codebooks are as small.
    """
    vectors = vectors.where(has_numbers("embedding"))
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or parts
    width = -(-longest // parts) * parts
    books = first_codebooks(vectors, width, parts, entries)
    with Workspace(vectors.sparkSession, "vector-codes") as work:
        trees = work.staged(vectors.select("embedding").mapInArrow(_trees(width, parts), "part int, " + ", ".join(f"{f} binary" for f in FIELDS)), "trees")
        for _ in range(rounds if books.size else 0):
            moved = books.copy()
            sums = trees.mapInArrow(_totals(books), "part long, entry long, at long, total long, n long").groupBy("part", "entry", "at").agg(F.sum("total"), F.sum("n"))
            for part, entry, at, total, n in sums.collect():  # a row for each component of the codebooks
                moved[part, entry, at] = total // n
            if (moved == books).all():
                break
            books = moved
    others = [c for c in vectors.columns if c not in ("code", "error")]
    rows = vectors.select(F.struct(*others).alias("row"), "embedding")
    return rows.mapInArrow(_coded(books, width), rows.select("row", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema).select("row.*", "code", "error"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between them."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
