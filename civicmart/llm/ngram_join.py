"""Groups of documents whose word n-grams overlap (an exact Jaccard join).

The overlap of two documents is an entry of the product of the document by n-gram
incidence matrix with its transpose. Only parts of that product are computed:

1. Documents with equal sets become one class, so copies cost nothing further.
2. Two sets of the required similarity share one of their rarest n-grams. How many of
   those count follows from the set's size. To order them, the sets that hold an n-gram
   are counted over the cluster, for a fixed part of the hash space; its rarest come first.
   Each n-gram that several classes have among their first is a column; its classes are
   dealt into blocks of bounded size. Most documents have enough n-grams of their own and
   take no further part.
3. Bounds from the sizes, and from how many n-grams two sets have in each region of the
   hash space, discard pairs that cannot be similar enough. The remaining pairs connect
   classes to clusters; copies meet in many columns, but each has one cluster.
4. The members of a cluster bring their whole sets, again in blocks of bounded size, and
   the overlaps of a pair of blocks are counted by multiplying their incidence matrices.
   A spanning forest of the links leaves the task, not every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.common import Workspace, batches_by_bytes, changes, rows_with_keys, sorted_chunks, staged, whole_groups
from civicmart.llm.components import connected_components
from civicmart.llm.hashing import SubstringHashes, mix

#: Rows of one block of the product, and bytes that they bring.
BLOCK, BLOCK_BYTES = 512, 1 << 24
#: Regions of the hash space in which the n-grams of a set are counted.
REGIONS = 256
#: Rows that are compared at a time; a pair of blocks stays together.
ROWS = 20_000
#: Rows whose n-grams are counted at a time.
COUNTED_ROWS = 200_000
#: Bytes of text that one task shingles at a time.
TEXT_BYTES = 1 << 19


def shingles(texts: pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word n-grams of each text: (row, hash), sorted.

    A-Z are lower-cased and words are runs of anything but ASCII white space. A text of
    fewer words has one shingle, of all its words; one without words has none.
    """
    data = [(t or "").encode() for t in texts.to_pylist()]
    buffer = np.frombuffer(b" ".join([*data, b""]), np.uint8).copy()
    upper = (buffer >= 65) & (buffer <= 90)
    buffer[upper] |= 32
    word = ~((buffer == 32) | ((buffer >= 9) & (buffer <= 13)))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    rows = np.searchsorted(np.cumsum([len(t) + 1 for t in data]), starts, side="right")
    words = SubstringHashes(buffer).of(starts, ends)
    counts = np.bincount(rows, minlength=len(data))
    first = np.cumsum(counts) - counts
    value = np.zeros(len(words), np.uint64)
    for k in range(n):  # a text of fewer words than n has only its first position; what lies beyond its end counts as 0
        at = np.arange(len(words)) + k
        inside = at < (first + counts)[rows]
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, words[np.minimum(at, len(words) - 1)], np.uint64(0)) + np.uint64(k + 1)) if len(words) else value
    position = np.arange(len(words)) - first[rows]
    valid = position <= np.maximum(counts[rows] - n, 0)
    rows, value = rows[valid], value[valid]
    order = np.lexsort((value, rows))
    rows, value = rows[order], value[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (value[1:] != value[:-1])
    return rows[new], value[new]


def digests(rows: np.ndarray, value: np.ndarray, count: int) -> np.ndarray:
    """A 128-bit digest of the set of each row; equal sets have equal digests."""
    out = np.zeros((count, 2), np.uint64)
    np.add.at(out[:, 0], rows, mix(value ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
    np.add.at(out[:, 1], rows, mix(value * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(1)))
    return out


def _ordering(value: np.ndarray, percent: int) -> np.ndarray:
    """Which n-grams are counted: a fixed part of the hash space, twice as large as a prefix needs."""
    return (value >> np.uint64(48)) < np.uint64(min(1 << 16, (1 << 16) * 2 * (100 - percent) // 100))


def _prefix_length(size: np.ndarray, percent: int) -> np.ndarray:
    """Two similar sets share one of so many of their first n-grams, in any common order."""
    return size - -(-percent * size // 100) + 1


def _profiles(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: ``size``, ``node`` (a digest of its set), ``id`` (a part of it) and ``regions``.

    ``counted`` of its n-grams are ordered by their frequency, and ``first`` of those belong to its prefix.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_by_bytes(batches, "text", TEXT_BYTES):
            rows, value = shingles(table["text"], n)
            count = len(table)
            regions = np.bincount(rows * REGIONS + (value & np.uint64(REGIONS - 1)).astype(np.int64), minlength=count * REGIONS)
            regions = regions.astype(np.uint8).reshape(count, REGIONS)  # modulo 256
            sets, size = digests(rows, value, count), np.bincount(rows, minlength=count)
            counted = np.bincount(rows[_ordering(value, percent)], minlength=count)
            yield pa.RecordBatch.from_arrays([
                table["doc_id"].combine_chunks(), pa.array(size), pa.array(map(bytes, sets), pa.binary()), pa.array(sets[:, 0].copy().view(np.int64)),
                pa.array(counted), pa.array(np.minimum(counted, _prefix_length(size, percent))), pa.array(map(bytes, regions), pa.binary()),
            ], names=["doc_id", "size", "node", "id", "counted", "first", "regions"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, size long, node binary, id long, counted long, first long, regions binary")


def _first_grams(n: int, percent: int):
    """The n-grams that may be among the first of a set: the counted ones and, after those in the order, others by their hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_by_bytes(batches, "text", TEXT_BYTES):
            rows, value = shingles(table["text"], n)
            ids = digests(rows, value, len(table))[:, 0].copy()
            _, first = np.unique(ids, return_index=True)
            new = np.isin(rows, first)  # copies side by side count once
            rows, value = rows[new], value[new]
            size, counted = np.bincount(rows, minlength=len(table)), _ordering(value, percent)
            order = np.lexsort((value, ~counted, rows))
            rank = np.arange(len(rows)) - (np.cumsum(size) - size)[rows]
            keep = order[counted[order] | (rank < _prefix_length(size, percent)[rows])]
            yield pa.RecordBatch.from_arrays([pa.array(value[keep].view(np.int64)), pa.array(ids[rows[keep]].view(np.int64)), pa.array(counted[keep])], names=["gram", "id", "counted"])

    return run


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted rows, the n-grams that several sets have, with how many.

    One that may go on in another chunk or task counts as the most frequent in each of them.
    """
    for chunk, group, goes_on in sorted_chunks(batches, ["gram"], len, COUNTED_ROWS):
        new = changes(chunk["gram"].to_numpy(), chunk["id"].to_numpy())
        holders = np.where(goes_on, np.iinfo(np.int32).max, np.bincount(group, weights=new)[group])
        keep = pa.array(np.flatnonzero(new & (holders > 1)))
        if len(keep):
            yield from chunk.append_column("holders", pa.array(holders.astype(np.int32))).take(keep).to_batches()


def _shared_prefixes(docs: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """The first n-grams of each set, rarest first, that other sets have too: ``node`` and ``gram``.

    A set with enough n-grams of its own to fill its prefix has none and links with nothing.
    """
    order = ["gram", "id"]
    shared = (docs.select("text").mapInArrow(_first_grams(n, percent), "gram long, id long, counted boolean")
              .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_holders, "gram long, id long, counted boolean, holders int")
              .groupBy("id").agg(F.array_sort(F.collect_set(F.when(F.col("counted"), F.struct("holders", "gram")))).alias("counted_grams"),
                                 F.collect_set(F.when(~F.col("counted"), F.col("gram"))).alias("others")))
    own = F.col("counted") - F.size("counted_grams")
    rarest = F.slice("counted_grams", F.lit(1), F.greatest(F.col("first") - own, F.lit(0)).cast("int"))
    return members.join(shared, "id").select("node", F.explode(F.concat(F.transform(rarest, lambda x: x["gram"]), "others")).alias("gram"))


def _possible(percent: int):
    """Classes that the bounds allow to be similar, as a forest for each pair of blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, group in whole_groups(batches, ["gram", "low", "high"], len, ROWS):
            size = chunk["size"].to_numpy()
            counts = np.frombuffer(b"".join(chunk["regions"].to_pylist()), np.uint8).reshape(len(chunk), REGIONS)
            cluster, links = np.arange(len(chunk)), []
            for apart in range(1, int(np.bincount(group).max())):
                a = np.flatnonzero(group[apart:] == group[:-apart])
                a = a[100 * np.minimum(size[a], size[a + apart]) >= percent * np.maximum(size[a], size[a + apart])]
                differ = counts[a] - counts[a + apart]  # modulo 256
                differ = np.minimum(differ, -differ).sum(axis=1, dtype=np.int64)  # at most what one set has and the other lacks
                a = a[(100 + percent) * differ <= (100 - percent) * (size[a] + size[a + apart])]
                if len(a):
                    links.append(np.stack([a, a + apart]))
            if not links:
                continue
            a, b = np.concatenate(links, axis=1)
            while (cluster[a] != cluster[b]).any():
                least = np.minimum(cluster[a], cluster[b])
                np.minimum.at(cluster, a, least)
                np.minimum.at(cluster, b, least)
            member = np.flatnonzero(cluster != np.arange(len(chunk)))
            nodes = chunk["node"].combine_chunks()
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(cluster[member])), nodes.take(pa.array(member))], names=["a", "b"])

    return run


def _forest(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets that are similar enough: a tree for each connected group."""
    size = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), size)
    shared = np.bincount(column) > 1  # n-grams of one row add to no overlap
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    overlap = np.zeros((len(sets), len(sets)))
    width = min(4096, int(shared.sum()))
    for start in range(0, int(shared.sum()), 4096):  # blocks of columns, so memory is bounded
        here = (column >= start) & (column < start + width)
        part = np.zeros((len(sets), width), np.float32)
        part[row[here], column[here] - start] = 1
        overlap += part @ part.T
    overlap = overlap.astype(np.int64)
    linked = 100 * overlap >= percent * (size[:, None] + size - overlap)
    seen, edges = np.zeros(len(sets), bool), []
    for root in range(len(sets)):
        todo = [] if seen[root] else [root]
        seen[root] = True
        while todo:
            at = todo.pop()
            new = np.flatnonzero(linked[at] & ~seen)
            seen[new] = True
            edges += [(at, k) for k in new]
            todo += list(new)
    return edges


def _links(percent: int):
    """Links within each pair of blocks of a cluster, from rows sorted by them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, group in whole_groups(batches, ["cluster", "low", "high"], lambda t: t["shingles"].nbytes, TEXT_BYTES):
            flat = chunk["shingles"].combine_chunks()
            ends, values, nodes = flat.offsets.to_numpy(), flat.values.to_numpy(), chunk["node"].to_pylist()
            starts = np.flatnonzero(changes(group))
            edges = []
            for a, b in zip(starts, np.append(starts[1:], len(group)), strict=True):
                if b - a > 1:
                    edges += [(nodes[a + x], nodes[a + y]) for x, y in _forest([values[ends[k]:ends[k + 1]] for k in range(a, b)], percent)]
            if edges:
                x, y = zip(*edges, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()), pa.array(y, pa.binary())], names=["a", "b"])

    return run


def _in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Deal the nodes of each ``group`` into blocks, and every block to all pairs (``low``, ``high``) it is part of.

    ``bytes`` is what a node brings to each of its pairs. Groups of one node are left out.
    """
    sizes = (rows.groupBy(group).agg(F.count("*").alias("count"), F.sum("bytes").alias("bytes")).where("count > 1")
             .select(group, F.ceil(F.greatest(F.col("count") / BLOCK, F.col("bytes") / BLOCK_BYTES)).cast("int").alias("blocks")))
    return (rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(group, "node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))


def jaccard_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles`` (the set's size) and
    ``component_id``, the smallest ``doc_id`` reachable over links, itself included. Null
    texts and texts without words have no shingles and link with nothing. Repeated rows
    have equal sets and share a component.
    """
    with Workspace(docs.sparkSession, "ngram-join") as work:
        profiles = work.staged(_profiles(docs, n, percent), "profiles")
        classes = work.staged(profiles.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"),
                                                                             *(F.first(c).alias(c) for c in ("id", "counted", "first", "regions"))), "classes")
        prefixes = work.staged(_shared_prefixes(docs, classes, n, percent), "prefixes")
        keys = ["gram", "low", "high"]
        postings = _in_blocks(prefixes.withColumn("bytes", F.lit(REGIONS)), "gram")
        possible = connected_components(
            postings.join(classes.select("node", "size", "regions"), "node").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(_possible(percent), "a binary, b binary"))

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in batches_by_bytes(batches, "text", TEXT_BYTES):
                rows, value = shingles(table["text"], n)
                ends = np.append(0, np.cumsum(np.bincount(rows, minlength=len(table))))
                nodes = pa.array(map(bytes, digests(rows, value, len(table))), pa.binary())
                yield pa.RecordBatch.from_arrays([nodes, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(value.view(np.int64)))], names=["node", "shingles"])

        wanted = work.staged(classes.join(possible, "node", "left_semi").select("doc_id").distinct(), "wanted")
        candidates = rows_with_keys(docs.select("doc_id", "text"), wanted, "doc_id").mapInArrow(sets, "node binary, shingles array<long>").dropDuplicates(["node"])
        keys = ["cluster", "low", "high"]
        lengths = classes.select("node", (8 * F.col("size")).alias("bytes"))
        clusters = _in_blocks(possible.join(lengths, "node").select("node", "bytes", F.xxhash64("root").alias("cluster")), "cluster")
        links = (clusters.join(candidates, "node").repartition(*keys).sortWithinPartitions(*keys)
                 .mapInArrow(_links(percent), "a binary, b binary"))
        roots = connected_components(links)
        grouped = classes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        named = grouped.join(smallest, "root").select("node", "component_id")
        return staged(profiles.select("doc_id", "size", "node").join(named, "node", "left")
                      .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")), "ngram-groups")
