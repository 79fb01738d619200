"""Removing passages that occur earlier in the corpus, byte for byte.

A byte goes if a string of ``length`` bytes that covers it also starts earlier. All
occurrences of such a string hold the same *anchor*: of its short substrings, the one
with the least hash. So only places with equal anchors are compared:

1. Neighbouring strings with one anchor form a run. Runs are sorted by anchor and content
   over the cluster. A run whose content occurs earlier is a copy as a whole. A run is
   disputed if its anchor also stands in other surroundings.
2. Disputed runs bring their bytes. A string has most of what surrounds its anchor on one
   side, so its run is dealt by the anchor and the nearest bytes on that side, which keeps
   common phrases in different surroundings apart. Strings of one group are sorted as
   suffixes, deep-shallow, and equal ones lie side by side.
3. A group may be larger than a chunk of bounded size, or go on in another task. What is
   first in such a chunk is compared once more by digest, so no group has to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.common import batches_by_bytes, changes, released, small_batches, sorted_chunks, staged
from civicmart.llm.hashing import BASES, SubstringHashes, sliding_minimum
from civicmart.llm.suffix_sort import sort_suffixes, sorted_within

#: Bytes in an anchor; strings shorter than this are never removed.
ANCHOR = 32
#: Bytes of text that a task hashes, and of disputed runs that it sorts, at a time.
TEXT_BYTES = 1 << 17
CHUNK_BYTES = 1 << 19
#: Runs that are looked through at a time.
CHUNK_RUNS = 100_000
#: Strings in a row of a disputed run. Text with a period has runs as long as itself; in parts they spread over tasks.
PART = 64


def _runs(length: int):
    """Runs of strings with one anchor, per text: ``anchor``, ``content``, ``start``, ``count``, ``place``.

    ``place`` is where the anchor lies from the run's start, or -1 if each string holds several
    equal ones. Only in the latter case can a string occur twice within its run.
    """
    width = length - ANCHOR + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_by_bytes(batches, "text", TEXT_BYTES):
            table = table.filter(pc.greater_equal(pc.binary_length(table["text"]), length))
            if not len(table):
                continue
            sizes = pc.binary_length(table["text"]).to_numpy()
            buffer = np.frombuffer(b"".join(table["text"].to_pylist()), np.uint8)
            ends = np.cumsum(sizes, dtype=np.int64)
            hashes = SubstringHashes(buffer)
            grams = hashes.all_of_length(ANCHOR)
            place = np.arange(len(grams), dtype=np.uint64) & np.uint64(127)
            low = sliding_minimum((grams & ~np.uint64(127)) | place, width)
            high = sliding_minimum((grams & ~np.uint64(127)) | (np.uint64(127) - place), width)
            anchor = low >> np.uint64(7)
            tie = (low & np.uint64(127)) != np.uint64(127) - (high & np.uint64(127))
            here = np.arange(len(anchor))
            where = here + (((low & np.uint64(127)).astype(np.int64) - here) & 127)  # the anchor, if there is no tie
            text = np.searchsorted(ends, here, side="right")
            inside = here + length <= ends[text]
            first = np.flatnonzero(changes(anchor, text, inside, tie, np.where(tie, 0, where)))
            count = np.diff(np.append(first, len(anchor)))
            first, count = first[inside[first]], count[inside[first]]
            content = hashes.of(first, first + count - 1 + length)
            rows = pa.array(text[first])
            yield pa.RecordBatch.from_arrays([
                table["doc_id"].combine_chunks().take(rows), table["version"].combine_chunks().take(rows),
                pa.array(anchor[first].astype(np.int64)), pa.array(content.view(np.int64)), pa.array(first - (ends - sizes)[text[first]]),
                pa.array(count, pa.int32()), pa.array(np.where(tie[first], -1, where[first] - first), pa.int32()),
            ], names=["doc_id", "version", "anchor", "content", "start", "count", "place"])

    return run


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted runs, those that are copies of an earlier one and those that are disputed."""
    for chunk, group, goes_on in sorted_chunks(batches, ["anchor"], len, CHUNK_RUNS):
        anchor, content, start = (chunk[c].to_numpy() for c in ("anchor", "content", "start"))
        doc = chunk["doc_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        new = changes(anchor, content)
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        copy = (doc != doc[first]) | (start != start[first])
        contents = np.bincount(group, weights=new)[group]
        disputed = ~copy & ((contents > 1) | (chunk["place"].to_numpy() < 0) | goes_on)
        keep = np.flatnonzero(copy | disputed)
        if len(keep):
            out = chunk.select(["doc_id", "version", "anchor", "start", "count", "place"]).take(keep).append_column("copy", pa.array(copy[keep]))
            yield from out.to_batches()


def _slices(length: int):
    """The bytes of disputed runs, divided by the side of the anchor on which most of a string lies."""
    side = (length - ANCHOR) // 2

    def sides(text: bytes, run: dict) -> Iterator[tuple[int, int, int]]:
        start, count, anchor = run["start"], run["count"], run["start"] + run["place"]
        if run["place"] < 0:
            yield -1, start, count
            return
        left = min(count, max(0, anchor - side - start))  # strings that hold ``side`` bytes before the anchor
        if left:
            yield 2 * crc32(text[anchor - side:anchor]), start, left
        if left < count:
            yield 2 * crc32(text[anchor + ANCHOR:anchor + ANCHOR + side]) + 1, start + left, count - left

    def parts(text: bytes, run: dict) -> Iterator[tuple]:
        for group, first, total in sides(text, run):
            for start in range(first, first + total, PART):
                count = min(PART, first + total - start)
                yield run["anchor"], group, start, count, text[start:start + count - 1 + length]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in released(batches):
            for row in range(len(whole)):
                batch = whole.slice(row, 1)
                text = batch["text"][0].as_py()
                columns = list(zip(*(x for r in batch["runs"][0].as_py() for x in parts(text, r)), strict=True))
                here = pa.array(np.zeros(len(columns[0]), np.int64))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(here), batch["version"].take(here), *map(pa.array, columns, kinds)],
                                                 names=["doc_id", "version", "anchor", "side", "start", "count", "bytes"])

    return run


def _sorted_strings(length: int):
    """Of disputed runs, the strings that occur earlier (``digest`` null) and those a neighbouring chunk may have earlier."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, group, goes_on in sorted_chunks(batches, ["anchor", "side"], lambda t: t["bytes"].nbytes, CHUNK_BYTES):
            compared = (np.bincount(group)[group] > 1) | (chunk["side"].to_numpy() < 0) | goes_on
            if not compared.any():
                continue
            chunk, goes_on = chunk.filter(pa.array(compared)).combine_chunks(), goes_on[compared]
            buffer = np.frombuffer(b"".join(chunk["bytes"].to_pylist()), np.uint8)
            count, start = chunk["count"].to_numpy().astype(np.int64), chunk["start"].to_numpy()
            base = np.cumsum(count - 1 + length) - (count - 1 + length)
            run_of = np.repeat(np.arange(len(count)), count)
            within = np.arange(len(run_of)) - np.repeat(np.cumsum(count) - count, count)
            order, group = sort_suffixes(buffer, base[run_of] + within, length)
            docs = chunk["doc_id"].combine_chunks().dictionary_encode()
            rank = np.argsort(np.argsort(docs.dictionary.to_numpy(zero_copy_only=False)))[docs.indices.to_numpy()]  # of the ids, in their own order
            doc, at = rank[run_of], start[run_of] + within
            by = sorted_within(group, doc[order].astype(np.int64) << 32 | at[order])
            order, group = order[by], group[by]
            first = order[np.maximum.accumulate(np.where(changes(group), np.arange(len(group)), 0))]
            repeated = np.zeros(len(order), bool)
            repeated[order] = (doc[order] != doc[first]) | (at[order] != at[first])
            unsure = ~repeated & goes_on[run_of]
            # neighbouring strings of one run that are all repeated leave as one row
            head = changes(run_of, repeated) | unsure
            heads = np.flatnonzero(head)
            sizes = np.diff(np.append(heads, len(head)))
            keep = (repeated | unsure)[heads]
            heads, sizes = heads[keep], sizes[keep]
            if not len(heads):
                continue
            digest = pa.nulls(len(heads), pa.binary())
            if unsure.any():
                asked = heads[unsure[heads]]
                begin = base[run_of[asked]] + within[asked]
                digests = [SubstringHashes(buffer, b).of(begin, begin + length) for b in BASES]
                digest = pc.replace_with_mask(digest, pa.array(unsure[heads]), pa.array(map(bytes, np.stack(digests, axis=1)), pa.binary()))
            rows = pa.array(run_of[heads])
            yield pa.RecordBatch.from_arrays([chunk["doc_id"].combine_chunks().take(rows), chunk["version"].combine_chunks().take(rows),
                                              pa.array(at[heads]), pa.array(sizes, pa.int32()), digest], names=["doc_id", "version", "start", "count", "digest"])

    return run


def _without(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            kept, spans = [], []
            for text, runs in zip(batch["text"], batch["runs"], strict=True):
                text = text.as_py()
                if runs.is_valid:
                    start, count = (runs.values.field(c).to_numpy().astype(np.int64) for c in ("start", "count"))
                    cover = np.bincount(start, minlength=len(text) + 1) - np.bincount(start + count - 1 + length, minlength=len(text) + 1)
                    gone = np.cumsum(cover)[:-1] > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                    spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                else:
                    spans.append([])
                kept.append(text)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["text", "runs"]).columns, pa.array([k.decode(errors="ignore") for k in kept], pa.string()),
                                              pa.array(kept, pa.binary()), pa.array(spans, kind)],
                                             names=[*batch.drop_columns(["text", "runs"]).schema.names, "text", "kept", "removed"])

    return run


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before it in the same one;
    strings are judged on the input and never cross documents. Returns each row of ``docs``
    with ``kept`` (the remaining UTF-8 bytes), ``text`` (the whole characters among them) and
    ``removed`` (the (start, end) byte spans cut out). A null text counts as empty. Rows that repeat a
    ``doc_id`` count as one document, so equal ones keep the same bytes. ``length`` is
    above 32 and at most 150.
    """
    if not ANCHOR < length <= ANCHOR + 118:
        raise ValueError("length must be over 32 and at most 150 bytes")
    small_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), text.alias("text"))
    order = ["anchor", "content", "doc_id", "start"]
    judged = staged(
        rows.mapInArrow(_runs(length), f"doc_id {kind}, version long, anchor long, content long, start long, count int, place int")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_judge, f"doc_id {kind}, version long, anchor long, start long, count int, place int, copy boolean"), "runs")

    key = ["doc_id", "version"]
    disputed = judged.where("not copy").groupBy(*key).agg(F.collect_list(F.struct("anchor", "start", "count", "place")).alias("runs"))
    slices = staged(rows.join(disputed, key).select(*key, "text", "runs").dropDuplicates(key)
                    .mapInArrow(_slices(length), f"doc_id {kind}, version long, anchor long, side long, start long, count int, bytes binary"), "disputed-runs")
    strings = staged(slices.repartitionByRange("anchor", "side", "doc_id", "start").sortWithinPartitions("anchor", "side", "doc_id", "start")
                     .mapInArrow(_sorted_strings(length), f"doc_id {kind}, version long, start long, count int, digest binary"), "strings")
    unsure = strings.where("digest is not null")
    earliest = unsure.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    later = unsure.join(earliest, "digest").where(F.struct("doc_id", "start") > F.col("earliest"))

    columns = [*key, "start", "count"]
    repeated = (judged.where("copy").select(*columns).union(strings.where("digest is null").select(*columns)).union(later.select(*columns))
                .groupBy(*key).agg(F.collect_list(F.struct("start", "count")).alias("runs")))
    others = [c for c in docs.columns if c not in ("text", "kept", "removed")]
    whole = (docs.select("doc_id", F.xxhash64("text").alias("version"), text.alias("text"), F.struct(*others).alias("row"))
             .join(repeated, key, "left").select("row", "text", "runs"))
    schema = whole.select("row", F.lit("").alias("text"), F.lit(b"").alias("kept"), F.lit(None).cast("array<struct<start:long,end:long>>").alias("removed")).schema
    return whole.mapInArrow(_without(length), schema).select("row.*", "text", "kept", "removed")
