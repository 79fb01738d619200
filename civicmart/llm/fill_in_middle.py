"""Rearranging texts so that a model learns to fill in a missing middle.

A unit is a word with the white space before it, or white space that ends a text. Texts
are cut between units, on their UTF-8 bytes and eight bytes at a time: arithmetic on 64-bit
words marks the last byte of each unit, the marks of a word are counted at once, and running
sums tell which word holds the unit looked for. Only in that word are marks told apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm.common import batches_by_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes of text that a task holds as words at a time.
TEXT_BYTES = 1 << 22

HIGH = np.uint64(0x8080808080808080)
LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
ONES = 0x0101010101010101


@dataclass(frozen=True)
class Shares:
    """Percent of the texts that are rearranged, and of those, percent with the suffix first."""

    rearranged: int = 50
    suffix_first: int = 80


def _spaces(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a space or one of the characters 9 to 13."""
    low = words & LOW  # so that no sum carries into the next byte
    control = (low + np.uint64(ONES * (0x80 - 9))) & ~(low + np.uint64(ONES * (0x80 - 14)))
    space = ~((low ^ np.uint64(ONES * 0x20)) + LOW)
    return (control | space) & ~words & HIGH


class Units:
    """Where the units of several texts end."""

    def __init__(self, texts: list[bytes]):
        buffer = b"".join(text.ljust(len(text) // 8 * 8 + 8) for text in texts)  # whole words, and a space after each text
        sizes = np.array([len(text) for text in texts], np.int64)
        self._first = np.append(0, np.cumsum(sizes // 8 + 1))
        spaces = _spaces(np.frombuffer(buffer, "<u8"))
        following = (spaces >> np.uint64(8)) | (np.append(spaces[1:], np.uint64(0)) << np.uint64(56))
        self._marks = ~spaces & following & HIGH
        last = self._first[:-1] * 8 + sizes - 1
        trailing = np.flatnonzero(sizes > 0)
        trailing = trailing[(spaces[last[trailing] >> 3] >> ((last[trailing] & 7) * 8 + 7).astype(np.uint64) & np.uint64(1)) > 0]
        self._marks[last[trailing] >> 3] |= np.uint64(0x80) << ((last[trailing] & 7) * 8).astype(np.uint64)
        self._sums = np.append(0, np.cumsum(np.bitwise_count(self._marks), dtype=np.int64))
        self.counts = self._sums[self._first[1:]] - self._sums[self._first[:-1]]

    def ends(self, number: np.ndarray) -> np.ndarray:
        """The byte in each text after its first ``number`` units."""
        rank = self._sums[self._first[:-1]] + number
        word = np.maximum(np.searchsorted(self._sums, rank) - 1, 0)  # the first word with so many marks up to its end
        before = rank - self._sums[word] - 1
        marks = self._marks[word]
        for k in range(7):
            marks = np.where(before > k, marks & (marks - np.uint64(1)), marks)
        lowest = marks & (~marks + np.uint64(1))
        place = np.bitwise_count(lowest - np.uint64(1)).astype(np.int64) >> 3
        return np.where(number > 0, (word - self._first[:-1]) * 8 + place + 1, 0)


def _draws(seed: int, doc_id: object) -> tuple[int, ...]:
    """Four even draws below 2**32 that depend on the seed and the document alone."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[k:k + 4], "big") for k in (0, 4, 8, 12))


def _rearranged(seed: int, shares: Shares):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_by_bytes(batches, "text", TEXT_BYTES):
            texts = [text or b"" for text in table["text"].to_pylist()]
            units = Units(texts)
            draws = np.array([_draws(seed, doc_id) for doc_id in table["doc_id"].to_pylist()], np.int64)
            cuts = np.sort(draws[:, :2] % (units.counts[:, None] + 1), axis=1)
            forms, outputs, prefixes, middles = [], [], [], []
            for text, a, b, (_, _, change, order) in zip(texts, units.ends(cuts[:, 0]), units.ends(cuts[:, 1]), draws.tolist(), strict=True):
                if not text or change % 100 >= shares.rearranged or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    form, output, lengths = "plain", text, (None, None)
                else:
                    prefix, middle, suffix = text[:a], text[a:b], text[b:]
                    form = "spm" if order % 100 < shares.suffix_first else "psm"
                    first = SUFFIX + suffix + PREFIX + prefix if form == "spm" else PREFIX + prefix + SUFFIX + suffix
                    output, lengths = first + MIDDLE + middle, (len(prefix.decode()), len(middle.decode()))
                forms.append(form)
                outputs.append(output)
                prefixes.append(lengths[0])
                middles.append(lengths[1])
            yield pa.RecordBatch.from_arrays([
                table["doc_id"].combine_chunks(), pa.array(units.counts), pa.array(forms), pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()),
                pa.array(outputs, pa.binary()).cast(pa.string()),
            ], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return run


def rearrange(docs: DataFrame, seed: int = 42, shares: Shares = Shares()) -> DataFrame:
    """Move the middle of some texts to their end, behind marks.

    Returns a row per row of ``docs``: ``doc_id``, ``n`` (units), ``form`` (plain, psm or
    spm), ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``. The draws
    depend on ``seed`` and ``doc_id`` only, so repeated rows are cut alike. A null text counts
    as empty; empty texts and those that contain a mark stay as they are.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.encode("text", "UTF-8").alias("text"))
    return rows.mapInArrow(_rearranged(seed, shares), f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(form: Column, output: Column) -> Column:
    """The text that ``rearrange`` had, from what it made of it."""
    parts = F.split(output, "<[PSM]>")  # nothing precedes the first mark
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
