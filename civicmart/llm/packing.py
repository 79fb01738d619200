"""Packing token sequences under several limits at once (vector bin packing).

An example is a vector: its tokens, one segment, and its loss-bearing tokens. Of
the waiting examples that fit into the open sequence, the one with the greatest
dot product with the room left there is placed next, so examples that need much
of what is plentiful come first. When none fits, one is cut to fill the room.

Every partition packs its own rows in one pass, holding a bounded number of
examples, so nothing is shuffled and a lost task can simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.common import released
from civicmart.llm.tokens import ChunkEncoder

#: Examples that wait for a place at one time.
WAITING = 128


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


def tokenized(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """Each document as an example for ``pack``: every id, then ``end_id``, bears loss.

    Returns ``doc_id``, ``ids`` (binary, unsigned 32-bit) and ``loss_from`` (the index
    of the first loss-bearing id). A null text is empty and gives just ``end_id``.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = docs.select("doc_id", F.lit(b"").alias("ids"), F.lit(0).alias("loss_from")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.load(path)
        for whole in released(batches):
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                ids = [x + end for x in encoder.encode(batch["text"].to_pylist())]
                yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.binary()), pa.array([0] * len(ids), pa.int32())],
                                      names=["doc_id", "ids", "loss_from"])

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


class _Packer:
    """The open sequence and the waiting examples of one partition."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.sequence = first_sequence
        self.waiting: list[list] = []  # [key, ids, loss_from, start]
        self.sizes = np.zeros((0, 3))
        self.open: list[tuple] = []  # (example, start, end)
        self.room = self.caps.copy()

    @staticmethod
    def _size(example: list, start: int, end: int) -> tuple[int, int, int]:
        return end - start, 1, max(0, end - max(start, example[2]))

    def add(self, examples: list[list]) -> None:
        self.waiting += examples
        new = [self._size(x, x[3], len(x[1]) // 4) for x in examples]
        self.sizes = np.concatenate([self.sizes, np.array(new, float).reshape(-1, 3)])

    def place(self, leave: int) -> Iterator[tuple]:
        """Place examples until ``leave`` wait; yields the pieces of the sequences that close."""
        while len(self.waiting) > leave:
            match = self.sizes @ (self.room / self.caps ** 2)
            fits = (self.sizes <= self.room).all(axis=1)
            if fits.any():
                k = int(np.argmax(np.where(fits, match, -1.0)))
                self._put(k, len(self.waiting[k][1]) // 4)
            else:
                k = int(np.argmax(match))
                example = self.waiting[k]
                start = example[3]
                free = max(0, example[2] - start)  # ids that bear no loss come first
                length = int(min(self.room[0], free + self.room[2])) if self.room[1] else 0
                if length:
                    self._put(k, start + length)
                else:
                    yield from self.close()
                    continue
            if not self.room[0]:
                yield from self.close()

    def _put(self, k: int, end: int) -> None:
        example = self.waiting[k]
        self.open.append((example, example[3], end))
        self.room = self.room - self._size(example, example[3], end)
        example[3] = end
        if end == len(example[1]) // 4:
            self.waiting[k] = self.waiting[-1]
            self.sizes[k] = self.sizes[-1]
            self.waiting.pop()
            self.sizes = self.sizes[:-1]
        else:
            self.sizes[k] = self._size(example, end, len(example[1]) // 4)

    def close(self) -> Iterator[tuple]:
        """The pieces of the open sequence.

        One that is not full is divided into sequences whose lengths are powers of
        two: those have buckets of their own and need no padding.
        """
        held = sum(end - start for _, start, end in self.open)
        length = int(self.caps[0]) if held == self.caps[0] else 1 << max(0, held.bit_length() - 1)
        offset = 0
        for example, start, end in self.open:
            while start < end:
                take = min(end - start, length - offset)
                yield (example[0], start, take, len(example[1]) // 4, self.sequence, offset,
                       example[1][4 * start:4 * (start + take)])
                start, offset = start + take, offset + take
                if offset == length:
                    held -= length
                    self.sequence += 1
                    length, offset = 1 << max(0, held.bit_length() - 1), 0
        self.open, self.room = [], self.caps.copy()


def pack(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Place every id of ``examples`` (``doc_id``, ``ids``, ``loss_from``) into sequences.

    Returns a row per piece: ``doc_id``, ``start`` and ``length`` in the example,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids``. Each id
    lies in exactly one piece. Examples with null or empty ``ids`` have no pieces;
    repeated rows are packed once each; a null ``loss_from`` counts as 0.
    """
    schema = "doc_id {}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary".format(
        examples.schema["doc_id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(limits, TaskContext.get().partitionId() << 40)
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            kinds = [key_type, *[pa.int64()] * 5, pa.binary()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*pieces, strict=True), kinds, strict=True)], names=names)

        for batch in released(batches):
            key_type = batch.schema.field("doc_id").type
            for start in range(0, len(batch), WAITING):
                part = batch.slice(start, WAITING)
                columns = (part[c].to_pylist() for c in ("doc_id", "ids", "loss_from"))
                packer.add([[key, ids, loss_from or 0, 0] for key, ids, loss_from in zip(*columns, strict=True) if ids])
                if pieces := list(packer.place(WAITING)):
                    yield batch_of(pieces)
        if pieces := [*packer.place(0), *packer.close()]:
            yield batch_of(pieces)

    return examples.select("doc_id", "ids", "loss_from").mapInArrow(run, schema)
