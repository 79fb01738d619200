"""Encoding and decoding texts of any length with byte-pair encoding.

A long text is cut into leaves that different tasks encode. The token sequences
are then joined pairwise, as in a tree: around each join a window is encoded anew
and grows until it meets a token on either side that both encodings agree on. In
byte-pair encoding a sequence is right exactly if every two neighbouring tokens
are, so the spliced sequence equals the encoding of the whole text.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicmart.llm.common import released
from civicmart.llm.tokens import ChunkEncoder

#: Characters in a leaf; texts up to this length are encoded in one piece.
LEAF = 65_536
#: Characters on either side of a join that the first window takes.
WINDOW = 32


def leaves(text: str, size: int) -> list[str]:
    """Cut ``text`` into parts of about ``size`` characters, after a space where one is near.

    No part starts with a character that combines with the one before it.
    """
    out, start = [], 0
    while len(text) - start > size:
        cut = text.rfind(" ", start + size - size // 4, start + size)
        if cut <= start:
            cut = start + size
            while cut < len(text) and unicodedata.normalize("NFC", text[cut - 1:cut + 1]) != "".join(
                    unicodedata.normalize("NFC", c) for c in text[cut - 1:cut + 1]) or text[cut:cut + 1] and unicodedata.combining(text[cut]):
                cut += 1
        out.append(text[start:cut])
        start = cut
    return [*out, text[start:]]


class Tokens:
    """Token ids with the characters that each covers."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.ids, self.starts, self.ends = ids, starts, ends

    @classmethod
    def encode(cls, tokenizer: Tokenizer, text: str, at: int = 0) -> "Tokens":
        encoding = tokenizer.encode(text, add_special_tokens=False)
        spans = np.array(encoding.offsets, np.int64).reshape(-1, 2) + at
        return cls(np.array(encoding.ids, np.int64), spans[:, 0], spans[:, 1])

    def __getitem__(self, part: slice) -> "Tokens":
        return Tokens(self.ids[part], self.starts[part], self.ends[part])

    def __add__(self, other: "Tokens") -> "Tokens":
        return Tokens(*(np.concatenate(x) for x in zip(self._all(), other._all(), strict=True)))

    def _all(self) -> tuple[np.ndarray, ...]:
        return self.ids, self.starts, self.ends

    def whole(self) -> np.ndarray:
        """Which tokens share no character with a neighbour (some cover bytes of one only)."""
        apart = self.starts[1:] >= self.ends[:-1]
        return np.append(True, apart) & np.append(apart, True)

    def meets(self, other: "Tokens") -> tuple[np.ndarray, np.ndarray]:
        """Indices, here and in ``other``, of the tokens that both have."""
        mine, theirs = np.flatnonzero(self.whole()), np.flatnonzero(other.whole())
        _, a, b = np.intersect1d(self.starts[mine], other.starts[theirs], return_indices=True)
        a, b = mine[a], theirs[b]
        same = (self.ids[a] == other.ids[b]) & (self.ends[a] == other.ends[b])
        return a[same], b[same]


def join(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, cut: int, window: int = WINDOW) -> Tokens:
    """The tokens of ``text`` from those of ``text[:cut]`` and ``text[cut:]`` (offsets in ``text``)."""
    while True:
        first = int(np.searchsorted(left.starts, cut - window))
        last = int(np.searchsorted(right.ends, cut + window))
        from_start, to_end = cut - window <= 0 or first == 0, cut + window >= len(text) or last >= len(right.ids) - 1
        low = 0 if from_start else int(left.starts[min(first, len(left.ids) - 1)])
        high = len(text) if to_end else int(right.ends[last])
        middle = Tokens.encode(tokenizer, text[low:high], low)
        if from_start:
            head, begin = left[:0], 0
        else:
            in_left, in_middle = left.meets(middle)
            head, begin = (left[:in_left[0]], int(in_middle[0])) if len(in_left) else (None, 0)
        if to_end:
            tail, end = right[:0], len(middle.ids)
        else:
            in_right, in_middle = right.meets(middle)
            tail, end = (right[in_right[-1] + 1:], int(in_middle[-1]) + 1) if len(in_right) else (None, 0)
        if head is not None and tail is not None:
            return head + middle[begin:end] + tail
        window *= 2


def joined(tokenizer: Tokenizer, parts: list[str], encoded: list[Tokens]) -> Tokens:
    """Join neighbours, level by level, until one sequence is left; offsets count from each part's start."""
    nodes = list(zip(parts, encoded, strict=True))
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes) - 1, 2):
            (text, left), (more, right) = nodes[k:k + 2]
            moved = Tokens(right.ids, right.starts + len(text), right.ends + len(text))
            above.append((text + more, join(tokenizer, text + more, left, moved, len(text))))
        nodes = above + nodes[len(nodes) - len(nodes) % 2:]
    return nodes[0][1]


def _described(tokenizer: Tokenizer, keys: pa.Array, encoded: list[bytes]) -> pa.RecordBatch:
    """Token ids with their number, digest and text."""
    ids = [np.frombuffer(x, "<u4").tolist() for x in encoded]
    digests = [hashlib.sha256(" ".join(map(str, x)).encode()).hexdigest() for x in ids]
    decoded = tokenizer.decode_batch(ids, skip_special_tokens=False)
    return pa.record_batch([keys, pa.array(encoded, pa.binary()), pa.array(map(len, ids), pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                           names=["doc_id", "ids", "n_tokens", "ids_sha256", "decoded"])


def encode_texts(docs: DataFrame, path: str, leaf: int = LEAF) -> DataFrame:
    """The token ids of every whole text: ``doc_id``, ``ids`` (binary, unsigned 32-bit), ``n_tokens``, ``ids_sha256``, ``decoded``.

    They are those of the tokenizer file at ``path`` without special tokens added. The digest
    is that of the decimal ids joined by single spaces, and ``decoded`` the text that the
    tokenizer makes of them, special tokens included. A null text counts as empty and has no
    ids. Repeated rows each give a row. All is done in one step, as each further one would
    load the tokenizer into another process.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids binary, n_tokens long, ids_sha256 string, decoded string"
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.load(path)
        for whole in released(batches):
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                yield _described(encoder.tokenizer, batch["doc_id"], encoder.encode(batch["text"].to_pylist()))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                parts = leaves(row.text, leaf)
                yield pd.DataFrame({"doc_id": row.doc_id, "row": row.row, "leaf": range(len(parts)), "text": parts})

    def encode_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = ChunkEncoder.load(path).tokenizer
        for batch in batches:
            for at in range(len(batch)):  # one at a time, as the places of its tokens take far more room than the text
                part = batch.iloc[at:at + 1]
                tokens = Tokens.encode(tokenizer, part["text"].iloc[0])
                yield part.assign(ids=[tokens.ids], starts=[tokens.starts], ends=[tokens.ends])

    def join_leaves(group: pa.Table) -> pa.Table:
        group = group.sort_by("leaf")
        encoded = [Tokens(*(column[k].values.to_numpy().astype(np.int64) for column in (group["ids"], group["starts"], group["ends"]))) for k in range(len(group))]
        tokenizer = ChunkEncoder.load(path).tokenizer
        ids = joined(tokenizer, group["text"].to_pylist(), encoded).ids
        return pa.Table.from_batches([_described(tokenizer, group["doc_id"].slice(0, 1).combine_chunks(), [ids.astype("<u4").tobytes()])])

    short = rows.where(F.length("text") <= leaf).mapInArrow(encode, schema)
    long = (rows.where(F.length("text") > leaf).withColumn("row", F.monotonically_increasing_id())
            .mapInPandas(cut, f"doc_id {kind}, row long, leaf int, text string")
            .repartition("row", "leaf")
            .mapInPandas(encode_leaves, f"doc_id {kind}, row long, leaf int, text string, ids array<int>, starts array<int>, ends array<int>")
            .groupBy("row").applyInArrow(join_leaves, schema))
    return short.unionByName(long)
