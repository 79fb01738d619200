"""Encoding texts with a public tokenizer file.

Plain byte-level files go through a faster encoder. For others, frequent chunks are
remembered: a text is cut before each space that a visible character follows, and between a
word and the comma, full stop or line end after it. The split patterns of the
supported tokenizers always start a new pre-token there, so the ids of the chunks,
joined, are the ids of the text. Most chunks are words that occur again and again,
and a dictionary answers those.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from unicodedata import category

import numpy as np
import tiktoken
from tokenizers import Tokenizer

CHUNK = re.compile(r"(?= \S)|(?<=[^\W_])(?=[,.\n])|(?<=[.,])(?=\n)")
#: Bytes of one worker's memory for chunks, and what each takes besides its text and ids. A full memory starts anew.
MEMORY, OVERHEAD = 1 << 26, 200
#: A byte that UTF-8 never has; it stands for the end of a word.
WORD_END = b"\xff"
#: A character of its own pre-token and id, put between chunks that are encoded together.
MARK = "\x01"
#: How byte-level tokenizers split a text unless their file says otherwise, written without backtracking.
BYTE_LEVEL = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def byte_ranks(spec: dict) -> tiktoken.Encoding | None:
    """A faster encoder for a plain byte-level tokenizer file; None for other kinds.

    Such a file writes each byte as a printable character: itself where it is one,
    else the next free character from U+0100 on.
    """
    if spec["normalizer"] or spec["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
        return None
    return _encoding(spec["model"]["vocab"], "")


def _encoding(vocabulary: dict[str, int], word_end: str) -> tiktoken.Encoding:
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): bytes([b]) for b in printable} | {chr(0x100 + k): bytes([b]) for k, b in enumerate(others)}

    def of(token: str) -> bytes:
        plain = token.removesuffix(word_end)
        return b"".join(map(byte_of.__getitem__, plain)) + (WORD_END if plain != token else b"")

    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL, mergeable_ranks={of(token): k for token, k in vocabulary.items()}, special_tokens={})


class LatinWords:
    """The ids of Latin text for a tokenizer file that lower-cases words and marks their ends.

    In such text, composing characters changes nothing, and the split pattern can be
    written for Python's own, faster expressions. Each word is encoded once, with a byte that
    no text contains at its end. ``None`` for files of other kinds.
    """

    SPLIT = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
    #: Basic Latin to Latin Extended-A, and punctuation such as dashes and curly quotes.
    OTHER = re.compile("[^\0-\u017f\u2010-\u2027\u2030-\u205e]")

    def __init__(self, vocabulary: dict[str, int], word_end: str):
        letters, numbers = ("".join(chr(c) for c in range(0x180) if category(chr(c))[0] == kind) for kind in "LN")
        self._words = re.compile(f"'(?:[stmd]|re|ve|ll)|[{letters}]+|[{numbers}]|[^\t-\r \x85\xa0{letters}{numbers}]+")
        self._encoding = _encoding(vocabulary, word_end)

    @classmethod
    def of(cls, spec: dict) -> "LatinWords | None":
        normal = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
        split = [{"type": "Split", "pattern": {"Regex": cls.SPLIT}, "behavior": "Removed", "invert": True},
                 {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
        if (spec["normalizer"] or {}).get("normalizers") != normal or (spec["pre_tokenizer"] or {}).get("pretokenizers") != split:
            return None
        return cls({token: k for token, k in spec["model"]["vocab"].items()}, spec["model"]["end_of_word_suffix"])

    def split(self, text: str) -> list[str]:
        return self._words.findall(text.lower())

    def encode(self, word: str) -> bytes:
        return np.array(self._encoding._encode_single_piece(word.encode() + WORD_END), "<u4").tobytes()



def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkEncoder:
    """Token ids (little-endian unsigned 32-bit, as bytes) exactly as the tokenizer gives them."""

    _loaded: dict[str, "ChunkEncoder"] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._ids: dict[str, bytes] = {}
        self._held = 0
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._ranks, self._latin = byte_ranks(spec), LatinWords.of(spec)
        self._mark = self.tokenizer.encode(f" {MARK} ", add_special_tokens=False).ids[-1]

    @classmethod
    def load(cls, path: str) -> "ChunkEncoder":
        """One encoder per worker process and file."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _whole(self, texts: list[str]) -> Iterator[bytes]:
        for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(encoding.ids, "<u4").tobytes()

    def _chunks(self, chunks: list[str]) -> Iterator[bytes]:
        """Ids of new chunks. One call encodes many, since a call costs more than a word."""
        if any(s in chunk for chunk in chunks for s in (MARK, *self._special)):
            return self._whole(chunks)
        ids = np.array(self.tokenizer.encode(f" {MARK} ".join([*chunks, ""]), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(ids == self._mark)
        return (ids[a:b].tobytes() for a, b in zip([0, *(ends[:-1] + 1)], ends, strict=True))

    def encode_plain(self, text: str) -> list[int]:
        """Ids of a short text in which the strings of special tokens have no special meaning."""
        if self._ranks:
            return self._ranks.encode_ordinary(text)
        self.tokenizer.encode_special_tokens = True
        try:
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        finally:
            self.tokenizer.encode_special_tokens = False

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null counts as empty."""
        if self._ranks:
            return [next(self._whole([text])) if any(s in text for s in self._special)
                    else self._ranks.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes() for text in (t or "" for t in texts)]
        special = [any(s in (text or "") for s in self._special) for text in texts]  # those are cut out before the split pattern applies
        out: list[bytes] = []
        for text, whole in zip(texts, special, strict=True):
            if whole:
                out.append(next(self._whole([text])))
            elif self._latin and not self._latin.OTHER.search(text or ""):
                out.append(self._remembered(self._latin.split(text or ""), lambda words: map(self._latin.encode, words)))
            else:
                out.append(self._remembered(CHUNK.split(text or ""), self._chunks))
        return out

    def _remembered(self, chunks: list[str], encode) -> bytes:
        """The ids of ``chunks``, joined. What both ways of splitting can give has the same ids in both."""
        known = self._ids
        if new := [chunk for chunk in set(chunks) if chunk not in known]:
            if self._held > MEMORY:
                known.clear()
                self._held, new = 0, list(set(chunks))
            ids = [x for start in range(0, len(new), 4096) for x in encode(new[start:start + 4096])]
            known.update(zip(new, ids, strict=True))
            self._held += sum(map(len, new)) + sum(map(len, ids)) + OVERHEAD * len(new)
        return b"".join(map(known.__getitem__, chunks))
