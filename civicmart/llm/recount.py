"""Token counts that follow edits without encoding whole documents again.

Every document keeps a segment tree over its pre-tokens: the leaves hold how many
characters and tokens each pre-token has, the nodes above hold sums. An edit is
located by descending from the root. Only the pre-tokens that it touches, and those
whose split could depend on it, are split and counted anew; then the sums on their
paths are updated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm.common import changes
from civicmart.llm.tokens import BYTE_LEVEL, ChunkEncoder

#: How the byte-level tokenizer splits a text. No match looks behind its start or more than two characters past its end.
PRE_TOKEN = regex.compile(BYTE_LEVEL)
LOOKAHEAD = 2
#: Remembered pre-tokens of one worker.
MEMORY = 300_000


class PreTokenCounter(dict):
    """How many tokens each pre-token has. Strings of special tokens are ordinary text here."""

    def __init__(self, path: str):
        self._encode = ChunkEncoder.load(path).encode_plain

    def __missing__(self, pre_token: str) -> int:
        self[pre_token] = size = len(self._encode(pre_token))
        return size

    def __call__(self, pre_tokens: list[str]) -> list[int]:
        if len(self) > MEMORY:
            self.clear()
        return list(map(self.__getitem__, pre_tokens))


class CountTree:
    """A segment tree of (characters, tokens) per pre-token of one text.

    ``nodes[1]`` is the root and node ``k`` has the children ``2k`` and ``2k + 1``. A leaf
    holds one pre-token; after an edit it may hold several or none.
    """

    def __init__(self, leaves: np.ndarray):
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.nodes = np.zeros((2 * self.width, 2), np.int64)
        self.nodes[self.width:self.width + len(leaves)] = leaves
        level = self.width
        while level > 1:
            self.nodes[level // 2:level] = self.nodes[level:2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    @property
    def characters(self) -> int:
        return int(self.nodes[1, 0])

    @property
    def tokens(self) -> int:
        return int(self.nodes[1, 1])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position``, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.nodes[node, 0]:
                start += int(self.nodes[node, 0])
                node += 1
        return node - self.width, start

    def replace(self, regions: list[tuple[int, int, int, int]]) -> None:
        """For each (first leaf, last leaf, characters, tokens), let the first leaf stand for all; update the sums above them."""
        touched = []
        for first, last, characters, tokens in regions:
            low, high = first + self.width, last + self.width + 1
            self.nodes[low:high] = 0
            self.nodes[low] = characters, tokens
            touched.extend(range(low, high))
        above = np.array(touched, np.int64)
        while len(above) and above[-1] > 1:
            above = above // 2
            above = above[changes(above)]
            self.nodes[above] = self.nodes[2 * above] + self.nodes[2 * above + 1]


def build_tree(text: str, count: PreTokenCounter) -> CountTree:
    pre_tokens = PRE_TOKEN.findall(text)
    leaves = np.empty((len(pre_tokens), 2), np.int64)
    leaves[:, 0] = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
    leaves[:, 1] = count(pre_tokens)
    return CountTree(leaves)


def apply_edits(text: str, tree: CountTree, edits: list[tuple[int, int, str]], count: PreTokenCounter) -> tuple[str, int]:
    """Make all ``edits`` (start, length, replacement; ordered, apart) and bring ``tree`` up to date.

    Returns the new text and how many of its characters were split and counted again.
    The time grows with the text and with the edited regions, not with their product.
    """
    parts, begins, ends, at, size = [], [], [], 0, 0
    for start, length, replacement in edits:
        parts += text[at:start], replacement
        begins.append(size + start - at)
        size = begins[-1] + len(replacement)
        ends.append(size)
        at = start + length
    edited = "".join([*parts, text[at:]])

    regions: list[list] = []  # first and last leaf, and the pre-tokens that take their place
    position = shift = done = 0  # in the new text; how far it lies from the old text's; edits met
    while done < len(edits):
        first, low = tree.leaf_at(max(0, min(edits[done][0] - LOOKAHEAD, len(text) - 1)))
        if not regions or first > regions[-1][1] + 1:
            regions.append([first, first, []])
            position = low + shift
        region, met = regions[-1], done + 1
        while True:
            while met < len(edits) and (begins[met] < position or position == len(edited)):
                met += 1
            shift = ends[met - 1] - edits[met - 1][0] - edits[met - 1][1]
            if position - shift >= len(text):
                region[1] = tree.leaf_at(max(0, len(text) - 1))[0]
                break
            if position >= ends[met - 1]:
                leaf, start = tree.leaf_at(position - shift)
                if start == position - shift and leaf > region[0]:  # both texts split here, so they agree up to the next edit
                    region[1] = leaf - 1
                    break
            region[2].append(PRE_TOKEN.match(edited, position).group())
            position += len(region[2][-1])
        done = met
    counted = [(first, last, sum(map(len, pre_tokens)), sum(count(pre_tokens))) for first, last, pre_tokens in regions]
    tree.replace(counted)
    return edited, sum(characters for _, _, characters, _ in counted)


def recount(docs: DataFrame, edits: Column, path: str) -> DataFrame:
    """Apply ``edits`` to every document and count its tokens before and after.

    ``edits`` is an array of (skip, length, replacement), in characters of the text: leave
    ``skip`` characters alone after the edit before, then replace the next ``length``. Null
    means none. Returns ``doc_id``, ``tokens_before``, ``tokens_after``, ``n_edits``,
    ``n_chars`` (of the edited text), ``chars_encoded_again`` and the edited ``text``.
    A null text counts as empty. Repeated rows each give a row.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = PreTokenCounter(path)
        for batch in batches:
            out = []
            for key, text, relative in zip(batch["doc_id"], batch["text"], batch["edits"], strict=True):
                tree = build_tree(text, count)
                before, at, absolute = tree.tokens, 0, []
                for edit in () if relative is None else relative:
                    absolute.append((at + edit["skip"], edit["length"], edit["replacement"]))
                    at += edit["skip"] + edit["length"]
                text, again = apply_edits(text, tree, absolute, count)
                out.append((key, before, tree.tokens, len(absolute), len(text), again, text))
            yield pd.DataFrame(out, columns=["doc_id", "tokens_before", "tokens_after", "n_edits", "n_chars", "chars_encoded_again", "text"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), edits.alias("edits")).mapInPandas(
        run, f"doc_id {kind}, tokens_before long, tokens_after long, n_edits int, n_chars long, chars_encoded_again long, text string")
