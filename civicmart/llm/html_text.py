"""Main text of web pages, without what the pages of a host repeat.

The pages of a host repeat their menus, notices and footers. So what stands outside articles
goes into a suffix array of the host: each place where a run of tokens starts is a row of
token numbers, and the rows are sorted over the cluster, so no host has to fit anywhere.
Equal runs then lie side by side. Runs that distinct pages have are boilerplate and go, and
unique runs stay. Elements that never hold an article (forms, menus, scripts, adverts, comments
and so on) go in any case, and an article's own text is always kept, also where a host
publishes it twice.

Every page adds its runs to the array, also one whose text lies in articles and such elements
alone: its menu shows that the same words are a menu on a page without such elements. Only
places move between tasks; the pages are parsed again for their text, and of those only the
ones that lose a run meet their places in a join.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civicmart.llm.common import bloom_filter, bloom_probe, changes, sorted_chunks, staged
from civicmart.llm.hashing import SubstringHashes

#: Tokens in the shortest run that counts as repeated.
RUN = 6
#: Pages whose texts are made at a time.
PAGES = 500
#: Sorted places that are compared at a time.
ROWS = 200_000
#: Places sort by host and run; those of one page and its copies lie together.
ORDER = ["host", "first", "second", "whole", "content"]

Block = tuple[str, bool, bool]

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>"
                    r"|<(script|style|noscript|template|svg|iframe|object|textarea|select|button|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/a-z](?:[^>]*(?:>|\Z))", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the main text.
ASIDE = frozenset("nav footer aside form head menu dialog".split())
#: Whole names in a class, id or role with which authors mark such parts.
ASIDE_HINT = re.compile(r"(?:ads?|ads?-[\w-]+|comments?-(?:area|list|section|respond)|widget-area|site-footer|page-footer|main-nav|advert\w*|sponsor\w*|banner|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|sidebar|side-bar|widget|menu|navbar|nav|navigation|breadcrumbs?"
                        r"|comments?|respond|replies|disqus|share|sharing|social|related|recommended|footer|masthead|site-header|page-header|contentinfo|complementary|search)", re.I)
HINTED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order: (text, in an article, in an element without main text).

    What surrounds the outermost article or main element does not make its text an aside.
    A form is one unless it holds half of the page's text or more.
    """
    out, parts, stack = [], [], []  # the stack holds (name, whether it is an article, whether it is an aside, where it starts if it is a form)
    position = 0

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            article = next((k for k, x in enumerate(stack) if x[1]), None)
            within = stack[article or 0:]
            out.append((text, article is not None, any(x[2] for x in within), next((x[3] for x in within if x[3] is not None), None)))
        parts.clear()

    for match in MARKUP.finditer(html):
        parts.append(html[position:match.start()])
        position = match.end()
        raw, closing, name, attributes = match.groups()
        name = (name or "").lower()
        if raw or not name:
            continue
        if name in INLINE and not (attributes and HINTED.search(attributes)):
            if name == "br":
                parts.append(" ")
            continue
        if name not in INLINE:
            end_block()
        if closing:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    if stack[k][2]:
                        end_block()
                    del stack[k:]
                    break
        elif name not in VOID and not attributes.endswith("/"):
            article = name in ("article", "main")
            inside = article or any(x[1] for x in stack)
            hinted = not article and name not in ("body", "html") and any(ASIDE_HINT.fullmatch(name) for x in HINTED.findall(attributes) for name in x.strip("\"'").split())
            aside = name in ASIDE and name != "form" or name == "header" and not inside or hinted
            if name in INLINE:
                if not aside:
                    continue
                end_block()
            if name == "p":  # a paragraph ends where the next begins
                while stack and stack[-1][0] == "p":
                    stack.pop()
            stack.append((name, article, aside, match.start() if name == "form" else None))
    parts.append(html[position:])
    end_block()
    held = Counter()
    for text, _, aside, form in out:
        held[form] += 0 if aside else len(text)
    return [(text, article, aside or form is not None and 2 * held[form] < held.total()) for text, article, aside, form in out]


def content_id(page: list[Block]) -> int:
    """A digest of what may be a page's main text. Copies of a page have the same, whatever adverts they show."""
    text = "\n".join(text for text, _, aside in page if not aside)
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def suffixes(page: list[Block], run: int = RUN) -> np.ndarray:
    """The first ``run`` tokens from every place outside articles on, as three numbers.

    The first two sort like the token numbers. These are short, so two tokens may share one; the third is a
    digest of the whole run, which tells such runs apart.
    """
    tokens = [token.encode() for text, article, _ in page if not article for token in text.split(" ")]
    if len(tokens) < run:
        return np.zeros((0, 3), np.int64)
    ends = np.cumsum([len(token) for token in tokens])
    starts, hashes = np.append(0, ends[:-1]), SubstringHashes(np.frombuffer(b"".join(tokens), np.uint8))
    words = hashes.of(starts, ends) >> np.uint64(43)  # token numbers of 21 bits
    count, half = len(tokens) - run + 1, run // 2
    out = np.zeros((count, 3), np.int64)
    for k in range(run):
        out[:, k // half] = (out[:, k // half] << 21) | words[k:k + count].astype(np.int64)
    out[:, 2] = hashes.of(starts[:count], ends[run - 1:]).view(np.int64)
    return out


def may_lose_runs(page: list[Block]) -> bool:
    """Whether any text lies outside articles and elements without main text. Elsewhere, all text is kept or goes whatever repeats."""
    return any(not article and not aside for _, article, aside in page)


def _unique(tokens: list[str], covered: np.ndarray, run: int = RUN) -> Iterator[str]:
    """A block's tokens without its repeated runs. Fewer than ``run`` belong to a run of the next block, and stay."""
    for gone, stretch in groupby(zip(covered, tokens, strict=True), key=lambda x: x[0]):
        words = [token for _, token in stretch]
        if not gone or len(words) < run:
            yield from words


def _without(page: list[Block], at: np.ndarray, run: int = RUN) -> str:
    """The main text of a page, without the runs that start at the places ``at``."""
    gone = np.zeros(sum(text.count(" ") + 1 for text, article, _ in page if not article) + 1, np.int64)
    gone[at] += 1  # each place occurs once
    np.subtract.at(gone, at + run, 1)
    covered, place, kept = np.cumsum(gone) > 0, 0, []
    for text, article, aside in page:
        if not article:
            tokens = text.split(" ")
            here = covered[place:place + len(tokens)]
            place += len(tokens)
            if here.all():
                continue
            if here.any():
                text = " ".join(_unique(tokens, here))
        if text and not aside:
            kept.append(text)
    return "\n\n".join(kept)


def main_texts(pages: list[str]) -> list[str]:
    """Main texts of all pages of one host."""
    parsed = [blocks(html) for html in pages]
    runs = [[tuple(run) for run in suffixes(page).tolist()] for page in parsed]
    holders: dict[tuple, set[int]] = {}
    for page, own in zip(parsed, runs, strict=True):
        for run in own:
            holders.setdefault(run, set()).add(content_id(page))
    return [_without(page, np.array([k for k, run in enumerate(own) if len(holders[run]) > 1], np.int64)) for page, own in zip(parsed, runs, strict=True)]


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def _suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted array's rows. Those of a page that can lose none have no ``key``, as no one asks for their places."""
    for whole in batches:
        for start in range(0, len(whole), PAGES):
            batch = whole.slice(start, PAGES)
            pages = [blocks(html) for html in batch["html"].to_pylist()]
            runs = [suffixes(page) for page in pages]
            sizes = [len(r) for r in runs]
            if not any(sizes):
                continue
            page = pa.array(np.repeat(np.arange(len(pages)), sizes))
            content = pa.array([content_id(p) if size else 0 for p, size in zip(pages, sizes, strict=True)], pa.int64())
            key = pc.if_else(pa.array(map(may_lose_runs, pages), pa.bool_()), batch["key"], None)
            yield pa.RecordBatch.from_arrays([batch["host"].take(page), *map(pa.array, np.concatenate(runs).T), content.take(page), key.take(page),
                                              pa.array(np.concatenate([np.arange(size) for size in sizes]), pa.int32())], names=[*ORDER, "key", "at"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes, those whose run distinct pages have, and those of a run that may go on in another task (``unsure``).

    Of an unsure run, rows without ``key`` only matter for its least and greatest ``content``.
    """
    for chunk, group, goes_on in sorted_chunks(batches, ORDER[:-1], len, ROWS):
        new = changes(*(chunk[c].to_numpy() for c in ORDER))
        first = changes(group)
        edge = first | np.append(first[1:], True)
        asked = chunk["key"].is_valid().to_numpy()
        keep = np.flatnonzero(asked & (np.bincount(group, weights=new)[group] > 1) | goes_on & (asked | edge))
        if len(keep):
            yield from chunk.take(pa.array(keep)).append_column("unsure", pa.array(goes_on[keep])).to_batches()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, len(whole), PAGES):
            batch = whole.slice(start, PAGES)
            texts = [_without(blocks(html), np.array(at or [], np.int64)) for html, at in zip(batch["html"].to_pylist(), batch["places"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], names=["row", "text"])


def _places_of_repeated_runs(pages: DataFrame) -> DataFrame:
    """Per page that has some: ``key`` and ``places``."""
    kinds = "host long, first long, second long, whole long, content long, key binary, at int"
    found = staged(pages.select("host", "key", "html").mapInArrow(_suffix_rows, kinds).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
                   .mapInArrow(_repeated, f"{kinds}, unsure boolean"), "repeated-runs")
    unsure = found.where("unsure")
    shared = unsure.groupBy(*ORDER[:-1]).agg(F.min("content").alias("least"), F.max("content").alias("most")).where("least <> most")
    asked = unsure.where("key is not null").join(shared, ORDER[:-1], "left_semi")
    return found.where("not unsure").select("key", "at").union(asked.select("key", "at")).groupBy("key").agg(F.collect_set("at").alias("places"))  # a set, as copies of a page have one key


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to every row, in place of ``html``.

    Blocks are joined by an empty line; inside one, any white space is a single space. The
    text is empty for a null or empty page and for one without main text. Pages without
    a url form a host of their own. The result does not depend on how the table is divided.
    """
    others = [c for c in pages.columns if c not in ("html", "text")]
    html, host = F.coalesce("html", F.lit("")), host_of(F.col("url"))
    rows = pages.select(F.struct(*others).alias("row"), html.alias("html"), F.xxhash64(host).alias("host"), F.unhex(F.md5(F.concat_ws(" ", host, html))).alias("key"))
    places = staged(_places_of_repeated_runs(rows), "places")
    bloom, blocks_ = bloom_filter(places, "key", places.count())
    block, bits = bloom_probe(F.col("key"), blocks_)
    probed = (rows.select("row", "html", "key", block.alias("block"), bits.alias("bits")).join(F.broadcast(bloom), "block", "left")
              .withColumn("cut", F.coalesce(F.col("filled").bitwiseAND(F.col("bits")) == F.col("bits"), F.lit(False))))
    whole = probed.where("not cut").select("row", "html", F.lit(None).cast("array<int>").alias("places"))
    cut = probed.where("cut").join(places, "key", "left").select("row", "html", "places")
    schema = StructType([rows.schema["row"], StructField("text", StringType())])
    return whole.mapInArrow(_texts, schema).union(cut.mapInArrow(_texts, schema)).select("row.*", "text")
