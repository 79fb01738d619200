"""Filtering pages by lists of hosts and paths.

A list may hold far more rules than pages can be compared with. A blocked Bloom filter of
the rules' canonical keys, bounded in size and so safe to broadcast, lets through the few
urls that may be listed. An exact hash join on the keys then removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm.common import bloom_filter, bloom_probe

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (after the first ``://``, A-Z lower-cased) and ``path`` (up to ``?`` or ``#``); both empty without one."""
    start = F.instr("url", "://")
    rest = F.when(start > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return pages.withColumns({"host": F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
                              "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def _folder(path: Column, depth: int) -> Column:
    """The first ``depth`` folders of a path, with the slash at their end."""
    return F.concat(F.substring_index(path, "/", depth), F.lit("/")) if depth else F.lit("")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every page by the longest rule that fits its url.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains
    if the page's path starts with the rule's; equally long ones go by their text. Adds
    ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (then ``default``) to the
    rows of ``pages``. Null urls have an empty host and path. Repeated rows are each judged.
    """
    rules = rules.select(F.concat("host", "path").alias("rule"), F.col("path").alias("rule_path"), "verdict", F.size(F.split("host", "\\.")).alias("labels"),
                         (F.length("path") - F.length(F.replace(F.col("path"), F.lit("/"), F.lit("")))).alias("depth"), "host")
    count, labels, depth = rules.agg(F.count("*"), F.max("labels"), F.max("depth")).first()
    keyed = rules.withColumn("key", F.concat("host", F.when(F.col("depth") > 0, F.expr("concat(substring_index(rule_path, '/', depth), '/')")).otherwise("")))
    bloom, blocks = bloom_filter(keyed, "key", count)
    block, bits = bloom_probe(F.col("key"), blocks)

    pages = with_host_and_path(pages)
    urls = pages.select("host", "path").distinct()
    keys = F.array_distinct(F.array(*[F.concat(F.substring_index("host", ".", -k), _folder(F.col("path"), d))
                                      for k in range(1, (labels or 0) + 1) for d in range((depth or 0) + 1)])) if count else F.array().cast("array<string>")
    possible = (urls.withColumn("key", F.explode(keys)).withColumns({"block": block, "bits": bits})
                .join(F.broadcast(bloom), "block").where(F.col("filled").bitwiseAND(F.col("bits")) == F.col("bits")))
    fitting = (possible.select("host", "path", "key").join(keyed.select("key", "rule", "rule_path", "verdict"), "key")
               .where(F.startswith("path", "rule_path")))
    longest = fitting.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    others = [c for c in pages.columns if c not in ("rule", "verdict")]
    return (pages.select("host", "path", F.struct(*others).alias("page")).join(longest, ["host", "path"], "left")
            .select("page.*", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
