"""Quality rules learned from labelled documents, applied as Spark expressions.

A decision list is learned by sequential covering. A rule is grown condition by
condition, each a threshold on one text statistic, until it rejects (almost) only bad
documents. It is then pruned on labelled rows that it was not grown on. The next rule is
learned on what is left. Every step asks the cluster for one small table of counts by
statistic and interval. The result is a conditional expression that a person can read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm.common import staged

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
FEATURES = ("mean_word_length", "symbols_per_word", "repeated_line_share", "repeated_word_share", "distinct_word_share")
#: Thresholds tried per statistic, conditions per rule, and rules.
CUTS, MAX_CONDITIONS, MAX_RULES = 32, 3, 8
#: A rule must be right about this share of the held-out documents that it rejects.
PRECISION = 0.99
#: Documents of average quality that each cover is thought to hold besides its own, so that small covers do not look pure.
SUPPORT = 4


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of five that occurs again in the text."""
    def covered(windows: Column) -> Column:
        def positions(ordered: Column) -> Column:
            twice = F.filter(ordered, lambda x, i: ((i > 0) & (F.get(ordered, i - 1)["hash"] == x["hash"])) | (F.get(ordered, i + 1)["hash"] == x["hash"]))
            return F.array_sort(F.transform(twice, lambda x: x["at"]))

        ordered = F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        return F.aggregate(_let(ordered, positions), start, lambda a, at: F.struct((at + 5).alias("end"), (a["total"] + at + 5 - F.greatest(a["end"], at)).alias("total")), lambda a: a["total"])

    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 5), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(5)]))
        return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return F.when(F.size(words) < 6, 0).otherwise(_let(words, count))


def text_statistics(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Counts over the whole text of every document, and the features made of them.

    Words are runs of anything but ASCII white space. A null text has none, and every
    count is then 0. Returns ``doc_id``, the ``carried`` columns and the counts, a row per row
    of ``docs``.
    """
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    base = docs.select("doc_id", *carried, F.coalesce("text", F.lit("")).alias("text"), F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE)).alias("words"))
    counts = base.select(
        "doc_id", *carried, F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("words")).alias("distinct_words"), F.size(lines).alias("n_lines"))
    words = F.greatest("n_words", F.lit(1))
    return counts.select("doc_id", *carried, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (F.col("word_chars") / words).alias(FEATURES[0]),
                         (F.col("n_symbols") / words).alias(FEATURES[1]), (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias(FEATURES[2]),
                         (F.col("n_repeat_words") / words).alias(FEATURES[3]), (F.col("distinct_words") / words).alias(FEATURES[4]))


@dataclass(frozen=True)
class Condition:
    """``feature`` at or above ``threshold``, or below it."""

    feature: str
    above: bool
    threshold: float

    def expression(self) -> Column:
        return F.col(self.feature) >= self.threshold if self.above else F.col(self.feature) < self.threshold


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.expression()
    return out


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: the name of the first rule that holds, else ``keep``."""
    out = F
    for k, rule in enumerate(rules):
        out = out.when(_holds(rule), f"rule {k + 1}")
    return out.otherwise("keep") if rules else F.lit("keep")


def _interval(value: Column, cuts: list[float]) -> Column:
    """How many of ``cuts`` the value reaches."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut <= value))


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """Add the condition that leaves the purest cover until no good document is in it."""
    rule: Rule = ()
    bins = F.array(*[F.struct(F.lit(f).alias("feature"), _interval(F.col(f), cuts[f]).alias("bin")) for f in cuts])
    while len(rule) < MAX_CONDITIONS:
        counted = rows.where(_holds(rule)).select("bad", F.explode(bins).alias("x")).groupBy("x.feature", "x.bin").agg(F.sum("bad"), F.sum(1 - F.col("bad"))).collect()
        all_bad, all_good = (sum(r[k] for r in counted if r[0] == FEATURES[0]) for k in (2, 3))
        if not all_bad or not all_good:
            break
        prior = all_bad / (all_bad + all_good)
        best = (prior, None)
        for feature, points in cuts.items():
            own = {r[1]: (r[2], r[3]) for r in counted if r[0] == feature}
            for k, cut in enumerate(points):
                bad, good = (sum(v[i] for b, v in own.items() if b > k) for i in (0, 1))
                for above, p, n in ((True, bad, good), (False, all_bad - bad, all_good - good)):
                    purity = (p + SUPPORT * prior) / (p + n + SUPPORT)
                    if purity > best[0] + 1e-9:
                        best = (purity, Condition(feature, above, cut))
        if best[1] is None:
            break
        rule += (best[1],)
    return rule


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """A decision list that rejects bad documents, from features and ``bad`` (0 or 1); nulls are left out.

    A third of the rows, chosen by a hash of ``doc_id``, is held out for pruning. Learning
    stops when a pruned rule is right less often than ``PRECISION`` on those, or finds
    nothing new. No labels, or labels of one kind only, give an empty list.
    """
    rows = staged(labelled.where("bad is not null").select("bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_out"), *FEATURES), "labelled")
    points = [k / CUTS for k in range(1, CUTS)]
    quantiles = rows.groupBy("bad").agg(*[F.percentile_approx(f, points, 10_000).alias(f) for f in FEATURES]).collect()
    if len(quantiles) < 2:
        return []
    cuts = {}
    for f in FEATURES:  # half-way between neighbouring quantiles, so that a threshold keeps its distance to either side
        values = sorted({x for row in quantiles for x in row[f]})
        cuts[f] = [(a + b) / 2 for a, b in zip(values, values[1:], strict=False)]
    rules: list[Rule] = []
    rest = rows
    while len(rules) < MAX_RULES:
        rule = _grow(rest.where("not held_out"), cuts)
        if not rule:
            break
        prefixes = [rule[:k] for k in range(1, len(rule) + 1)]
        counts = rest.where("held_out").agg(*[F.coalesce(F.sum(F.when(_holds(p), x)), F.lit(0)) for p in prefixes for x in (F.col("bad"), 1 - F.col("bad"))]).first()
        worth = [((counts[2 * k] - counts[2 * k + 1]) / max(1, counts[2 * k] + counts[2 * k + 1]), -k) for k in range(len(prefixes))]
        k = -max(worth)[1]
        bad, good = counts[2 * k], counts[2 * k + 1]
        if not bad or bad / (bad + good) < PRECISION:
            break
        rules.append(prefixes[k])
        rest = rest.where(~_holds(prefixes[k]))
    return rules


def judged(docs: DataFrame, labels: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Statistics and verdict for every document.

    ``labels`` has ``doc_id`` and ``quality`` (0 is bad). Adds ``base_failed`` (under ten words,
    or over a fifth of them in repeated windows), ``verdict`` (which rule rejects, or ``keep``)
    and ``kept``, to what ``text_statistics`` returns.
    """
    statistics = staged(text_statistics(docs, carried), "text-statistics")
    rules = learn_rules(statistics.join(labels.select("doc_id", (1 - F.col("quality")).alias("bad")), "doc_id"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return statistics.withColumns({"base_failed": failed, "verdict": verdict(rules)}).withColumn("kept", ~F.col("base_failed") & (F.col("verdict") == "keep"))
