"""Analyses of the coded answers themselves: what goes together, and what was corrected later."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicmart.operators.joins import semi_join_checked
from civicmart.operators.survey import is_eligible, spread_rows
from civicmart.schemas import CASE_ID, NON_SUBSTANTIVE_CODES, OPEN_TEXT, STATE, SURVEY_ITEMS, TRUST, TRUST_TOP_BOX

SUMS = ("n", "sum_a", "sum_b", "square_a", "square_b", "product")
#: Rows whose sums are taken at a time: few enough that sums of squares of answers below a million stay exact.
ROWS = 4096


def _pair_sums(items: list[str]):
    """One row per pair of items and task, with the sums over the rows in which both are answered."""
    first, second = np.triu_indices(len(items), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(SUMS), len(first)), np.int64)
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                columns = [batch[item].fill_null(-1).to_numpy(zero_copy_only=False) for item in items]
                answer = np.stack(columns, axis=1)
                given = (answer >= 0) & ~np.isin(answer, NON_SUBSTANTIVE_CODES)
                answer, given = np.where(given, answer, 0).astype(float), given.astype(float)
                sums, squares = answer.T @ given, (answer ** 2).T @ given  # of the first item's answers where the second is given
                parts = (given.T @ given, sums, sums.T, squares, squares.T, answer.T @ answer)
                total += np.stack([part[first, second] for part in parts]).astype(np.int64)
        names = np.array(items, dtype=object)
        yield pa.RecordBatch.from_arrays([pa.array(names[first], pa.string()), pa.array(names[second], pa.string()), *map(pa.array, total)], names=["item_a", "item_b", *SUMS])

    return run


def item_correlation_matrix(survey: DataFrame) -> DataFrame:
    """Pearson correlation of every two coded items but the state, over the rows that answer both.

    A task reads its rows once and sends one row of sums per pair, however many rows it has.
    ``pearson_r`` is null with fewer than two rows or a single value; a pair that no row
    answers has ``n`` 0.
    """
    items = sorted(item for item in SURVEY_ITEMS if item != STATE)
    schema = "item_a string, item_b string, " + ", ".join(f"{s} long" for s in SUMS)
    none = survey.sparkSession.createDataFrame([(a, b, *[0] * len(SUMS)) for a, b in combinations(items, 2)], schema)  # for tables without rows
    sums = (spread_rows(survey.select(*items)).mapInArrow(_pair_sums(items), schema).unionByName(none)
            .groupBy("item_a", "item_b").agg(*[F.sum(s).cast("decimal(19,0)").alias(s) for s in SUMS]))
    # n times each sum of squares less the square of the sum: exact, so a single value gives exactly 0
    spread_a, spread_b, together = (F.col("n") * F.col(s) - F.col(x) * F.col(y) for s, x, y in (
        ("square_a", "sum_a", "sum_a"), ("square_b", "sum_b", "sum_b"), ("product", "sum_a", "sum_b")))
    r = together.cast("double") / (F.sqrt(spread_a.cast("double")) * F.sqrt(spread_b.cast("double")))
    return sums.select("item_a", "item_b", F.col("n").cast("long").alias("n"),
                       F.when((spread_a > 0) & (spread_b > 0), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))).alias("pearson_r"))


def case_versions(survey: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Versions of the cases delivered more than once, and the cases among them that have no clear history.

    A version is what one delivery says about a case: ``answers`` in the order of the items. A
    case with rows of one delivery that disagree is set aside as a whole. Only repeated cases, a
    small share, bring their answers; rows of one delivery are merged before they move.
    """
    repeated = survey.groupBy(CASE_ID).count().where("count > 1")
    answers = semi_join_checked(survey, repeated, [CASE_ID]).select(CASE_ID, "batch_ts", F.array(*SURVEY_ITEMS).alias("answers"))
    versions = answers.groupBy(CASE_ID, "batch_ts").agg(F.min("answers").alias("answers"), F.max("answers").alias("other"))
    unclear = versions.where(~F.col("answers").eqNullSafe(F.col("other"))).select(CASE_ID, "batch_ts")
    return versions.join(unclear.select(CASE_ID), CASE_ID, "left_anti").drop("other"), unclear


def survey_answer_changes(versions: DataFrame) -> DataFrame:
    """Answers that differ from the case's previous version: ``changed_at``, ``item``, ``old_value``, ``new_value``.

    A case has at most one version per delivery, so sorting a case's versions never takes more
    rows than there were deliveries.
    """
    by_time = Window.partitionBy(CASE_ID).orderBy("batch_ts")
    pairs = versions.withColumn("before", F.lag("answers").over(by_time)).where("before is not null")
    items = F.array(*[F.lit(item) for item in SURVEY_ITEMS])
    changes = F.filter(F.arrays_zip(items.alias("item"), F.col("before"), F.col("answers")), lambda x: ~x["before"].eqNullSafe(x["answers"]))
    return pairs.select(CASE_ID, F.col("batch_ts").alias("changed_at"), F.explode(changes).alias("change")).select(
        CASE_ID, "changed_at", F.col("change.item").alias("item"), F.col("change.before").alias("old_value"), F.col("change.answers").alias("new_value"))


def open_answer_key_words(survey: DataFrame) -> DataFrame:
    """How much more often each word occurs in the open answers of people who trust the government.

    A word is a run of letters and combining marks in lower case, counted once per answer.
    ``log_odds`` compares the odds of the word among trusting answers with those among all
    others, with half an answer added to each count so that rare words stay finite.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(OPEN_TEXT), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    answers = survey.where(is_eligible()).select(F.col(TRUST).isin(*TRUST_TOP_BOX).alias("trusts"), words.alias("words")).where(F.size("words") > 0)
    all_trusting, all_others = answers.agg(F.count_if("trusts"), F.count_if(~F.col("trusts"))).first()
    counts = answers.select("trusts", F.explode("words").alias("word")).groupBy("word").agg(F.count_if("trusts").alias("trusting"), F.count_if(~F.col("trusts")).alias("others"))
    cells = [F.col("trusting") + 0.5, all_trusting - F.col("trusting") + 0.5, F.col("others") + 0.5, all_others - F.col("others") + 0.5]
    return counts.select("word", "trusting", "others", (F.ln(cells[0] / cells[1]) - F.ln(cells[2] / cells[3])).alias("log_odds"),
                         F.sqrt(1 / cells[0] + 1 / cells[1] + 1 / cells[2] + 1 / cells[3]).alias("std_error"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the operators above.

_ITEMS = ", ".join(SURVEY_ITEMS)
_PAIRED = ", ".join(sorted(item for item in SURVEY_ITEMS if item != STATE))

ITEM_CORRELATION_MATRIX_SQL = f"""
WITH numbered AS (SELECT row_number() OVER () AS r, {_PAIRED} FROM survey_responses),
answers AS (SELECT r, item, CASE WHEN answer >= 0 AND answer NOT IN (998, 999) THEN answer END AS answer
            FROM numbered UNPIVOT INCLUDE NULLS (answer FOR item IN ({_PAIRED}))),
given AS (SELECT * FROM answers WHERE answer IS NOT NULL),
items AS (SELECT unnest(string_split('{_PAIRED}', ', ')) AS item),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS n,
         CASE WHEN min(a.answer) < max(a.answer) AND min(b.answer) < max(b.answer) THEN corr(a.answer, b.answer) END AS pearson_r
  FROM given a JOIN given b ON a.r = b.r AND a.item < b.item GROUP BY ALL)
SELECT a.item AS item_a, b.item AS item_b, coalesce(n, 0) AS n, pearson_r
FROM items a JOIN items b ON a.item < b.item LEFT JOIN pairs p ON p.item_a = a.item AND p.item_b = b.item
"""

SURVEY_ANSWER_CHANGES_SQL = f"""
WITH versions AS (SELECT DISTINCT v200001, batch_ts, {_ITEMS} FROM survey_responses),
unclear AS (SELECT v200001 FROM versions GROUP BY v200001, batch_ts HAVING count(*) > 1),
long AS (
  SELECT v200001, batch_ts, item, answer FROM versions UNPIVOT INCLUDE NULLS (answer FOR item IN ({_ITEMS}))
  WHERE v200001 NOT IN (SELECT v200001 FROM unclear)),
compared AS (
  SELECT *, lag(answer) OVER w AS old_value, row_number() OVER w AS version FROM long
  WINDOW w AS (PARTITION BY v200001, item ORDER BY batch_ts))
SELECT v200001, batch_ts AS changed_at, item, old_value, answer AS new_value
FROM compared WHERE version > 1 AND old_value IS DISTINCT FROM answer
"""

OPEN_ANSWER_KEY_WORDS_SQL = r"""
WITH answers AS (
  SELECT v201233 IN (1, 2) AS trusts, list_distinct(regexp_extract_all(lower(v201999_text), '[\p{L}\p{M}]+')) AS words
  FROM survey_responses WHERE v200005 = 0 AND v201650 IN (-9, -5, 4, 5) AND v201233 BETWEEN 1 AND 5),
totals AS (SELECT count(*) FILTER (trusts) AS t, count(*) FILTER (NOT trusts) AS o FROM answers WHERE len(words) > 0),
counts AS (SELECT word, count(*) FILTER (trusts) AS trusting, count(*) FILTER (NOT trusts) AS others
           FROM (SELECT trusts, unnest(words) AS word FROM answers) GROUP BY word)
SELECT word, trusting, others, ln((trusting + 0.5) / (t - trusting + 0.5)) - ln((others + 0.5) / (o - others + 0.5)) AS log_odds,
       sqrt(1 / (trusting + 0.5) + 1 / (t - trusting + 0.5) + 1 / (others + 0.5) + 1 / (o - others + 0.5)) AS std_error
FROM counts, totals
"""
