"""Survey operators: eligibility, per-state summaries and data-quality views.

The survey is the table that grows with the data.  Every summary here is a
filter plus one grouped aggregation, which Spark runs as a partial
(map-side) aggregate followed by one shuffle of per-partition partials, so
a state holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.numeric import ratio_half_up, safe_div
from civicmart.operators.joins import semi_join_checked
from civicmart.schemas import (
    CASE_ID, CONCERN, CONCERN_OK, NON_SUBSTANTIVE_CODES, OPEN_TEXT, SERIOUSNESS, SERIOUSNESS_OK,
    STATE, SURVEY_ITEMS, SURVEY_YEAR, TRUST, TRUST_TOP_BOX, TRUST_VALID, WEIGHT,
)


def project_survey_items(survey: DataFrame, items: Sequence[str] = SURVEY_ITEMS) -> DataFrame:
    """Keep the coded answer columns in codebook order; a missing one is an error."""
    present = set(survey.columns)
    missing = [c for c in items if c not in present]
    if missing:
        raise ValueError(f"survey lacks requested columns: {', '.join(missing)}")
    return survey.select(*items)


def is_eligible(concern_ok=CONCERN_OK, seriousness_ok=SERIOUSNESS_OK,
                trust_valid=TRUST_VALID) -> Column:
    """No eligibility concern, accepted seriousness, substantive trust answer.

    A null in any of the three codes makes the condition null, which a
    filter treats as false; kept bare so the scan can push it down.
    """
    return (F.col(CONCERN).isin(*concern_ok) & F.col(SERIOUSNESS).isin(*seriousness_ok)
            & F.col(TRUST).isin(*trust_valid))


def eligible_responses(survey: DataFrame) -> DataFrame:
    """Eligible rows, repeats kept, with readable names for the four codes."""
    return survey.where(is_eligible()).select(
        CASE_ID,
        F.col(STATE).alias("res_state"),
        F.col(CONCERN).alias("eligible_concern"),
        F.col(SERIOUSNESS).alias("eligible_surv_seriousness"),
        F.col(TRUST).alias("trust_in_gov"),
    )


def trust_partials(eligible: DataFrame, group: Sequence[str] = ("res_state",)) -> DataFrame:
    """Per group: answers, their sum and the number answering 1 or 2."""
    return eligible.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("trust_in_gov").cast("long")).alias("trust_sum"),
        F.count_if(F.col("trust_in_gov").isin(*TRUST_TOP_BOX)).alias("top_box"),
    )


def summary_from_partials(partials: DataFrame, keys: Sequence[str] = ("res_state",)) -> DataFrame:
    """Mean answer and top-box share, each rounded to 2 places, ties away from zero."""
    return partials.select(
        *keys,
        ratio_half_up(F.col("trust_sum"), F.col("n")).alias("avg_trust_in_gov"),
        ratio_half_up(F.col("top_box"), F.col("n")).alias("perct_trust_in_gov"),
        F.lit(SURVEY_YEAR).cast("int").alias("timeperiod"),
    )


def survey_state_summary(survey: DataFrame) -> DataFrame:
    """Mean trust answer and share answering 1 or 2 per state code.

    Null and unknown state codes form their own groups; a code without an
    eligible row has no row.
    """
    return summary_from_partials(trust_partials(eligible_responses(survey)))


def row_fingerprint(df: DataFrame):
    """SHA-256 of a row's full content (all columns, nulls included, times to the microsecond)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)


def latest_delivery_rows(survey: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each case's rows from its latest delivery, exact copies counted once.

    Only ``columns`` (default: all) are returned.  Exact copies are dropped
    on (case id, delivery time, fingerprint of the whole row) with a
    partial aggregate, so a case delivered very many times collapses on each
    partition before the shuffle; the latest delivery per case is another
    partial aggregate, and rows meet it on (case id, delivery time), which
    spreads one case's deliveries over partitions.  Only the narrow
    projection is shuffled, not the open text.
    """
    wanted = [c for c in (columns or survey.columns) if c not in (CASE_ID, "batch_ts")]
    versions = survey.select(CASE_ID, "batch_ts", *wanted, row_fingerprint(survey).alias("_row")) \
        .dropDuplicates([CASE_ID, "batch_ts", "_row"])
    latest = survey.groupBy(CASE_ID).agg(F.max("batch_ts").alias("batch_ts"))
    return versions.join(latest, [CASE_ID, "batch_ts"], "left_semi").drop("_row")


def survey_state_summary_deduped(survey: DataFrame) -> DataFrame:
    """The per-state summary over each case's latest delivery only."""
    return survey_state_summary(latest_delivery_rows(survey, [STATE, CONCERN, SERIOUSNESS, TRUST]))


def dedupe_survey_cases(survey: DataFrame) -> DataFrame:
    """One row per case id: a row from its latest delivery, columns unchanged.

    max_by runs as a partial aggregate, so no case's rows are gathered
    in one place before the shuffle.
    """
    cols = survey.columns
    picked = survey.groupBy(CASE_ID).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols if c != CASE_ID]), F.col("batch_ts")).alias("_row"))
    return picked.select(*[F.col(CASE_ID) if c == CASE_ID else F.col(f"_row.{c}").alias(c) for c in cols])


def duplicate_survey_cases(survey: DataFrame) -> DataFrame:
    """Case ids delivered more than once: copies, distinct versions, conflicts.

    Counts are taken first; only the rows of repeated ids (a small share) are
    then compared column by column.
    """
    counts = survey.groupBy(CASE_ID).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("batch_ts").alias("first_batch"),
        F.max("batch_ts").alias("last_batch"),
    ).where(F.col("copies") > 1)
    repeated = semi_join_checked(survey, counts.select(CASE_ID), [CASE_ID])
    versions = repeated.groupBy(CASE_ID).agg(
        F.count_distinct(F.struct(*[F.col(c) for c in survey.columns])).alias("distinct_versions"),
        F.count_distinct(F.struct(*[F.col(c) for c in SURVEY_ITEMS])).alias("_answer_versions"),
    )
    return counts.join(versions, CASE_ID).select(
        CASE_ID, "copies", "distinct_versions",
        (F.col("_answer_versions") > 1).alias("conflicting"),
        "first_batch", "last_batch",
    )


def response_funnel_by_state(survey: DataFrame) -> DataFrame:
    """Rows delivered per state code and the first eligibility rule each fails."""
    concern_bad = ~F.coalesce(F.col(CONCERN).isin(*CONCERN_OK), F.lit(False))
    serious_bad = ~F.coalesce(F.col(SERIOUSNESS).isin(*SERIOUSNESS_OK), F.lit(False))
    trust_bad = ~F.coalesce(F.col(TRUST).isin(*TRUST_VALID), F.lit(False))
    return survey.groupBy(F.col(STATE).alias("res_state")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(concern_bad).alias("dropped_concern"),
        F.count_if(~concern_bad & serious_bad).alias("dropped_seriousness"),
        F.count_if(~concern_bad & ~serious_bad & trust_bad).alias("dropped_trust"),
        F.count_if(~concern_bad & ~serious_bad & ~trust_bad).alias("eligible"),
    )


def trust_answer_distribution(survey: DataFrame) -> DataFrame:
    """Count of each trust code per state code, with its share of the state's rows."""
    counts = survey.groupBy(F.col(STATE).alias("res_state"), F.col(TRUST).alias("trust_code")) \
        .agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("res_state"))
    return counts.withColumn("share", F.col("n") / total)


def trust_by_seriousness_crosstab(survey: DataFrame) -> DataFrame:
    """Trust code by seriousness code among rows without an eligibility concern."""
    return survey.where(F.col(CONCERN) == 0).groupBy(
        F.col(SERIOUSNESS).alias("seriousness"), F.col(TRUST).alias("trust_code")
    ).agg(F.count(F.lit(1)).alias("n"))


def _answer_items() -> list[str]:
    return [c for c in SURVEY_ITEMS if c != STATE]


def spread_rows(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer partitions.

    Large inputs arrive as many splits and pass unchanged; an input held in
    a few unsplittable files would otherwise leave per-row work to a few
    tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


#: Items that one row of the long form holds. Fewer make more rows to group, more make code that is slow to compile.
ITEMS_PER_ROW = 10


def _per_item(survey: DataFrame, figures: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """(item, res_state, rows, ...): aggregates of each answer item per state code.

    ``figures`` gives the named aggregates of one answer column. A survey row becomes a few rows
    of several answers each, which feed the partial aggregate directly, so the
    long form is never stored; the shuffle carries one partial per (items, state) and task.
    """
    items = _answer_items()
    blocks = [items[k:k + ITEMS_PER_ROW] for k in range(0, len(items), ITEMS_PER_ROW)]
    padding = [f"_none{k}" for k in range(ITEMS_PER_ROW - len(blocks[-1]))]
    wide = spread_rows(survey.select(F.col(STATE).alias("res_state"), *items)).withColumns({c: F.lit(None).cast("long") for c in padding})
    answers = [f"answer{k}" for k in range(ITEMS_PER_ROW)]
    sources = ", ".join(f"({', '.join([*block, *padding][:ITEMS_PER_ROW])}) AS `{k}`" for k, block in enumerate(blocks))
    long = survey.sparkSession.sql(f"SELECT * FROM {{wide}} UNPIVOT INCLUDE NULLS (({', '.join(answers)}) FOR block IN ({sources}))", wide=wide)
    named = {answer: figures(F.col(answer)) for answer in answers}
    grouped = long.groupBy("block", "res_state").agg(
        F.count(F.lit(1)).alias("rows"), *[column.alias(f"{answer}_{name}") for answer, own in named.items() for name, column in own.items()])
    item = F.lit(items)
    per_item = F.array(*[F.struct(F.get(item, F.col("block").cast("int") * ITEMS_PER_ROW + k).alias("item"), *[F.col(f"{answer}_{name}").alias(name) for name in own])
                         for k, (answer, own) in enumerate(named.items())])
    return grouped.select("res_state", "rows", F.explode(per_item).alias("_f")).select("_f.item", "res_state", "rows", *[f"_f.{name}" for name in named[answers[0]]]) \
        .where("item IS NOT NULL")


def survey_item_means_by_state(survey: DataFrame) -> DataFrame:
    """Mean of substantive answers (>= 0, not 998 or 999) per item and state code."""
    def figures(answer: Column) -> dict[str, Column]:
        substantive = F.when((answer >= 0) & ~answer.isin(*NON_SUBSTANTIVE_CODES), answer)
        return {"n": F.count(substantive), "total": F.sum(substantive.cast("double"))}

    return _per_item(survey, figures).where("n > 0").select("item", "res_state", "n", (F.col("total") / F.col("n")).alias("mean_answer"))


def item_nonresponse_by_state(survey: DataFrame) -> DataFrame:
    """Share of missing, refused or non-substantive answers per item and state code."""
    counts = _per_item(survey, lambda answer: {"missing": F.count_if(answer.isNull() | (answer < 0) | answer.isin(*NON_SUBSTANTIVE_CODES))})
    return counts.withColumn("missing_share", F.col("missing") / F.col("rows"))


def late_survey_deliveries(survey: DataFrame) -> DataFrame:
    """Rows per state code and lateness band (days from interview to delivery)."""
    lag = F.datediff(F.to_date("batch_ts"), F.to_date("interview_ts"))
    band = F.when(lag <= 1, "on_time").when(lag <= 7, "late").otherwise("very_late")
    return survey.groupBy(F.col(STATE).alias("res_state"), band.alias("band")) \
        .agg(F.count(F.lit(1)).alias("n"))


def weekly_trust_by_state(survey: DataFrame) -> DataFrame:
    """Mean trust and top-box share per state code and interview week (Monday start)."""
    week = F.to_date(F.date_trunc("week", "interview_ts")).alias("week_start")
    elig = survey.where(is_eligible())
    return elig.groupBy(F.col(STATE).alias("res_state"), week).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(TRUST).cast("double")).alias("avg_trust"),
        F.avg(F.when(F.col(TRUST).isin(*TRUST_TOP_BOX), 1.0).otherwise(0.0)).alias("share_trust"),
    )


def open_text_answer_profile(survey: DataFrame) -> DataFrame:
    """Non-empty open answers per state code and their trimmed length in code points."""
    trimmed = F.regexp_replace(F.col(OPEN_TEXT), r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    answers = survey.select(F.col(STATE).alias("res_state"), trimmed.alias("t")) \
        .where(F.col("t").isNotNull() & (F.length("t") > 0))
    return answers.groupBy("res_state").agg(
        F.count(F.lit(1)).alias("answers"),
        F.avg(F.length("t").cast("double")).alias("avg_chars"),
        F.max(F.length("t")).cast("int").alias("max_chars"),
    )


def approx_distinct_cases_by_state(survey: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct case ids per state code."""
    return survey.groupBy(F.col(STATE).alias("res_state")).agg(
        F.approx_count_distinct(CASE_ID, rsd).alias("distinct_cases"))


def sampled_state_summary(survey: DataFrame, fraction: float = 0.1, min_rows: int = 100,
                          seed: int | None = None) -> DataFrame:
    """Top-box share per state code estimated from a Bernoulli sample of eligible rows.

    The sample flag and the full-table count come from the same pass; states
    with fewer than ``min_rows`` eligible rows are left out.
    """
    kept = (F.rand(seed) if seed is not None else F.rand()) < F.lit(fraction)
    elig = eligible_responses(survey).withColumn("_kept", kept)
    counts = elig.groupBy("res_state").agg(
        F.count(F.lit(1)).alias("_n_full"),
        F.count_if("_kept").alias("n_sampled"),
        F.count_if(F.col("_kept") & F.col("trust_in_gov").isin(*TRUST_TOP_BOX)).alias("_top"),
    )
    return counts.where(F.col("_n_full") >= min_rows).select(
        "res_state", safe_div(F.col("_top"), F.col("n_sampled")).alias("share_est"), "n_sampled")


def summary_as_of_each_delivery(survey: DataFrame) -> DataFrame:
    """The per-state summary as it stood after each delivery time.

    Per state, running totals are taken at the deliveries that brought it
    eligible rows; each total then holds for every delivery up to the
    state's next change.  Delivery times are numbered once (a distinct set,
    one value per delivery, tiny next to the rows), so spreading each total
    over the deliveries it covers is an explode plus an equi-join.
    """
    numbered = (survey.select("batch_ts").distinct()
                .withColumn("batch_idx", F.row_number().over(Window.orderBy("batch_ts")))
                .withColumn("_batches", F.count(F.lit(1)).over(Window.partitionBy())))
    per_batch = trust_partials(
        survey.where(is_eligible()).select(
            F.col(STATE).alias("res_state"), F.col(TRUST).alias("trust_in_gov"), "batch_ts"),
        group=("res_state", "batch_ts"),
    ).join(numbered, "batch_ts")
    w = Window.partitionBy("res_state").orderBy("batch_idx")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_batch.select(
        "res_state",
        F.sum("n").over(upto).alias("n"),
        F.sum("trust_sum").over(upto).alias("trust_sum"),
        F.sum("top_box").over(upto).alias("top_box"),
        F.col("batch_idx").alias("_from"),
        (F.coalesce(F.lead("batch_idx").over(w), F.col("_batches") + 1) - 1).alias("_to"),
    ).withColumn("batch_idx", F.explode(F.sequence("_from", "_to")))
    spread = running.join(numbered.select(F.col("batch_ts").alias("as_of_batch"), "batch_idx"), "batch_idx")
    return summary_from_partials(spread, keys=("as_of_batch", "res_state")).drop("timeperiod")


def weighted_state_summary(survey: DataFrame) -> DataFrame:
    """Per-state trust mean and top-box share weighted by the sampling weight.

    Eligible rows with a positive weight count; rows without one are
    counted in ``unweighted_rows`` so the coverage of the weights shows.
    """
    w = F.col(WEIGHT)
    has_weight = w.isNotNull() & (w > 0)
    trust = F.col(TRUST).cast("double")
    top = F.when(F.col(TRUST).isin(*TRUST_TOP_BOX), 1.0).otherwise(0.0)
    sums = survey.where(is_eligible()).groupBy(F.col(STATE).alias("res_state")).agg(
        F.count_if(has_weight).alias("n"),
        F.count_if(~has_weight).alias("unweighted_rows"),
        F.sum(F.when(has_weight, w)).alias("weight_sum"),
        F.sum(F.when(has_weight, w * trust)).alias("_wx"),
        F.sum(F.when(has_weight, w * top)).alias("_wt"),
    )
    return sums.select("res_state", "n", "unweighted_rows", "weight_sum",
                       safe_div(F.col("_wx"), F.col("weight_sum")).alias("weighted_mean_trust"),
                       safe_div(F.col("_wt"), F.col("weight_sum")).alias("weighted_share_trust"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views) stating
# what several of the operators above return; the tests compare both.

_ELIGIBLE_WHERE = "v200005 = 0 AND v201650 IN (-9, -5, 4, 5) AND v201233 IN (1, 2, 3, 4, 5)"
_HALF_UP = "CAST(((200 * {num} + {den}) // (2 * {den}))::DOUBLE / 100 AS DECIMAL(3,2))"

SURVEY_STATE_SUMMARY_SQL = f"""
SELECT v201014b AS res_state,
       {_HALF_UP.format(num="sum(v201233)", den="count(*)")} AS avg_trust_in_gov,
       {_HALF_UP.format(num="count(*) FILTER (WHERE v201233 IN (1, 2))", den="count(*)")} AS perct_trust_in_gov,
       2020 AS timeperiod
FROM survey_responses
WHERE {_ELIGIBLE_WHERE}
GROUP BY v201014b
"""

ELIGIBLE_RESPONSES_SQL = f"""
SELECT v200001, v201014b AS res_state, v200005 AS eligible_concern,
       v201650 AS eligible_surv_seriousness, v201233 AS trust_in_gov
FROM survey_responses WHERE {_ELIGIBLE_WHERE}
"""

STAGE_RAW_SURVEY_SQL = f"SELECT {', '.join(SURVEY_ITEMS)} FROM survey_responses"

RESPONSE_FUNNEL_BY_STATE_SQL = """
SELECT v201014b AS res_state, count(*) AS delivered,
  count(*) FILTER (WHERE v200005 IS NULL OR v200005 <> 0) AS dropped_concern,
  count(*) FILTER (WHERE v200005 = 0 AND (v201650 IS NULL OR v201650 NOT IN (-9, -5, 4, 5))) AS dropped_seriousness,
  count(*) FILTER (WHERE v200005 = 0 AND v201650 IN (-9, -5, 4, 5)
                   AND (v201233 IS NULL OR v201233 NOT IN (1, 2, 3, 4, 5))) AS dropped_trust,
  count(*) FILTER (WHERE v200005 = 0 AND v201650 IN (-9, -5, 4, 5) AND v201233 IN (1, 2, 3, 4, 5)) AS eligible
FROM survey_responses GROUP BY v201014b
"""

TRUST_ANSWER_DISTRIBUTION_SQL = """
SELECT res_state, trust_code, n, n / sum(n) OVER (PARTITION BY res_state) AS share
FROM (SELECT v201014b AS res_state, v201233 AS trust_code, count(*) AS n
      FROM survey_responses GROUP BY v201014b, v201233)
"""

TRUST_BY_SERIOUSNESS_CROSSTAB_SQL = """
SELECT v201650 AS seriousness, v201233 AS trust_code, count(*) AS n
FROM survey_responses WHERE v200005 = 0 GROUP BY v201650, v201233
"""

LATE_SURVEY_DELIVERIES_SQL = """
SELECT v201014b AS res_state,
       CASE WHEN lag_days <= 1 THEN 'on_time' WHEN lag_days <= 7 THEN 'late' ELSE 'very_late' END AS band,
       count(*) AS n
FROM (SELECT v201014b, date_diff('day', CAST(timezone('UTC', interview_ts) AS DATE),
                                 CAST(timezone('UTC', batch_ts) AS DATE)) AS lag_days
      FROM survey_responses)
GROUP BY ALL
"""

WEEKLY_TRUST_BY_STATE_SQL = f"""
SELECT v201014b AS res_state, CAST(date_trunc('week', timezone('UTC', interview_ts)) AS DATE) AS week_start,
       count(*) AS n, avg(v201233::DOUBLE) AS avg_trust,
       avg(CASE WHEN v201233 IN (1, 2) THEN 1.0 ELSE 0.0 END) AS share_trust
FROM survey_responses WHERE {_ELIGIBLE_WHERE}
GROUP BY ALL
"""

OPEN_TEXT_ANSWER_PROFILE_SQL = """
SELECT v201014b AS res_state, count(*) AS answers, avg(length(t)::DOUBLE) AS avg_chars,
       max(length(t))::INT AS max_chars
FROM (SELECT v201014b, trim(v201999_text, ' ' || chr(9) || chr(13) || chr(10)) AS t
      FROM survey_responses WHERE v201999_text IS NOT NULL)
WHERE length(t) > 0
GROUP BY v201014b
"""

DUPLICATE_SURVEY_CASES_SQL = f"""
SELECT v200001, count(*) AS copies, count(DISTINCT s) AS distinct_versions,
       count(DISTINCT ({', '.join(SURVEY_ITEMS)})) > 1 AS conflicting,
       min(batch_ts) AS first_batch, max(batch_ts) AS last_batch
FROM survey_responses s GROUP BY v200001 HAVING count(*) > 1
"""

SURVEY_STATE_SUMMARY_DEDUPED_SQL = f"""
WITH latest AS (
  SELECT DISTINCT * FROM survey_responses s
  WHERE batch_ts = (SELECT max(batch_ts) FROM survey_responses t WHERE t.v200001 = s.v200001))
SELECT v201014b AS res_state,
       {_HALF_UP.format(num="sum(v201233)", den="count(*)")} AS avg_trust_in_gov,
       {_HALF_UP.format(num="count(*) FILTER (WHERE v201233 IN (1, 2))", den="count(*)")} AS perct_trust_in_gov,
       2020 AS timeperiod
FROM latest WHERE {_ELIGIBLE_WHERE}
GROUP BY v201014b
"""

_ITEMS_BUT_STATE = [c for c in SURVEY_ITEMS if c != STATE]

SURVEY_ITEM_MEANS_BY_STATE_SQL = f"""
SELECT item, res_state, count(*) AS n, avg(answer::DOUBLE) AS mean_answer
FROM (UNPIVOT (SELECT v201014b AS res_state, {', '.join(_ITEMS_BUT_STATE)} FROM survey_responses)
      ON {', '.join(_ITEMS_BUT_STATE)} INTO NAME item VALUE answer)
WHERE answer >= 0 AND answer NOT IN (998, 999)
GROUP BY item, res_state
"""

ITEM_NONRESPONSE_BY_STATE_SQL = f"""
WITH rows_per_state AS (SELECT v201014b AS res_state, count(*) AS rows FROM survey_responses GROUP BY 1),
wide AS (SELECT v201014b AS res_state, {', '.join(_ITEMS_BUT_STATE)} FROM survey_responses),
items AS (SELECT unnest([{', '.join(repr(c) for c in _ITEMS_BUT_STATE)}]) AS item),
missing AS (
  SELECT item, res_state, count(*) AS missing
  FROM wide UNPIVOT INCLUDE NULLS (answer FOR item IN ({', '.join(_ITEMS_BUT_STATE)}))
  WHERE answer IS NULL OR answer < 0 OR answer IN (998, 999)
  GROUP BY item, res_state)
SELECT i.item, r.res_state, r.rows, coalesce(m.missing, 0) AS missing,
       coalesce(m.missing, 0) / r.rows AS missing_share
FROM rows_per_state r CROSS JOIN items i
LEFT JOIN missing m ON m.item = i.item AND m.res_state IS NOT DISTINCT FROM r.res_state
"""

SUMMARY_AS_OF_EACH_DELIVERY_SQL = f"""
WITH b AS (SELECT DISTINCT batch_ts AS as_of_batch FROM survey_responses),
e AS (SELECT v201014b, v201233, batch_ts FROM survey_responses WHERE {_ELIGIBLE_WHERE})
SELECT b.as_of_batch, e.v201014b AS res_state,
       {_HALF_UP.format(num="sum(v201233)", den="count(*)")} AS avg_trust_in_gov,
       {_HALF_UP.format(num="count(*) FILTER (WHERE v201233 IN (1, 2))", den="count(*)")} AS perct_trust_in_gov
FROM b JOIN e ON e.batch_ts <= b.as_of_batch
GROUP BY b.as_of_batch, e.v201014b
"""

WEIGHTED_STATE_SUMMARY_SQL = f"""
SELECT v201014b AS res_state,
       count(*) FILTER (WHERE v200010b > 0) AS n,
       count(*) FILTER (WHERE v200010b IS NULL OR v200010b <= 0) AS unweighted_rows,
       sum(v200010b) FILTER (WHERE v200010b > 0) AS weight_sum,
       sum(v200010b * v201233) FILTER (WHERE v200010b > 0) / sum(v200010b) FILTER (WHERE v200010b > 0)
         AS weighted_mean_trust,
       sum(v200010b * CASE WHEN v201233 IN (1, 2) THEN 1.0 ELSE 0.0 END) FILTER (WHERE v200010b > 0)
         / sum(v200010b) FILTER (WHERE v200010b > 0) AS weighted_share_trust
FROM survey_responses WHERE {_ELIGIBLE_WHERE}
GROUP BY v201014b
"""
