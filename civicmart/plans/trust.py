"""National figures and gaps of the mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.operators.joins import semi_join_checked
from civicmart.operators.profile import typed_profile_rows
from civicmart.operators.survey import eligible_responses
from civicmart.plans.analysis import state_rows
from civicmart.plans.mart import GDP_TABLE, PROFILE_TABLE, RPP_TABLE, SUMMARY_TABLE, newest_staged_years, staged_tables
from civicmart.schemas import STATE, SURVEY_YEAR, TRUST_VALID
from civicmart.sinks.store import TableStore
from civicmart.sources.payloads import flatten_profile_matrices
from civicmart.sources.tables import Sources


def national_trust_estimate(mart: DataFrame, survey: DataFrame) -> DataFrame:
    """National distribution of trust answers, each state counting by its population.

    States are strata: a state's shares have its part of the population over 16 as weight,
    and the standard error follows from the spread within states. States without a
    population or with fewer than two eligible responses are left out. The responses are
    counted per state and answer before anything is joined.
    """
    counts = eligible_responses(survey).groupBy(F.col("res_state").alias("geo_id"), "trust_in_gov").agg(F.count("*").alias("given"))
    sizes = counts.groupBy("geo_id").agg(F.sum("given").alias("n")).where("n > 1")
    states = state_rows(mart).where("over16_population > 0").select("geo_id", F.col("over16_population").cast("double").alias("people")).join(sizes, "geo_id")
    whole = states.agg(F.sum("people")).first()[0]
    answers = F.explode(F.array(*[F.lit(a).cast("long") for a in TRUST_VALID])).alias("trust_in_gov")
    per_state = states.select("*", answers).join(counts, ["geo_id", "trust_in_gov"], "left").na.fill(0, ["given"])
    weight, part = F.col("people") / F.lit(whole), F.col("given") / F.col("n")
    return per_state.groupBy("trust_in_gov").agg(
        F.sum("given").alias("responses"), F.sum(weight * part).alias("share"),
        F.sqrt(F.sum(weight * weight * part * (1 - part) / (F.col("n") - 1))).alias("std_error"), F.sum(F.col("people") * part).alias("people"))


def explain_missing_values(store: TableStore, sources: Sources, as_of: dt.datetime) -> DataFrame:
    """Why geographies lack a source's values in the mart that ``store`` holds as of ``as_of``.

    One row per geography and source without a row to join, with what arrived for it in the year
    that the mart uses: ``rejected`` if anything did, else ``absent``. Whatever arrived for such a
    place was rejected, so only the quarantine tables are searched, and of the profile
    bodies only those with rejects are read again.
    """
    staged = staged_tables(store)
    years = newest_staged_years(staged, as_of)
    geo = sources.geo_dim.select("geo_id", "geo_fips", "geo_level")
    parts = []

    def gaps(source: str, year: int, places: DataFrame, key: str, stored: DataFrame, received: DataFrame) -> None:
        """``stored`` holds the keys present, ``received`` the key of each thing that arrived."""
        missing = places.withColumn("key", F.col(key)).join(stored.toDF("key"), "key", "left_anti")
        arrived = received.toDF("key").groupBy("key").agg(F.count("*").alias("received"))
        parts.append(missing.join(arrived, "key", "left").select("geo_id", F.lit(source).alias("source"), F.lit(year).alias("year"), F.coalesce("received", F.lit(0)).alias("received")))

    for source, table in (("gdp", GDP_TABLE), ("rpp", RPP_TABLE)):
        rejects = store.read(f"{table}_quarantine").where(F.col("timeperiod").try_cast("int") == years[source])
        gaps(source, years[source], geo, "geo_fips", staged[source].where(F.col("timeperiod") == years[source]).select("geofips"), rejects.select(F.col("geofips").try_cast("long")))
    spoilt = store.read(f"{PROFILE_TABLE}_quarantine").select("payload_id").distinct()
    payloads = semi_join_checked(sources.profile_payloads.where(F.col("request_year") == years["profile"]), spoilt, ["payload_id"])
    gaps("profile", years["profile"], geo, "geo_id", staged["profile"].where(F.col("timeperiod") == years["profile"]).select("geo_id"),
         typed_profile_rows(flatten_profile_matrices(payloads)).select("geo_id"))
    gaps("survey", SURVEY_YEAR, geo.where("geo_level = 'state'"), "geo_id", store.read(SUMMARY_TABLE).select("res_state"), sources.survey_responses.select(STATE))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.withColumn("reason", F.when(F.col("received") > 0, "rejected").otherwise("absent"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the plans above.


def _reference_sql() -> tuple[str, str]:
    from civicmart.operators.staging import PROFILE_TYPED_CTE
    from civicmart.operators.survey import ELIGIBLE_RESPONSES_SQL, SURVEY_STATE_SUMMARY_SQL
    from civicmart.plans.mart import BUILD_TRUST_MART_SQL
    from civicmart.sources.payloads import INDICATOR_RECORDS_CTE

    national = f"""
WITH eligible AS ({ELIGIBLE_RESPONSES_SQL}),
sizes AS (SELECT res_state, count(*) AS n FROM eligible GROUP BY 1 HAVING count(*) > 1),
states AS (
  SELECT geo_id, n, over16_population / sum(over16_population) OVER () AS w, sum(over16_population) OVER () AS people
  FROM ({BUILD_TRUST_MART_SQL}) JOIN sizes ON res_state = geo_id WHERE geo_level = 'state' AND over16_population > 0),
shares AS (
  SELECT a AS trust_in_gov, s.*, (SELECT count(*) FROM eligible e WHERE e.res_state = s.geo_id AND e.trust_in_gov = a) AS given
  FROM states s, range(1, 6) t(a))
SELECT trust_in_gov, sum(given) AS responses, sum(w * given / n) AS share,
       sqrt(sum(w * w * (given / n) * (1 - given / n) / (n - 1))) AS std_error, sum(w * given / n) * any_value(people) AS people
FROM shares GROUP BY trust_in_gov
"""
    series = "\nUNION ALL\n".join(f"""
SELECT geo_id, '{s}' AS source, y.{s} AS year,
       (SELECT count(*) FROM indicator_records r WHERE r.series = '{s}' AND r.line_code = 1 AND r.fetched_at <= TIMESTAMPTZ '2024-12-31 23:59:59+00'
        AND TRY_CAST(r.geofips AS BIGINT) = geo_fips AND TRY_CAST(r.timeperiod AS INT) = y.{s}) AS received
FROM final, years y WHERE {s}_timeperiod IS NULL""" for s in ("gdp", "rpp"))
    missing = f"""
WITH {PROFILE_TYPED_CTE},
{INDICATOR_RECORDS_CTE.strip()},
final AS ({BUILD_TRUST_MART_SQL}),
years AS (SELECT max(gdp_timeperiod) AS gdp, max(rpp_timeperiod) AS rpp, max(acs_timeperiod) AS profile FROM final),
places AS (
  SELECT request_year, TRY_CAST(coalesce(state, '') || coalesce(county, '') || coalesce(tract, '') AS BIGINT) AS place
  FROM profile_rows WHERE fetched_at <= TIMESTAMPTZ '2024-12-31 23:59:59+00'),
gaps AS ({series}
UNION ALL
SELECT geo_id, 'profile', y.profile, (SELECT count(*) FROM places WHERE place = geo_id AND request_year = y.profile)
FROM final, years y WHERE acs_timeperiod IS NULL
UNION ALL
SELECT geo_id, 'survey', 2020, (SELECT count(*) FROM survey_responses WHERE v201014b = geo_id)
FROM final WHERE geo_level = 'state' AND geo_id NOT IN (SELECT res_state FROM ({SURVEY_STATE_SUMMARY_SQL}) WHERE res_state IS NOT NULL))
SELECT *, CASE WHEN received > 0 THEN 'rejected' ELSE 'absent' END AS reason FROM gaps
"""
    return national, missing


NATIONAL_TRUST_ESTIMATE_SQL, EXPLAIN_MISSING_VALUES_SQL = _reference_sql()
