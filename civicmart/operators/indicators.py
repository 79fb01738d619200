"""Economic-series records: typing, quarantine, versions and point-in-time views.

Records come from ``sources.payloads.flatten_indicator_envelopes``.  A
record is valid when GeoFips is all digits, TimePeriod is an integer and
DataValue is a decimal number once thousands separators are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.instants import instant
from civicmart.functions.numeric import DIGITS_TEXT, INTEGER_TEXT, decimal_text_to_double, safe_div
from civicmart.functions.text import strip_white_space
from civicmart.schemas import INDICATOR_STORE_SCHEMA
from civicmart.sources.payloads import INDICATOR_RECORDS_CTE, flatten_indicator_envelopes

#: Order in which a record's version is chosen: earliest fetch first, then
#: lower payload id, then earlier position in the body.
FETCH_ORDER = ["fetched_at", "payload_id", "pos"]


def quarantine_reason():
    """First failing check of a flattened record, or null when it is valid."""
    geofips, period, value = F.col("geofips"), F.col("timeperiod"), F.col("datavalue")
    return (F.when(geofips.isNull() | ~geofips.rlike(DIGITS_TEXT) | geofips.try_cast("long").isNull(),
                   "geofips")
            .when(period.isNull() | ~period.rlike(INTEGER_TEXT) | period.try_cast("int").isNull(),
                  "timeperiod")
            .when(value.isNull(), "datavalue_null")
            .when(decimal_text_to_double(value).isNull(), "datavalue_text"))


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``reason`` (null for valid records) to flattened text records."""
    return records.withColumn("reason", quarantine_reason())


def quarantine_records(records: DataFrame) -> DataFrame:
    """Invalid records with payload id, position, the received values and the reason."""
    return classify_records(records).where(F.col("reason").isNotNull()).select(
        "payload_id", "pos", "series", "geofips", "timeperiod",
        F.col("datavalue").alias("raw_value"), "reason")


def typed_records(records: DataFrame) -> DataFrame:
    """Valid records typed as staged rows, keeping payload columns for ordering.

    dblast_update is the payload's fetch time and quarter its calendar quarter.
    """
    valid = classify_records(records).where(F.col("reason").isNull())
    return valid.select(
        "payload_id", "pos", "series", "line_code", "geo_level", "fetched_at",
        F.col("code"),
        F.col("geofips").cast("long").alias("geofips"),
        F.col("geoname"),
        F.col("timeperiod").cast("int").alias("timeperiod"),
        F.quarter("fetched_at").cast("int").alias("quarter"),
        F.col("cl_unit"),
        F.col("unit_mult").try_cast("double").alias("unit_mult"),
        decimal_text_to_double(F.col("datavalue")).alias("datavalue"),
        F.col("fetched_at").alias("dblast_update"),
    )


def series_records(payloads: DataFrame, series: str, line_code: int = 1,
                   as_of=None) -> DataFrame:
    """Flattened text records of one series and line, fetched at or before as_of."""
    chosen = payloads.where((F.col("series") == series) & (F.col("line_code") == line_code))
    if as_of is not None:
        chosen = chosen.where(F.col("fetched_at") <= instant(as_of))
    return flatten_indicator_envelopes(chosen)


def staged_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in INDICATOR_STORE_SCHEMA.fields])


def first_version_per_key(typed: DataFrame, keys: list[str], order: list[str],
                          columns: list[str], latest: bool = False) -> DataFrame:
    """One row per key: the candidate first (or last) in ``order``.

    min_by / max_by aggregate partially on each partition before the
    shuffle, so a key with many versions never gathers them in one task.
    """
    pick = F.max_by if latest else F.min_by
    chosen = typed.groupBy(*keys).agg(
        pick(F.struct(*[F.col(c) for c in columns if c not in keys]),
             F.struct(*[F.col(c) for c in order])).alias("_v"))
    return chosen.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in columns])


def latest_fetched_values(payloads: DataFrame, series: str = "gdp", line_code: int = 1,
                          as_of=None) -> DataFrame:
    """Newest fetched valid record per (geofips, timeperiod) of one series, with its payload."""
    typed = typed_records(series_records(payloads, series, line_code, as_of))
    cols = [f.name for f in INDICATOR_STORE_SCHEMA.fields] + ["payload_id", "pos"]
    return first_version_per_key(typed, ["geofips", "timeperiod"], FETCH_ORDER, cols, latest=True)


def indicator_vintage_revisions(payloads: DataFrame) -> DataFrame:
    """First and latest received value of every key fetched in two or more payloads.

    A payload contributes one version of a key: its first valid record.
    """
    typed = typed_records(flatten_indicator_envelopes(payloads))
    keys = ["series", "line_code", "geofips", "timeperiod"]
    per_payload = typed.groupBy(*keys, "payload_id").agg(
        F.min_by(F.struct("fetched_at", "datavalue"), F.col("pos")).alias("_v"))
    versions = per_payload.select(*keys, "payload_id", "_v.fetched_at", "_v.datavalue")
    order = F.struct("fetched_at", "payload_id")
    summary = versions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min_by("datavalue", order).alias("first_value"),
        F.max_by("datavalue", order).alias("last_value"),
    ).where(F.col("fetches") >= 2)
    return summary.withColumn("revision", F.col("last_value") - F.col("first_value")) \
        .withColumn("rel_revision", safe_div(F.col("revision"), F.col("first_value")))


def indicator_value_as_of(payloads: DataFrame, as_of) -> DataFrame:
    """Values known at ``as_of``: the newest valid line-1 record per series and key."""
    chosen = payloads.where((F.col("line_code") == 1)
                            & (F.col("fetched_at") <= instant(as_of)))
    typed = typed_records(flatten_indicator_envelopes(chosen))
    latest = first_version_per_key(
        typed, ["series", "geofips", "timeperiod"], FETCH_ORDER,
        ["series", "geofips", "timeperiod", "datavalue", "fetched_at"], latest=True)
    return latest.withColumnRenamed("fetched_at", "known_since")


def upsert_latest_values(stored: DataFrame, payloads: DataFrame, series: str = "gdp",
                         line_code: int = 1) -> DataFrame:
    """Stored rows merged with all fetched records; newest dblast_update wins per key.

    Stored rows rank before fetched ones of the same time (they carry no
    payload id); among fetched ones the higher payload id, then the later
    position, wins.
    """
    cols = [f.name for f in INDICATOR_STORE_SCHEMA.fields]
    fetched = typed_records(series_records(payloads, series, line_code)).select(
        *cols, F.col("payload_id"), F.col("pos"))
    old = staged_columns(stored).select(*cols, F.lit(None).cast("long").alias("payload_id"),
                                        F.lit(None).cast("int").alias("pos"))
    merged = old.unionByName(fetched)
    order = F.struct("dblast_update", F.coalesce("payload_id", F.lit(-1)), F.coalesce("pos", F.lit(-1)))
    best = merged.groupBy("geofips", "timeperiod").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_v"))
    return best.select(*[F.col(f"_v.{c}").alias(c) for c in cols])


def reconcile_store_vs_payload(stored: DataFrame, payloads: DataFrame, tolerance: float = 0.05,
                               series: str = "gdp") -> DataFrame:
    """Stored rows whose value differs from the newest fetched value by more than tolerance."""
    latest = latest_fetched_values(payloads, series).select(
        "geofips", "timeperiod", F.col("datavalue").alias("fetched_value"))
    joined = stored.select("geofips", "timeperiod", F.col("datavalue").alias("stored_value")) \
        .join(latest, ["geofips", "timeperiod"])
    return joined.where(F.abs(F.col("stored_value") - F.col("fetched_value")) > tolerance).select(
        "geofips", "timeperiod", "stored_value", "fetched_value",
        (F.col("fetched_value") - F.col("stored_value")).alias("diff"))


def geo_name_mismatches(geo_dim: DataFrame, payloads: DataFrame) -> DataFrame:
    """Received place names that differ from the dimension beyond white space and case."""
    records = flatten_indicator_envelopes(payloads).select(
        F.col("geofips").try_cast("long").alias("geo_fips"),
        strip_white_space(F.col("geoname")).alias("source_name"))
    records = records.where(F.col("geo_fips").isNotNull())
    dim = geo_dim.select("geo_id", "geo_fips", F.col("geo_name").alias("dim_name"))
    joined = records.join(dim, "geo_fips")
    differs = F.upper(strip_white_space(F.col("dim_name"))) != F.upper(F.col("source_name"))  # in capitals, ß equals ss
    return joined.where(differs | F.col("source_name").isNull()).groupBy(
        "geo_id", "dim_name", "source_name").agg(F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the operators above.

QUARANTINE_BAD_INDICATOR_VALUES_SQL = f"""
WITH {INDICATOR_RECORDS_CTE}
SELECT payload_id, pos, series, geofips, timeperiod, datavalue AS raw_value, reason
FROM indicator_checked WHERE reason IS NOT NULL
"""

INDICATOR_VINTAGE_REVISIONS_SQL = f"""
WITH {INDICATOR_RECORDS_CTE},
per_payload AS (
  SELECT series, line_code, geofips, timeperiod, payload_id, fetched_at, datavalue,
         row_number() OVER (PARTITION BY series, line_code, geofips, timeperiod, payload_id ORDER BY pos) AS rn
  FROM indicator_typed),
versions AS (
  SELECT *, row_number() OVER w AS first_rank, row_number() OVER (PARTITION BY series, line_code, geofips, timeperiod
         ORDER BY fetched_at DESC, payload_id DESC) AS last_rank, count(*) OVER (PARTITION BY series, line_code, geofips, timeperiod) AS fetches
  FROM per_payload WHERE rn = 1
  WINDOW w AS (PARTITION BY series, line_code, geofips, timeperiod ORDER BY fetched_at, payload_id))
SELECT f.series, f.line_code, f.geofips, f.timeperiod, f.fetches, f.datavalue AS first_value, l.datavalue AS last_value,
       l.datavalue - f.datavalue AS revision,
       CASE WHEN f.datavalue <> 0 THEN (l.datavalue - f.datavalue) / f.datavalue END AS rel_revision
FROM versions f JOIN versions l
  ON f.series = l.series AND f.line_code = l.line_code AND f.geofips = l.geofips AND f.timeperiod = l.timeperiod
WHERE f.first_rank = 1 AND l.last_rank = 1 AND f.fetches >= 2
"""

INDICATOR_VALUE_AS_OF_SQL = f"""
WITH {INDICATOR_RECORDS_CTE}
SELECT series, geofips, timeperiod, datavalue, fetched_at AS known_since
FROM (SELECT *, row_number() OVER (PARTITION BY series, geofips, timeperiod
                                   ORDER BY fetched_at DESC, payload_id DESC, pos DESC) AS rn
      FROM indicator_typed
      WHERE line_code = 1 AND fetched_at <= TIMESTAMPTZ '2023-06-30 23:59:59+00')
WHERE rn = 1
"""

_STORE_COLUMNS = "code, geofips, geoname, timeperiod, quarter, cl_unit, unit_mult, datavalue, dblast_update"

UPSERT_LATEST_INDICATOR_VALUES_SQL = f"""
WITH {INDICATOR_RECORDS_CTE},
candidates AS (
  SELECT {_STORE_COLUMNS}, -1 AS payload_id, -1 AS pos FROM gdp_store
  UNION ALL
  SELECT {_STORE_COLUMNS}, payload_id, pos FROM indicator_typed WHERE series = 'gdp' AND line_code = 1)
SELECT {_STORE_COLUMNS}
FROM (SELECT *, row_number() OVER (PARTITION BY geofips, timeperiod
                                   ORDER BY dblast_update DESC, payload_id DESC, pos DESC) AS rn FROM candidates)
WHERE rn = 1
"""

RECONCILE_STORE_VS_PAYLOAD_SQL = f"""
WITH {INDICATOR_RECORDS_CTE},
latest AS (
  SELECT geofips, timeperiod, datavalue AS fetched_value
  FROM (SELECT *, row_number() OVER (PARTITION BY geofips, timeperiod
                                     ORDER BY fetched_at DESC, payload_id DESC, pos DESC) AS rn
        FROM indicator_typed WHERE series = 'gdp' AND line_code = 1)
  WHERE rn = 1)
SELECT s.geofips, s.timeperiod, s.datavalue AS stored_value, l.fetched_value, l.fetched_value - s.datavalue AS diff
FROM gdp_store s JOIN latest l USING (geofips, timeperiod)
WHERE abs(s.datavalue - l.fetched_value) > 0.05
"""

GEO_NAME_MISMATCHES_SQL = f"""
WITH {INDICATOR_RECORDS_CTE}
SELECT g.geo_id, g.geo_name AS dim_name, regexp_replace(r.geoname, '^[\\s\\p{{Z}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{85}}]+$', '', 'g') AS source_name,
       count(*) AS records
FROM indicator_records r JOIN geo_dim g ON TRY_CAST(r.geofips AS BIGINT) = g.geo_fips
WHERE lower(regexp_replace(g.geo_name, '^[\\s\\p{{Z}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{85}}]+$', '', 'g'))
      IS DISTINCT FROM lower(regexp_replace(r.geoname, '^[\\s\\p{{Z}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{85}}]+$', '', 'g'))
GROUP BY ALL
"""
