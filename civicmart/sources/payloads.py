"""Flatten landed API payloads.

Economic series arrive as a JSON envelope whose records sit at
``BEAAPI.Results.Data``; population profiles arrive as a JSON array of arrays
of strings whose first inner array is the header.  Each payload row holds one
body, so parsing is a per-row ``from_json`` that scales with the number of
payloads and never needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.schemas import INDICATOR_FIELDS, PROFILE_GEO_CELLS, PROFILE_VARIABLES

INDICATOR_RECORD = T.StructType([T.StructField(f, T.StringType()) for f in INDICATOR_FIELDS])
#: The records stay JSON text, so that an odd one does not spoil the others.
INDICATOR_ENVELOPE = "struct<BEAAPI:struct<Results:struct<Data:array<string>>>>"
PROFILE_MATRIX = "array<array<string>>"

# Output names of the profile cells, bound by header name.
PROFILE_CELL_NAMES = {"NAME": "name", "DP03_0003E": "labor", "DP03_0006E": "armed",
                      "DP03_0004E": "employed", "DP03_0062E": "income",
                      "DP05_0001E": "population", "DP03_0001E": "over16",
                      "state": "state", "county": "county", "tract": "tract"}

PAYLOAD_KEYS = ["payload_id", "series", "line_code", "geo_level", "geo_scope",
                "request_year", "fetched_at", "http_status"]


def spread_payloads(payloads: DataFrame) -> DataFrame:
    """Spread payload rows over all cores when the scan yields fewer partitions.

    A few large landed files scan as a few partitions, which would leave the
    JSON parsing to a few tasks; a round-robin repartition of the raw
    bodies is cheap next to parsing them.  Well-split inputs pass unchanged.
    """
    cores = payloads.sparkSession.sparkContext.defaultParallelism
    if payloads.rdd.getNumPartitions() < cores:
        return payloads.repartition(cores)
    return payloads


def strict_json(body: Column, kind: str) -> Column:
    """``body`` read as one JSON value of type ``kind``; null if it is anything else.

    Read as the only element of an array, a text with something after the value,
    which the parser would otherwise overlook, is no longer valid.
    """
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{kind}>", {"allowSingleQuotes": "false"})
    single = F.get(F.filter(F.array(values), lambda v: F.size(v) == 1), F.lit(0))  # names ``values`` once, so the text is parsed once
    return F.get(single, F.lit(0))


#: A field whose value is a bare number. Quotes within a text are escaped, so this never matches inside one.
NUMBER_FIELD = r'("\w+"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}\]])'


def envelope_records(body: Column) -> Column:
    """The elements of Data as JSON text, null if the body has none.

    Numbers are put into quotes first, which keeps their digits: the parser would turn
    25123456.7 into 2.51234567E7 and 1.10 into 1.1.
    """
    quoted = F.regexp_replace(body, NUMBER_FIELD, '$1"$2"')
    return strict_json(quoted, INDICATOR_ENVELOPE)["BEAAPI"]["Results"]["Data"]


def is_json(body: Column) -> Column:
    """Whether ``body`` is exactly one JSON value."""
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(values) == 1, F.lit(False))


def parse_indicator_envelope(payloads: DataFrame) -> DataFrame:
    """Add ``records`` (the elements of Data as JSON text) and ``body_state``.

    body_state is 'null' (no body), 'not_json' (truncated or not JSON),
    'no_data' (valid JSON without a Data array, such as an error envelope),
    'empty' (Data is an empty array) or 'data'.
    """
    records = F.col("records")
    state = (F.when(F.col("body").isNull(), "null")
             .when(F.size(records) > 0, "data")
             .when(F.size(records) == 0, "empty")
             .when(is_json(F.col("body")), "no_data")
             .otherwise("not_json"))
    return payloads.withColumn("records", envelope_records(F.col("body"))) \
        .withColumn("body_state", state)


def flatten_indicator_envelopes(payloads: DataFrame) -> DataFrame:
    """One row per element of ``BEAAPI.Results.Data``, fields kept as text.

    Columns: the payload's identifying columns, ``pos`` (0-based position in
    Data) and the seven record fields under lower-case names.  Field names are
    matched with exact case; a missing or JSON-null field is null.
    """
    keep = [c for c in PAYLOAD_KEYS if c in payloads.columns]
    # Read before the explode, each record is parsed once; after it, every filter on a field would parse it again.
    records = F.transform(envelope_records(F.col("body")), lambda json: F.from_json(json, INDICATOR_RECORD))
    exploded = spread_payloads(payloads.select(*keep, "body")).select(*keep, F.posexplode(records).alias("pos", "rec"))
    return exploded.select(
        *keep, F.col("pos").cast("int").alias("pos"),
        *[F.col(f"rec.{f}").alias(f.lower()) for f in INDICATOR_FIELDS])


def indicator_body_report(payloads: DataFrame) -> DataFrame:
    """Payloads whose body yields no records, with the reason."""
    keep = [c for c in PAYLOAD_KEYS if c in payloads.columns]
    parsed = parse_indicator_envelope(payloads.select(*keep, "body"))
    return parsed.where(F.col("body_state") != "data").select(*keep, F.col("body_state").alias("reason"))


def parse_profile_matrix(payloads: DataFrame) -> DataFrame:
    """Add ``matrix`` (array of arrays of strings, null if the body is not one)."""
    return payloads.withColumn("matrix", strict_json(F.col("body"), PROFILE_MATRIX))


def _cell(header: Column, row: Column, name: str) -> Column:
    idx = F.array_position(header, F.lit(name))
    return F.when(idx > 0, F.try_element_at(row, idx.cast("int")))


def flatten_profile_matrices(payloads: DataFrame, keep_cells: bool = False) -> DataFrame:
    """One row per data row of each status-200 profile body, cells as text.

    Cells are bound by header name; ``row_num`` is the 1-based position after
    the header.  ``header`` (the header array) is kept so that callers can
    tell a cell absent from the header from a JSON-null cell.  With
    ``keep_cells`` the row's cells are kept as the array ``cells`` too.
    """
    keep = [c for c in ("payload_id", "dataset", "geo_level", "geo_scope", "request_year",
                        "fetched_at", "http_status") if c in payloads.columns]
    parsed = parse_profile_matrix(spread_payloads(
        payloads.where(F.col("http_status") == 200).select(*keep, "body")))
    header = F.try_element_at("matrix", F.lit(1))

    def bound(row: Column) -> Column:
        return F.struct(header.alias("header"), *[_cell(header, row, src).alias(dst) for src, dst in PROFILE_CELL_NAMES.items()],
                        *([row.alias("cells")] if keep_cells else []))

    # A null matrix explodes to nothing, and slice() of a header-only matrix
    # is empty, so neither makes a row.  Cells are bound before the explode: after
    # it, every row would carry the whole matrix, and filters would bind cells again.
    rows = parsed.select(*keep, F.posexplode(F.transform(
        F.slice("matrix", 2, F.greatest(F.size("matrix") - 1, F.lit(1))), bound)).alias("row_idx", "row"))
    return rows.select(*keep, (F.col("row_idx") + 1).cast("int").alias("row_num"), "row.*")


PROFILE_COUNT_CELLS = {cell: PROFILE_CELL_NAMES[cell] for cell in PROFILE_VARIABLES}
PROFILE_GEO_CELL_NAMES = {cell: PROFILE_CELL_NAMES[cell] for cell in PROFILE_GEO_CELLS}


def profile_body_state(payloads: DataFrame) -> DataFrame:
    """Add ``body_state``: 'null', 'not_json', 'no_data' (header only or not
    an array of arrays with rows) or 'data'; status other than 200 is 'status'."""
    parsed = parse_profile_matrix(payloads)
    state = (F.when(F.col("http_status") != 200, "status")
             .when(F.col("body").isNull(), "null")
             .when(F.size("matrix") > 1, "data")
             .when(F.col("matrix").isNotNull() | is_json(F.col("body")), "no_data")
             .otherwise("not_json"))
    return parsed.withColumn("body_state", state)


# ---------------------------------------------------------------------------
# Reference SQL fragments (DuckDB): the same flattening, as common table
# expressions that the reference queries of the operators build on.

INDICATOR_RECORDS_CTE = """
indicator_json AS (
  SELECT payload_id, series, line_code, geo_level, geo_scope, request_year, fetched_at, http_status,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_extract(body, '$.BEAAPI.Results.Data') END AS data
  FROM indicator_payloads),
indicator_elements AS (
  SELECT payload_id, series, line_code, geo_level, geo_scope, request_year, fetched_at, http_status, data,
         unnest(range(0, CASE WHEN json_type(data) = 'ARRAY' THEN CAST(json_array_length(data) AS BIGINT) ELSE 0 END)) AS pos
  FROM indicator_json),
indicator_records AS (
  SELECT payload_id, CAST(pos AS INT) AS pos, series, line_code, geo_level, geo_scope, request_year, fetched_at,
         json_extract(data, '$[' || pos || ']') ->> 'Code' AS code,
         json_extract(data, '$[' || pos || ']') ->> 'GeoFips' AS geofips,
         json_extract(data, '$[' || pos || ']') ->> 'GeoName' AS geoname,
         json_extract(data, '$[' || pos || ']') ->> 'TimePeriod' AS timeperiod,
         json_extract(data, '$[' || pos || ']') ->> 'CL_UNIT' AS cl_unit,
         json_extract(data, '$[' || pos || ']') ->> 'UNIT_MULT' AS unit_mult,
         json_extract(data, '$[' || pos || ']') ->> 'DataValue' AS datavalue
  FROM indicator_elements),
indicator_checked AS (
  SELECT *,
    CASE WHEN geofips IS NULL OR NOT regexp_full_match(geofips, '[0-9]+') THEN 'geofips'
         WHEN timeperiod IS NULL OR NOT regexp_full_match(timeperiod, '-?[0-9]+') THEN 'timeperiod'
         WHEN datavalue IS NULL THEN 'datavalue_null'
         WHEN NOT regexp_full_match(replace(datavalue, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
           THEN 'datavalue_text' END AS reason
  FROM indicator_records),
indicator_typed AS (
  SELECT payload_id, pos, series, line_code, geo_level, fetched_at,
         code, CAST(geofips AS BIGINT) AS geofips, geoname, CAST(timeperiod AS INT) AS timeperiod,
         CAST(quarter(timezone('UTC', fetched_at)) AS INT) AS quarter, cl_unit,
         TRY_CAST(unit_mult AS DOUBLE) AS unit_mult, CAST(replace(datavalue, ',', '') AS DOUBLE) AS datavalue,
         fetched_at AS dblast_update
  FROM indicator_checked WHERE reason IS NULL)
"""

PROFILE_ROWS_CTE = """
profile_json AS (
  SELECT payload_id, dataset, geo_level, request_year, fetched_at,
         CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body)
                   AND json_type(body::JSON) = 'ARRAY' THEN body::JSON END AS m
  FROM profile_payloads),
profile_elements AS (
  SELECT payload_id, dataset, geo_level, request_year, fetched_at, m,
         CAST(json_extract_string(m, '$[0][*]') AS VARCHAR[]) AS header,
         unnest(range(1, CASE WHEN json_array_length(m) > 1 THEN CAST(json_array_length(m) AS BIGINT) ELSE 1 END)) AS row_num
  FROM profile_json WHERE m IS NOT NULL AND json_array_length(m) >= 1),
profile_rows AS (
  SELECT payload_id, dataset, geo_level, request_year, fetched_at, header, CAST(row_num AS INT) AS row_num,
         json_extract_string(m, '$[' || row_num || '][' || (list_position(header, 'NAME') - 1) || ']') AS name,
         json_extract_string(m, '$[' || row_num || '][' || (list_position(header, 'DP03_0003E') - 1) || ']') AS labor,
         json_extract_string(m, '$[' || row_num || '][' || (list_position(header, 'DP03_0006E') - 1) || ']') AS armed,
         json_extract_string(m, '$[' || row_num || '][' || (list_position(header, 'DP03_0004E') - 1) || ']') AS employed,
         json_extract_string(m, '$[' || row_num || '][' || (list_position(header, 'DP03_0062E') - 1) || ']') AS income,
         json_extract_string(m, '$[' || row_num || '][' || (list_position(header, 'DP05_0001E') - 1) || ']') AS population,
         json_extract_string(m, '$[' || row_num || '][' || (list_position(header, 'DP03_0001E') - 1) || ']') AS over16,
         json_extract_string(m, '$[' || row_num || '][' || (list_position(header, 'state') - 1) || ']') AS state,
         json_extract_string(m, '$[' || row_num || '][' || (list_position(header, 'county') - 1) || ']') AS county,
         json_extract_string(m, '$[' || row_num || '][' || (list_position(header, 'tract') - 1) || ']') AS tract
  FROM profile_elements)
"""

FLATTEN_INDICATOR_ENVELOPES_SQL = f"""
WITH {INDICATOR_RECORDS_CTE}
SELECT payload_id, pos, series, code, geofips, geoname, timeperiod, cl_unit, unit_mult, datavalue
FROM indicator_records
"""

FLATTEN_PROFILE_MATRICES_SQL = f"""
WITH {PROFILE_ROWS_CTE}
SELECT payload_id, row_num, name, labor, armed, employed, income, population, over16, state, county, tract
FROM profile_rows
"""
