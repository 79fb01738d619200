"""Column names, code sets and table schemas of the job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 91 coded answer columns kept from the survey file, in codebook order.
SURVEY_ITEMS = [
    "v200005", "v200006", "v201650", "v201233", "v201575", "v201016", "v201103", "v201200",
    "v201206", "v201207", "v201231x", "v201232", "v201363", "v201435", "v201507x", "v201508",
    "v201509", "v201511x", "v201516", "v201534x", "v201544", "v201549x", "v201567", "v201600",
    "v201601", "v201606", "v201617x", "v201620", "v201623", "v201628", "v201005", "v201114",
    "v201115", "v201116", "v201117", "v201118", "v201119", "v201120", "v201121", "v201122",
    "v201123", "v201126x", "v201129x", "v201225x", "v201234", "v201235", "v201236", "v201237",
    "v201238", "v201246", "v201252", "v201255", "v201258", "v201262", "v201302x", "v201305x",
    "v201308x", "v201311x", "v201314x", "v201317x", "v201320x", "v201323x", "v201324", "v201327x",
    "v201330x", "v201333x", "v201334", "v201342x", "v201345x", "v201352", "v201353", "v201359x",
    "v201366", "v201367", "v201368", "v201369", "v201372x", "v201375x", "v201376", "v201377",
    "v201382x", "v201400x", "v201401", "v201428", "v201433", "v201502", "v201503", "v201602",
    "v201605x", "v201651", "v201014b",
]

# The four survey codes the job reads, and their readable names.
CASE_ID = "v200001"
STATE = "v201014b"
CONCERN = "v200005"
SERIOUSNESS = "v201650"
TRUST = "v201233"
OPEN_TEXT = "v201999_text"
WEIGHT = "v200010b"
READABLE_NAMES = {
    STATE: "res_state",
    CONCERN: "eligible_concern",
    SERIOUSNESS: "eligible_surv_seriousness",
    TRUST: "trust_in_gov",
}

# Eligibility rules: no eligibility concern, an accepted seriousness code and a
# substantive trust answer (1 = always ... 5 = never); 1 and 2 count as trusting.
CONCERN_OK = (0,)
SERIOUSNESS_OK = (-9, -5, 4, 5)
TRUST_VALID = (1, 2, 3, 4, 5)
TRUST_TOP_BOX = (1, 2)
SURVEY_YEAR = 2020

# Codes that are not substantive answers on 0-100 rating items.
NON_SUBSTANTIVE_CODES = (998, 999)

INDICATOR_STORE_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("geofips", T.LongType()),
    T.StructField("geoname", T.StringType()),
    T.StructField("timeperiod", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("cl_unit", T.StringType()),
    T.StructField("unit_mult", T.DoubleType()),
    T.StructField("datavalue", T.DoubleType()),
    T.StructField("dblast_update", T.TimestampType()),
])
INDICATOR_KEY = ["geofips", "timeperiod"]

PROFILE_COUNTS = [
    "civ_labor_force_total", "armed_forces", "civ_employed",
    "median_household_income", "total_population", "over16_population",
]
PROFILE_STORE_SCHEMA = T.StructType(
    [T.StructField("geoname", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in PROFILE_COUNTS]
    + [
        T.StructField("geo_id", T.LongType()),
        T.StructField("timeperiod", T.IntegerType()),
        T.StructField("dblast_update", T.TimestampType()),
    ]
)
PROFILE_KEY = ["geo_id", "timeperiod"]

# Profile variables requested from the population service, bound to the
# stored column names (same order as PROFILE_COUNTS).
PROFILE_VARIABLES = {
    "DP03_0003E": "civ_labor_force_total",
    "DP03_0006E": "armed_forces",
    "DP03_0004E": "civ_employed",
    "DP03_0062E": "median_household_income",
    "DP05_0001E": "total_population",
    "DP03_0001E": "over16_population",
}
PROFILE_GEO_CELLS = ["state", "county", "tract"]

# Field names of one record of the economic-series envelope.
INDICATOR_FIELDS = ["Code", "GeoFips", "GeoName", "TimePeriod", "CL_UNIT", "UNIT_MULT", "DataValue"]

# Tract ids are state(2) + county(3) + tract(6) digits.
TRACT_MIN_ID = 10 ** 9
COUNTY_DIV = 10 ** 6
STATE_OF_TRACT_DIV = 10 ** 9

SURVEY_SUMMARY_SCHEMA = "res_state bigint, avg_trust_in_gov decimal(3,2), perct_trust_in_gov decimal(3,2), timeperiod int"
