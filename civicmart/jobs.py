"""Runnable jobs: each reads the input tables from a folder and returns its result.

Every function takes ``(spark, tables_dir)``.  Jobs that keep state write it
into a new TableStore under the session's shared folder (see
``config.new_run_dir``) and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.config import new_run_dir
from civicmart.operators import answers, geo, indicators, payloads, profile, survey
from civicmart.operators.staging import BatchRejected, append_unique, stage_indicator_series, stage_profile
from civicmart.plans import analysis, history, mart, survey_year, trust, withdrawal
from civicmart.schemas import INDICATOR_KEY, INDICATOR_STORE_SCHEMA, PROFILE_VARIABLES
from civicmart.sinks import map_layer
from civicmart.sinks.store import TableStore
from civicmart.sources.payloads import flatten_indicator_envelopes as _flatten_envelopes
from civicmart.sources.payloads import flatten_profile_matrices as _flatten_matrices
from civicmart.sources.payloads import indicator_body_report
from civicmart.sources.tables import Sources, read_table

log = logging.getLogger(__name__)


def job(fn):
    """Run a job on the UTC calendar: quarters, dates and weeks are UTC."""
    @functools.wraps(fn)
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        return fn(spark, tables_dir)
    return run


#: Moment of the point-in-time view of economic values (end of June 2023, UTC).
POINT_IN_TIME = dt.datetime(2023, 6, 30, 23, 59, 59)
#: First and last year of the quarterly runs replayed by the history and vintage jobs.
SCHEDULE_YEARS = (2021, 2024)


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, name))


def _survey(spark, tables_dir):
    return read_table(spark, tables_dir, "survey_responses")


# -- survey ---------------------------------------------------------------
@job
def survey_state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state trust summary, stored in place of any earlier summary."""
    store = _store(spark, "survey_state_summary")
    return store.replace(mart.SUMMARY_TABLE, survey.survey_state_summary(_survey(spark, tables_dir)))


@job
def stage_raw_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 91 coded answer columns, stored in place of any earlier copy."""
    store = _store(spark, "stage_raw_survey")
    return store.replace(mart.RAW_SURVEY_TABLE, survey.project_survey_items(_survey(spark, tables_dir)))


@job
def eligible_responses(spark, tables_dir):
    """Eligible survey rows with readable names for the four codes used."""
    return survey.eligible_responses(_survey(spark, tables_dir))


@job
def response_funnel_by_state(spark, tables_dir):
    """Rows delivered per state code and the eligibility rule each first fails."""
    return survey.response_funnel_by_state(_survey(spark, tables_dir))


@job
def trust_answer_distribution(spark, tables_dir):
    """Count and share of each trust answer code per state code."""
    return survey.trust_answer_distribution(_survey(spark, tables_dir))


@job
def survey_item_means_by_state(spark, tables_dir):
    """Mean substantive answer per coded item and state code."""
    return survey.survey_item_means_by_state(_survey(spark, tables_dir))


@job
def item_nonresponse_by_state(spark, tables_dir):
    """Share of missing or refused answers per item and state code."""
    return survey.item_nonresponse_by_state(_survey(spark, tables_dir))


@job
def trust_by_seriousness_crosstab(spark, tables_dir):
    """Trust answers by interview seriousness among rows without an eligibility concern."""
    return survey.trust_by_seriousness_crosstab(_survey(spark, tables_dir))


@job
def duplicate_survey_cases(spark, tables_dir):
    """Case ids delivered more than once, exact copies told from conflicting versions."""
    return survey.duplicate_survey_cases(_survey(spark, tables_dir))


@job
def dedupe_survey_cases(spark, tables_dir):
    """One row per case id, from its latest delivery."""
    return survey.dedupe_survey_cases(_survey(spark, tables_dir))


@job
def survey_state_summary_deduped(spark, tables_dir):
    """Per-state trust summary over each case's latest delivery only."""
    return survey.survey_state_summary_deduped(_survey(spark, tables_dir))


@job
def late_survey_deliveries(spark, tables_dir):
    """Rows per state code and lateness band of delivery after interview."""
    return survey.late_survey_deliveries(_survey(spark, tables_dir))


@job
def weekly_trust_by_state(spark, tables_dir):
    """Mean trust and top-box share per state code and interview week."""
    return survey.weekly_trust_by_state(_survey(spark, tables_dir))


@job
def open_answer_key_words(spark, tables_dir):
    """Words that set the open answers of people who trust the government apart from all others."""
    return answers.open_answer_key_words(_survey(spark, tables_dir))


@job
def withdraw_bad_fetches(spark, tables_dir):
    """Undo the fetches of two bad days in a built mart; what each staged value was and is now."""
    store, sources = _store(spark, "withdraw_bad_fetches"), Sources.from_dir(spark, tables_dir)
    mart.build_trust_mart(store, sources)
    return withdrawal.withdraw_payloads(store, sources, *[withdrawal.fetched_on(p, withdrawal.BAD_DAYS) for p in (sources.indicator_payloads, sources.profile_payloads)])


@job
def build_survey_year_mart(spark, tables_dir):
    """The mart with all economic and population values brought to the survey's year."""
    return survey_year.build_survey_year_mart(_store(spark, "build_survey_year_mart"), Sources.from_dir(spark, tables_dir))


@job
def trust_context_model(spark, tables_dir):
    """Which conditions in a state go with trust when the others are held equal."""
    return survey_year.trust_context_model(build_survey_year_mart(spark, tables_dir), _survey(spark, tables_dir))


@job
def item_correlation_matrix(spark, tables_dir):
    """Correlation between every two coded survey items over the responses that answer both."""
    return answers.item_correlation_matrix(_survey(spark, tables_dir))


@job
def survey_answer_changes(spark, tables_dir):
    """Coded answers that a later delivery of the same case corrected; unclear cases are set aside in a table."""
    store = _store(spark, "survey_answer_changes")
    versions, unclear = answers.case_versions(_survey(spark, tables_dir))
    store.replace("unclear_cases", unclear)
    return answers.survey_answer_changes(versions)


@job
def open_text_answer_profile(spark, tables_dir):
    """Non-empty open answers per state code and their trimmed length."""
    return survey.open_text_answer_profile(_survey(spark, tables_dir))


@job
def approx_distinct_cases_by_state(spark, tables_dir):
    """Approximate distinct case ids per state code (HyperLogLog++)."""
    return survey.approx_distinct_cases_by_state(_survey(spark, tables_dir))


@job
def sampled_state_summary(spark, tables_dir):
    """Top-box share per state estimated from a 10% Bernoulli sample."""
    return survey.sampled_state_summary(_survey(spark, tables_dir))


@job
def summary_as_of_each_delivery(spark, tables_dir):
    """The per-state summary as it stood after each delivery."""
    return survey.summary_as_of_each_delivery(_survey(spark, tables_dir))


# -- payloads and staging ---------------------------------------------------
@job
def load_new_payloads_by_run(spark, tables_dir):
    """What each quarterly run loads when it takes only payloads that no earlier run took."""
    return mart.load_by_run(_store(spark, "load_new_payloads"), Sources.from_dir(spark, tables_dir), _quarterly_runs())


@job
def national_trust_estimate(spark, tables_dir):
    """National shares of the trust answers with standard errors, states weighted by population."""
    return trust.national_trust_estimate(build_trust_mart(spark, tables_dir), _survey(spark, tables_dir))


@job
def export_mart_map_layer(spark, tables_dir):
    """The final table as GeoJSON features for map applications, read back from the files."""
    final = build_trust_mart(spark, tables_dir)
    folder = map_layer.export_map_layer(_store(spark, "export_mart_map_layer"), final)
    return map_layer.read_map_layer(folder, final)


@job
def explain_missing_mart_values(spark, tables_dir):
    """Whether data for each gap in the mart was rejected or never arrived."""
    store, sources = _store(spark, "explain_missing_mart_values"), Sources.from_dir(spark, tables_dir)
    mart.build_trust_mart(store, sources)
    return trust.explain_missing_values(store, sources, mart.DEFAULT_AS_OF)


@job
def free_replaced_data(spark, tables_dir):
    """Copies left of each replaced table after two runs of the whole job and a clean-up."""
    store, sources = _store(spark, "free_replaced_data"), Sources.from_dir(spark, tables_dir)
    for _ in range(2):
        mart.build_trust_mart(store, sources)
    mart.free_replaced_tables(store)
    return mart.replaced_tables_report(store)


@job
def flatten_indicator_envelopes(spark, tables_dir):
    """Records of every economic payload; payloads without records are reported.

    The report (payload id, series, reason: null, not_json, no_data or empty)
    is stored as a table beside the run and summarised in the log.
    """
    payloads_df = read_table(spark, tables_dir, "indicator_payloads")
    store = _store(spark, "flatten_indicator_envelopes")
    report = store.replace("payloads_without_records", indicator_body_report(payloads_df))
    for row in report.groupBy("reason").count().collect():
        log.info("payloads without records: %s x %d", row["reason"], row["count"])
    return _flatten_envelopes(payloads_df).select(
        "payload_id", "pos", "series", "code", "geofips", "geoname", "timeperiod",
        "cl_unit", "unit_mult", "datavalue")


@job
def flatten_profile_matrices(spark, tables_dir):
    """Rows of every profile payload, cells as text bound by header name."""
    return _flatten_matrices(read_table(spark, tables_dir, "profile_payloads")).drop(
        "header", "dataset", "geo_level", "geo_scope", "request_year", "fetched_at", "http_status")


@job
def quarantine_bad_indicator_values(spark, tables_dir):
    """Economic records that cannot be typed, with the first failing check."""
    return indicators.quarantine_records(_flatten_envelopes(read_table(spark, tables_dir, "indicator_payloads")))


@job
def quarantine_bad_profile_cells(spark, tables_dir):
    """Profile count or geography cells that are not integers."""
    return profile.bad_profile_cells(_flatten_matrices(read_table(spark, tables_dir, "profile_payloads")))


@job
def select_profile_variables(spark, tables_dir):
    """Seven variables of the yearly state profiles of 2018 to 2023, a row per place and variable."""
    return payloads.select_profile_variables(
        read_table(spark, tables_dir, "profile_payloads"), "acs1", "profile", "state", 2018, 2023, list(PROFILE_VARIABLES) + ["NAME"])


@job
def select_indicator_slice(spark, tables_dir):
    """Payloads of one series, table, line, level and year range."""
    return payloads.select_indicator_slice(read_table(spark, tables_dir, "indicator_payloads"),
                                           "rpp", "RPPX", 1, "state", 2018, 2023)


@job
def payload_fetch_audit(spark, tables_dir):
    """Fetch outcomes per source, series, level and requested year."""
    return payloads.payload_fetch_audit(read_table(spark, tables_dir, "indicator_payloads"),
                                        read_table(spark, tables_dir, "profile_payloads"))


@job
def payload_duplicate_records(spark, tables_dir):
    """Payloads whose body repeats a record, with repeat counts."""
    return payloads.payload_duplicate_records(read_table(spark, tables_dir, "indicator_payloads"),
                                              read_table(spark, tables_dir, "profile_payloads"))


def _quarterly_runs():
    return history.quarterly_run_times(*SCHEDULE_YEARS)


@job
def latest_vintage_gdp(spark, tables_dir):
    """Newest GDP year with data within each quarterly run's window."""
    return payloads.latest_vintage_indicator(spark, read_table(spark, tables_dir, "indicator_payloads"),
                                             "gdp", _quarterly_runs())


@job
def latest_vintage_rpp(spark, tables_dir):
    """Newest price-parity year with data within each quarterly run's window."""
    return payloads.latest_vintage_indicator(spark, read_table(spark, tables_dir, "indicator_payloads"),
                                             "rpp", _quarterly_runs())


@job
def latest_vintage_profile(spark, tables_dir):
    """Newest profile year with data within each quarterly run's window."""
    return payloads.latest_vintage_profile(spark, read_table(spark, tables_dir, "profile_payloads"),
                                           _quarterly_runs())


@job
def stage_gdp_indicators(spark, tables_dir):
    """GDP staged on top of the stored rows: new keys only, invalid records quarantined."""
    store = _store(spark, "stage_gdp_indicators")
    return stage_indicator_series(store, mart.GDP_TABLE, read_table(spark, tables_dir, "indicator_payloads"),
                                  "gdp", initial=read_table(spark, tables_dir, "gdp_store"))


@job
def stage_rpp_indicators(spark, tables_dir):
    """Price parity staged on top of the stored rows: new keys only, invalid records quarantined."""
    store = _store(spark, "stage_rpp_indicators")
    return stage_indicator_series(store, mart.RPP_TABLE, read_table(spark, tables_dir, "indicator_payloads"),
                                  "rpp", initial=read_table(spark, tables_dir, "rpp_store"))


@job
def stage_profile_stats(spark, tables_dir):
    """Profile rows staged on top of the stored rows: new place-year keys only, bad rows quarantined."""
    store = _store(spark, "stage_profile_stats")
    return stage_profile(store, mart.PROFILE_TABLE, read_table(spark, tables_dir, "profile_payloads"),
                         initial=read_table(spark, tables_dir, "profile_store"))


@job
def tract_profile_metrics(spark, tables_dir):
    """Newest staged year of every tract with its employment rate."""
    staged = stage_profile_stats(spark, tables_dir)
    return profile.tract_profile_metrics(staged)


@job
def create_store_if_absent(spark, tables_dir):
    """The staged GDP table after an ensure-exists call on a table holding the stored rows."""
    store = _store(spark, "create_store_if_absent")
    store.create_if_absent(mart.GDP_TABLE, INDICATOR_STORE_SCHEMA, read_table(spark, tables_dir, "gdp_store"))
    store.create_if_absent(mart.GDP_TABLE, INDICATOR_STORE_SCHEMA)
    return store.read(mart.GDP_TABLE, INDICATOR_STORE_SCHEMA)


@job
def append_unique_indicator_batch(spark, tables_dir):
    """Strict all-or-nothing append of the GDP records fetched on the last run day."""
    store = _store(spark, "append_unique_indicator_batch")
    store.create_if_absent(mart.GDP_TABLE, INDICATOR_STORE_SCHEMA, read_table(spark, tables_dir, "gdp_store"))
    pl = read_table(spark, tables_dir, "indicator_payloads").where(
        F.to_date("fetched_at") == F.lit(dt.date(2024, 12, 28)))
    batch = indicators.typed_records(indicators.series_records(pl, "gdp"))
    try:
        append_unique(store, mart.GDP_TABLE, batch, INDICATOR_KEY, INDICATOR_STORE_SCHEMA)
    except BatchRejected as err:
        log.warning("%s", err)
    return store.read(mart.GDP_TABLE, INDICATOR_STORE_SCHEMA)


@job
def upsert_latest_indicator_values(spark, tables_dir):
    """GDP store merged with every fetched record, newest value per key, written as the new table."""
    store = _store(spark, "upsert_latest_indicator_values")
    store.create_if_absent(mart.GDP_TABLE, INDICATOR_STORE_SCHEMA, read_table(spark, tables_dir, "gdp_store"))
    merged = indicators.upsert_latest_values(store.read(mart.GDP_TABLE, INDICATOR_STORE_SCHEMA),
                                             read_table(spark, tables_dir, "indicator_payloads"))
    return store.replace(mart.GDP_TABLE, merged)


@job
def indicator_vintage_revisions(spark, tables_dir):
    """First and latest received value of every economic key fetched twice or more."""
    return indicators.indicator_vintage_revisions(read_table(spark, tables_dir, "indicator_payloads"))


@job
def indicator_value_as_of(spark, tables_dir):
    """Economic values known at a point in time, per series, place and year."""
    return indicators.indicator_value_as_of(read_table(spark, tables_dir, "indicator_payloads"), POINT_IN_TIME)


@job
def reconcile_store_vs_payload(spark, tables_dir):
    """Stored GDP rows that differ from the newest fetched value."""
    return indicators.reconcile_store_vs_payload(read_table(spark, tables_dir, "gdp_store"),
                                                 read_table(spark, tables_dir, "indicator_payloads"))


@job
def geo_name_mismatches(spark, tables_dir):
    """Received place names that differ from the dimension beyond white space and case."""
    return indicators.geo_name_mismatches(read_table(spark, tables_dir, "geo_dim"),
                                          read_table(spark, tables_dir, "indicator_payloads"))


# -- geography and stored sources --------------------------------------------
@job
def geo_dim_integrity(spark, tables_dir):
    """Dimension rows breaking a key, parent or naming rule."""
    return geo.geo_dim_integrity(read_table(spark, tables_dir, "geo_dim"))


@job
def geo_ancestry_closure(spark, tables_dir):
    """Every geography paired with each ancestor and its depth."""
    return geo.geo_ancestry_closure(read_table(spark, tables_dir, "geo_dim"))


@job
def unmatched_fact_keys(spark, tables_dir):
    """Fact key values the geography joins drop, per source."""
    t = Sources.from_dir(spark, tables_dir)
    return geo.unmatched_fact_keys(t.geo_dim, t.survey_responses, t.profile_store, t.gdp_store, t.rpp_store)


@job
def source_year_coverage(spark, tables_dir):
    """Stored years per geography and source, with the newest."""
    t = Sources.from_dir(spark, tables_dir)
    return geo.source_year_coverage(t.geo_dim, t.profile_store, t.gdp_store, t.rpp_store)


@job
def profile_rollup_to_county(spark, tables_dir):
    """Tract counts summed to their county per year."""
    return geo.profile_rollup_to_county(read_table(spark, tables_dir, "profile_store"),
                                        read_table(spark, tables_dir, "geo_dim"))


@job
def profile_rollup_to_state(spark, tables_dir):
    """County populations summed to their state per year, against the state row."""
    return geo.profile_rollup_to_state(read_table(spark, tables_dir, "profile_store"),
                                       read_table(spark, tables_dir, "geo_dim"))


@job
def gdp_share_of_state(spark, tables_dir):
    """Each county's share of its state's summed county GDP per year."""
    return geo.gdp_share_of_state(read_table(spark, tables_dir, "gdp_store"), read_table(spark, tables_dir, "geo_dim"))


@job
def gdp_county_state_consistency(spark, tables_dir):
    """State GDP against the sum of its counties' GDP per year."""
    return geo.gdp_county_state_consistency(read_table(spark, tables_dir, "gdp_store"),
                                            read_table(spark, tables_dir, "geo_dim"))


@job
def metric_time_series_panel(spark, tables_dir):
    """Geography by year panel of population, GDP and price parity."""
    t = Sources.from_dir(spark, tables_dir)
    return geo.metric_time_series_panel(t.geo_dim, t.profile_store, t.gdp_store, t.rpp_store)


@job
def county_gdp_per_capita_top10(spark, tables_dir):
    """Top ten counties by GDP per resident in each state."""
    return geo.county_gdp_per_capita_top10(read_table(spark, tables_dir, "gdp_store"),
                                           read_table(spark, tables_dir, "profile_store"),
                                           read_table(spark, tables_dir, "geo_dim"))


@job
def tract_income_at_rpp(spark, tables_dir):
    """Tract median income scaled by its state's price parity."""
    return geo.tract_income_at_rpp(read_table(spark, tables_dir, "profile_store"),
                                   read_table(spark, tables_dir, "rpp_store"))


@job
def approx_income_quantiles_by_state(spark, tables_dir):
    """Approximate quartiles of tract median incomes per state and year."""
    return geo.approx_income_quantiles_by_state(read_table(spark, tables_dir, "profile_store"))


@job
def gdp_year_over_year(spark, tables_dir):
    """Growth of stored GDP over the previous year per place."""
    return geo.gdp_year_over_year(read_table(spark, tables_dir, "gdp_store"))


@job
def profile_year_over_year(spark, tables_dir):
    """Population and employment-rate change over the previous stored year."""
    return geo.profile_year_over_year(read_table(spark, tables_dir, "profile_store"))


# -- the mart ----------------------------------------------------------------
def _combined(spark, tables_dir, store: TableStore) -> DataFrame:
    from civicmart.operators.combine import combine_star
    t = Sources.from_dir(spark, tables_dir)
    combined = combine_star(t.geo_dim, survey.survey_state_summary(t.survey_responses),
                            t.profile_store, t.gdp_store, t.rpp_store)
    return store.replace(mart.COMBINED_TABLE, combined)


@job
def combine_geo_star(spark, tables_dir):
    """Dimension left-joined to the summary and every stored year of each source, stored."""
    return _combined(spark, tables_dir, _store(spark, "combine_geo_star"))


@job
def derive_final_metrics(spark, tables_dir):
    """The combined table with the five derived metrics, stored as the final table."""
    from civicmart.operators.combine import derive_metrics
    store = _store(spark, "derive_final_metrics")
    return store.replace(mart.FINAL_TABLE, derive_metrics(_combined(spark, tables_dir, store)))


@job
def build_trust_mart(spark, tables_dir):
    """The whole job as of the default run time."""
    return mart.build_trust_mart(_store(spark, "build_trust_mart"), Sources.from_dir(spark, tables_dir))


@job
def export_final_with_na(spark, tables_dir):
    """The final table exported as text with NA for missing values."""
    store = _store(spark, "export_final_with_na")
    final = mart.build_trust_mart(store, Sources.from_dir(spark, tables_dir))
    return store.replace("final_export", analysis.export_with_na(final))


@job
def state_metric_ranks(spark, tables_dir):
    """Dense ranks of states on trust and economic metrics of the mart."""
    return analysis.state_metric_ranks(build_trust_mart(spark, tables_dir))


@job
def trust_economy_correlation(spark, tables_dir):
    """Correlation across states of the trust share with each economic metric."""
    return analysis.trust_economy_correlation(build_trust_mart(spark, tables_dir))


@job
def responses_with_state_context(spark, tables_dir):
    """Each eligible response with its state's economic metrics."""
    return analysis.responses_with_state_context(_survey(spark, tables_dir), build_trust_mart(spark, tables_dir))


@job
def mart_history_by_run(spark, tables_dir):
    """The mart as each 2021-2024 quarterly run would have built it."""
    hist = history.mart_history(spark, Sources.from_dir(spark, tables_dir), _quarterly_runs())
    return hist.drop("run_idx")


@job
def mart_change_between_runs(spark, tables_dir):
    """Geographies and columns that changed between consecutive quarterly runs."""
    return history.mart_change_between_runs(mart_history_by_run(spark, tables_dir))


@job
def quarterly_scheduled_run(spark, tables_dir):
    """The scheduled job over one year's four runs, sharing one store; returns the run log."""
    from civicmart.plans.schedule import run_schedule, runs_of_year
    store = _store(spark, "quarterly_scheduled_run")
    return run_schedule(spark, store, Sources.from_dir(spark, tables_dir), runs_of_year(SCHEDULE_YEARS[1]))


@job
def weighted_state_summary(spark, tables_dir):
    """Per-state trust mean and top-box share weighted by the sampling weight."""
    return survey.weighted_state_summary(_survey(spark, tables_dir))


@job
def quarantine_summary(spark, tables_dir):
    """Records rejected by the staging rules, per source and reason."""
    from civicmart.operators.staging import quarantine_summary as summarise
    return summarise(read_table(spark, tables_dir, "indicator_payloads"),
                     read_table(spark, tables_dir, "profile_payloads"))


@job
def mart_column_profile(spark, tables_dir):
    """Nulls, distinct values, min and max of every column of the final mart."""
    return analysis.column_profile(build_trust_mart(spark, tables_dir))
