"""Every query with reference SQL, compared with DuckDB over the given tables."""

import pytest

from civicmart import jobs
from civicmart.operators import answers, combine, geo, indicators, payloads, profile, staging, survey
from civicmart.plans import analysis, history, mart, survey_year, trust, withdrawal
from civicmart.sources import payloads as payload_sources

from tests.support import compare_with_sql, data_dir

# (job, reference SQL) pairs that run quickly; checked on the table copy
# with nulls, repeated rows and repeated keys.
QUICK = [
    (jobs.survey_state_summary, survey.SURVEY_STATE_SUMMARY_SQL),
    (jobs.eligible_responses, survey.ELIGIBLE_RESPONSES_SQL),
    (jobs.stage_raw_survey, survey.STAGE_RAW_SURVEY_SQL),
    (jobs.response_funnel_by_state, survey.RESPONSE_FUNNEL_BY_STATE_SQL),
    (jobs.trust_answer_distribution, survey.TRUST_ANSWER_DISTRIBUTION_SQL),
    (jobs.trust_by_seriousness_crosstab, survey.TRUST_BY_SERIOUSNESS_CROSSTAB_SQL),
    (jobs.late_survey_deliveries, survey.LATE_SURVEY_DELIVERIES_SQL),
    (jobs.weekly_trust_by_state, survey.WEEKLY_TRUST_BY_STATE_SQL),
    (jobs.open_text_answer_profile, survey.OPEN_TEXT_ANSWER_PROFILE_SQL),
    (jobs.duplicate_survey_cases, survey.DUPLICATE_SURVEY_CASES_SQL),
    (jobs.survey_state_summary_deduped, survey.SURVEY_STATE_SUMMARY_DEDUPED_SQL),
    (jobs.survey_item_means_by_state, survey.SURVEY_ITEM_MEANS_BY_STATE_SQL),
    (jobs.item_nonresponse_by_state, survey.ITEM_NONRESPONSE_BY_STATE_SQL),
    (jobs.summary_as_of_each_delivery, survey.SUMMARY_AS_OF_EACH_DELIVERY_SQL),
    (jobs.flatten_indicator_envelopes, payload_sources.FLATTEN_INDICATOR_ENVELOPES_SQL),
    (jobs.flatten_profile_matrices, payload_sources.FLATTEN_PROFILE_MATRICES_SQL),
    (jobs.quarantine_bad_indicator_values, indicators.QUARANTINE_BAD_INDICATOR_VALUES_SQL),
    (jobs.indicator_vintage_revisions, indicators.INDICATOR_VINTAGE_REVISIONS_SQL),
    (jobs.indicator_value_as_of, indicators.INDICATOR_VALUE_AS_OF_SQL),
    (jobs.upsert_latest_indicator_values, indicators.UPSERT_LATEST_INDICATOR_VALUES_SQL),
    (jobs.reconcile_store_vs_payload, indicators.RECONCILE_STORE_VS_PAYLOAD_SQL),
    (jobs.geo_name_mismatches, indicators.GEO_NAME_MISMATCHES_SQL),
    (jobs.stage_gdp_indicators, staging.STAGE_GDP_INDICATORS_SQL),
    (jobs.stage_rpp_indicators, staging.STAGE_RPP_INDICATORS_SQL),
    (jobs.stage_profile_stats, staging.STAGE_PROFILE_STATS_SQL),
    (jobs.create_store_if_absent, "SELECT * FROM gdp_store"),
    (jobs.append_unique_indicator_batch, staging.APPEND_UNIQUE_INDICATOR_BATCH_SQL),
    (jobs.quarantine_bad_profile_cells, profile.QUARANTINE_BAD_PROFILE_CELLS_SQL),
    (jobs.tract_profile_metrics, profile.tract_profile_metrics_sql()),
    (jobs.select_indicator_slice, payloads.SELECT_INDICATOR_SLICE_SQL),
    (jobs.payload_fetch_audit, payloads.PAYLOAD_FETCH_AUDIT_SQL),
    (jobs.payload_duplicate_records, payloads.PAYLOAD_DUPLICATE_RECORDS_SQL),
    (jobs.latest_vintage_gdp, payloads.LATEST_VINTAGE_GDP_SQL),
    (jobs.latest_vintage_rpp, payloads.LATEST_VINTAGE_RPP_SQL),
    (jobs.latest_vintage_profile, payloads.LATEST_VINTAGE_PROFILE_SQL),
    (jobs.geo_dim_integrity, geo.GEO_DIM_INTEGRITY_SQL),
    (jobs.geo_ancestry_closure, geo.GEO_ANCESTRY_CLOSURE_SQL),
    (jobs.unmatched_fact_keys, geo.UNMATCHED_FACT_KEYS_SQL),
    (jobs.source_year_coverage, geo.SOURCE_YEAR_COVERAGE_SQL),
    (jobs.profile_rollup_to_county, geo.PROFILE_ROLLUP_TO_COUNTY_SQL),
    (jobs.profile_rollup_to_state, geo.PROFILE_ROLLUP_TO_STATE_SQL),
    (jobs.gdp_share_of_state, geo.GDP_SHARE_OF_STATE_SQL),
    (jobs.gdp_county_state_consistency, geo.GDP_COUNTY_STATE_CONSISTENCY_SQL),
    (jobs.metric_time_series_panel, geo.METRIC_TIME_SERIES_PANEL_SQL),
    (jobs.county_gdp_per_capita_top10, geo.COUNTY_GDP_PER_CAPITA_TOP10_SQL),
    (jobs.tract_income_at_rpp, geo.TRACT_INCOME_AT_RPP_SQL),
    (jobs.gdp_year_over_year, geo.GDP_YEAR_OVER_YEAR_SQL),
    (jobs.profile_year_over_year, geo.PROFILE_YEAR_OVER_YEAR_SQL),
    (jobs.combine_geo_star, combine.COMBINE_GEO_STAR_SQL),
    (jobs.derive_final_metrics, combine.DERIVE_FINAL_METRICS_SQL),
    (jobs.weighted_state_summary, survey.WEIGHTED_STATE_SUMMARY_SQL),
    (jobs.quarantine_summary, staging.QUARANTINE_SUMMARY_SQL),
    (jobs.item_correlation_matrix, answers.ITEM_CORRELATION_MATRIX_SQL),
    (jobs.survey_answer_changes, answers.SURVEY_ANSWER_CHANGES_SQL),
    (jobs.open_answer_key_words, answers.OPEN_ANSWER_KEY_WORDS_SQL),
]

# Whole-job queries, checked on the smallest scale.
MART = [
    (jobs.build_trust_mart, mart.BUILD_TRUST_MART_SQL),
    (jobs.state_metric_ranks, analysis.STATE_METRIC_RANKS_SQL),
    (jobs.trust_economy_correlation, analysis.TRUST_ECONOMY_CORRELATION_SQL),
    (jobs.responses_with_state_context, analysis.RESPONSES_WITH_STATE_CONTEXT_SQL),
    (jobs.mart_history_by_run, history.MART_HISTORY_BY_RUN_SQL),
    (jobs.mart_change_between_runs, history.MART_CHANGE_BETWEEN_RUNS_SQL),
    (jobs.national_trust_estimate, trust.NATIONAL_TRUST_ESTIMATE_SQL),
    (jobs.explain_missing_mart_values, trust.EXPLAIN_MISSING_VALUES_SQL),
    (jobs.export_mart_map_layer, analysis.MAP_LAYER_SQL),
    (jobs.build_survey_year_mart, survey_year.SURVEY_YEAR_MART_SQL),
    (jobs.withdraw_bad_fetches, withdrawal.WITHDRAW_BAD_FETCHES_SQL),
]


@pytest.mark.parametrize("query,sql", QUICK, ids=[q.__name__ for q, _ in QUICK])
def test_matches_reference_on_odd_rows(spark, query, sql):
    folder = data_dir("odd")
    compare_with_sql(query(spark, folder), sql, folder)


@pytest.mark.parametrize("query,sql", MART, ids=[q.__name__ for q, _ in MART])
def test_whole_job_matches_reference(spark, query, sql):
    folder = data_dir("sf0.001")
    compare_with_sql(query(spark, folder), sql, folder)
