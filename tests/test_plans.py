"""Plan checks: pruning and pushdown reach the scan, aggregates run partially,
and no query evaluates Python per row."""

import pytest

from civicmart import jobs
from civicmart.operators.survey import survey_state_summary
from civicmart.sources.tables import read_table

from tests.support import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_scan_reads_only_used_columns_with_pushed_filters(spark):
    survey = read_table(spark, data_dir("sf0.001"), "survey_responses")
    text = plan_text(survey_state_summary(survey))
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line)
    for col in ("v201014b", "v200005", "v201650", "v201233"):
        assert col in schema_line
    assert "v201999_text" not in schema_line and "v200006" not in schema_line
    assert "EqualTo(v200005,0)" in text
    assert text.count("HashAggregate") >= 2  # partial aggregate before the shuffle, final after


@pytest.mark.parametrize("query", [
    jobs.survey_state_summary, jobs.survey_item_means_by_state, jobs.flatten_indicator_envelopes,
    jobs.flatten_profile_matrices, jobs.summary_as_of_each_delivery, jobs.payload_duplicate_records,
    jobs.mart_history_by_run, jobs.dedupe_survey_cases, jobs.indicator_vintage_revisions,
], ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_hot_state_shuffles_partial_sums_not_rows(spark):
    """A state holding a large share of rows costs one partial sum per task:
    the only exchange sits between the partial and the final aggregate."""
    survey = read_table(spark, data_dir("sf0.001"), "survey_responses")
    df = survey_state_summary(survey)
    logical = df._jdf.queryExecution().executedPlan()
    text = logical.toString()
    assert "partial_count" in text and "partial_sum" in text
    assert text.count("Exchange") == 1


def test_keyed_load_filters_the_store_with_broadcast_keys(spark):
    from civicmart.operators.indicators import FETCH_ORDER, series_records, typed_records
    from civicmart.operators.staging import new_keyed_rows
    from civicmart.schemas import INDICATOR_KEY, INDICATOR_STORE_SCHEMA
    folder = data_dir("sf0.001")
    candidates = typed_records(series_records(read_table(spark, folder, "indicator_payloads"), "gdp"))
    fresh = new_keyed_rows(candidates, read_table(spark, folder, "gdp_store"), INDICATOR_KEY, FETCH_ORDER,
                           INDICATOR_STORE_SCHEMA)
    text = plan_text(fresh)
    assert "BroadcastHashJoin" in text and "LeftSemi" in text and "LeftAnti" in text


def test_response_join_broadcasts_the_mart(spark):
    from civicmart.plans.analysis import responses_with_state_context
    folder = data_dir("sf0.001")
    mart = jobs.build_trust_mart(spark, folder)
    text = plan_text(responses_with_state_context(read_table(spark, folder, "survey_responses"), mart))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_latest_delivery_uses_aggregates_not_windows_over_cases(spark):
    from civicmart.operators.survey import latest_delivery_rows
    survey = read_table(spark, data_dir("sf0.001"), "survey_responses")
    text = plan_text(latest_delivery_rows(survey, ["v201014b", "v201233"]))
    assert "Window" not in text and "partial_max" in text


def test_item_means_unpivot_into_a_partial_aggregate(spark):
    text = plan_text(jobs.survey_item_means_by_state(spark, data_dir("sf0.001")))
    assert "Expand" in text and "partial_count" in text


def test_item_means_group_several_answers_at_a_time(spark):
    """A row for each of the ninety items would be looked up by item and state ninety times for every response."""
    text = plan_text(jobs.survey_item_means_by_state(spark, data_dir("sf0.001")))
    assert "keys=[block" in text and "keys=[item" not in text


def test_profile_cells_are_bound_once_for_each_row(spark):
    """A filter on typed rows must not look up the header again for each cell that it tests."""
    from civicmart.operators.profile import profile_candidates
    valid, _ = profile_candidates(read_table(spark, data_dir("sf0.001"), "profile_payloads"))
    filters = [line for line in plan_text(valid).splitlines() if "Filter" in line or line.startswith("Condition")]
    assert filters and not any("array_position" in line for line in filters)


def test_indicator_records_are_parsed_once(spark):
    """A filter on typed records must not parse the record's text again for each field that it tests."""
    from civicmart.operators.indicators import series_records, typed_records
    records = typed_records(series_records(read_table(spark, data_dir("sf0.001"), "indicator_payloads"), "gdp"))
    filters = [line for line in plan_text(records).splitlines() if "Filter" in line or line.startswith("Condition")]
    assert filters and not any("from_json" in line for line in filters)
