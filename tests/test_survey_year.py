"""Values brought to the survey's year and the model of trust, on small made-up rows."""

import math

import numpy as np
import pytest

from civicmart.operators.answers import open_answer_key_words
from civicmart.plans.survey_year import MODEL_TERMS, trust_context_model, values_in_year


def test_own_value_first_then_the_nearest_years(spark):
    rows = [(1, 2020, 5.0, 1), (1, 2019, 9.0, 3), (1, 2021, 9.0, None), (1, 2023, 0.0, 7),
            (2, 2010, 99.0, 1), (2, 2018, 10.0, 1), (2, 2021, 16.0, -1), (2, 2022, 50.0, -1),
            (3, 2019, 4.0, 2), (4, 2020, None, None), (4, 2019, 1.0, 0), (4, 2022, 4.0, 0)]
    staged = spark.createDataFrame(rows, "place long, timeperiod int, a double, b long")
    got = {r.place: tuple(r)[1:] for r in values_in_year(staged, "place", ["a", "b"], 2020).collect()}
    assert got == {1: (5.0, 1.0, 0), 2: (14.0, None, 1), 3: (None, None, 0), 4: (2.0, 0.0, 2)}


def state_table(spark, rows):
    return spark.createDataFrame(rows, "geo_id long, geo_level string, employment_rate double, gdp_per_capita double, median_household_income double")


def responses(spark, rows):
    return spark.createDataFrame([(k, state, 0, 5, answer, text) for k, (state, answer, text) in enumerate(rows)],
                                 "v200001 long, v201014b long, v200005 long, v201650 long, v201233 long, v201999_text string")


def test_model_equals_least_squares_over_single_responses(spark):
    rnd = np.random.default_rng(5)
    states = [(k, "state", float(e), float(g), float(m)) for k, (e, g, m) in enumerate(zip(rnd.uniform(90, 98, 9), rnd.uniform(3e4, 9e4, 9), rnd.uniform(4e4, 9e4, 9), strict=True))]
    unusable = [(20, "state", None, 5e4, 5e4), (21, "state", 95.0, 0.0, 5e4), (22, "county", 95.0, 5e4, 5e4)]
    given = [(int(s), int(a), None) for s, a in zip(rnd.integers(0, 9, 400), rnd.integers(1, 6, 400), strict=True)]
    survey = responses(spark, given + [(20, 1, None), (21, 1, None), (22, 1, None), (None, 1, None), (3, -9, None)])
    got = {r.term: r for r in trust_context_model(state_table(spark, states + unusable), survey).collect()}

    x = np.array([[1, states[s][2], math.log(states[s][3]), math.log(states[s][4])] for s, _, _ in given])
    y, home = np.array([a for _, a, _ in given], float), np.array([s for s, _, _ in given])
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    a = np.linalg.inv(x.T @ x)
    sums = np.array([(x * (y - x @ b)[:, None])[home == s].sum(axis=0) for s in set(home)])
    errors = np.sqrt(np.diag(a @ sums.T @ sums @ a))
    for k, term in enumerate(MODEL_TERMS):
        assert (got[term].coefficient, got[term].std_error) == pytest.approx((b[k], errors[k]), rel=1e-5)
        assert (got[term].responses, got[term].states) == (400, len(set(home)))


def test_model_without_enough_different_states(spark):
    same = [(k, "state", 95.0, 5e4, 6e4) for k in range(6)]
    for states, answers, counted in ((same, [(k, 2, None) for k in range(6)], 6), (same[:1], [(0, 2, None)], 1), ([], [], 0)):
        rows = trust_context_model(state_table(spark, states), responses(spark, answers)).collect()
        assert [tuple(r) for r in rows] == [(term, None, None, counted, counted) for term in MODEL_TERMS]


def test_words_count_once_per_answer(spark):
    rows = [(1, 1, "Fair, fair élan!"), (1, 4, "not FAIR"), (1, 2, "élan 12"), (1, 2, "123 !"), (1, 3, None), (1, -9, "unheard")]
    got = {r.word: r for r in open_answer_key_words(responses(spark, rows)).collect()}
    assert {w: (r.trusting, r.others) for w, r in got.items()} == {"fair": (1, 1), "élan": (1, 0), "élan": (1, 0), "not": (0, 1)}
    assert got["fair"].log_odds == pytest.approx(math.log(1.5 / 1.5) - math.log(1.5 / 0.5))
    assert got["fair"].std_error == pytest.approx(math.sqrt(1 / 1.5 + 1 / 1.5 + 1 / 1.5 + 1 / 0.5))
