"""Logistic regression against dense Newton steps, and small made-up claim histories."""

import datetime as dt

import numpy as np
import pytest

from denialkit.operators import claim_history as H
from denialkit.operators.balance import baseline_balance
from denialkit.operators.logit import fit_logit
from denialkit.schemas import CLAIM_HEADERS
from tests.helpers import lines_df

SCHEMA = "year int, ssastate int, done int, n int, x double, z double"


def sample(seed, n=300):
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        year, state, x, z = int(rng.integers(2010, 2014)), int(rng.integers(0, 7)), float(rng.normal()), float(rng.normal(4))
        trials = int(rng.integers(1, 40))
        chance = 1 / (1 + np.exp(-(-1 + .5 * x - .1 * z + .2 * (year == 2012) + .1 * state)))
        rows.append((year, state, int(rng.binomial(trials, chance)), trials, x, z))
    return rows


def dense_fit(rows):
    years = sorted({r[0] for r in rows})
    x = np.array([[1, r[4], r[5], *[r[0] == y for y in years[1:]]] for r in rows], dtype=float)
    done, n = (np.array([r[i] for r in rows], dtype=float) for i in (2, 3))
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        bend = x.T @ ((n * p * (1 - p))[:, None] * x)
        beta = beta + np.linalg.solve(bend, x.T @ (done - n * p))
    scores = {}
    for r, s in zip(rows, x * (done - n * p)[:, None]):
        scores[r[1]] = scores.get(r[1], 0) + s
    g, k = len(scores), len(beta)
    spread = np.array(list(scores.values())) @ np.linalg.inv(bend)
    return beta, np.sqrt(g / (g - 1) * (len(rows) - 1) / (len(rows) - k) * (spread ** 2).sum(axis=0))


def test_logit_matches_dense_newton_steps(spark):
    rows = sample(1)
    got = fit_logit(spark.createDataFrame(rows, SCHEMA).repartition(4), "done", "n", ["x", "z"]).collect()
    beta, errors = dense_fit(rows)
    assert [r.term for r in got] == ["intercept", "x", "z", "year 2011", "year 2012", "year 2013"]
    assert [r.estimate for r in got] == pytest.approx(beta.tolist(), rel=1e-7)
    assert [r.odds_ratio for r in got] == pytest.approx(np.exp(beta).tolist(), rel=1e-7)
    assert [r.se for r in got] == pytest.approx(errors.tolist(), rel=1e-6)


@pytest.mark.parametrize("change", [
    lambda r: (*r[:2], int(r[4] > 0), 1, *r[4:]),  # x separates the outcomes
    lambda r: (*r[:5], 2 * r[4]),                  # z repeats x
])
def test_no_single_maximum_gives_nulls(spark, change):
    got = fit_logit(spark.createDataFrame([change(r) for r in sample(2, 60)], SCHEMA), "done", "n", ["x", "z"]).collect()
    assert len(got) == 6 and all(r.estimate is None and r.se is None for r in got)


def test_empty_sample_has_no_coefficients(spark):
    assert fit_logit(spark.createDataFrame([], SCHEMA), "done", "n", ["x"]).count() == 0


def headers(spark, rows):
    return spark.createDataFrame([("b", claim, code, 2010, 1, dt.datetime(2010, 2, day)) for claim, day, code in rows], CLAIM_HEADERS)


def test_decisions_that_turn(spark):
    rows = [("stays", 1, "0"), ("stays", 5, "0"), ("paid", 1, "0"), ("paid", 4, "1"), ("paid", 9, "1"),
            ("back", 1, "1"), ("back", 3, "0"), ("back", 6, None), ("both", 2, "1"), ("both", 2, "0 "), ("both", 8, "1")]
    got = {r.clm_id: (r.first_denied, r.reversed, r.days) for r in H.claim_decisions(headers(spark, rows + rows)).collect()}
    assert got == {"stays": (1, False, None), "paid": (1, True, 3.0), "back": (0, False, 2.0), "both": (1, True, 6.0)}
    out = H.reversal_summary(H.claim_decisions(headers(spark, rows)),
                             lines_df(spark, [(2010, 1, "b", "paid", "A", 5), (2010, 1, "b", "paid", "A", 5), (2010, 1, "b", "back", "A", 7)]))
    assert sorted((r.first_denied, r.claims, r.reversed, r.median_days, r.reversed_charge) for r in out.collect()) == [
        (0, 1, 0, None, None), (1, 3, 2, 4.5, 10)]


def test_a_visit_is_returned_within_twelve_months(spark):
    rows = [("b", "A", 2010, 1, 0), ("b", "A", 2010, 1, 1), ("b", "A", 2011, 1, 0), ("b", "A", 2012, 2, 0), ("b", "B", 2010, 2, 0)]
    visits = H.patient_visits(spark.createDataFrame(rows, "bene_id string, npi string, year int, month int, denied int"))
    assert {(r.npi, r.year): (r.denied, r.returned) for r in visits.collect()} == {
        ("A", 2010): (1, True), ("A", 2011): (0, False), ("A", 2012): (0, False), ("B", 2010): (0, False)}


def test_small_groups_are_masked_in_the_balance_table(spark):
    rows = [(f"t{i}", y, "z", 2012, float(i)) for i in range(12) for y in (2010, 2011)] + [("n", 2010, "z", 10000, 1.0)]
    rows += [("late", 2013, "z", 2012, 99.0), ("unknown", 2010, "z", None, 99.0), ("no zip", 2010, None, 2012, 99.0)]
    panel = spark.createDataFrame(rows, "npi string, year int, zip5 string, cohort int, v double").selectExpr("*", "null as w")
    v, w = baseline_balance(panel, ["v", "w"]).collect()
    assert (v.n_treated, v.mean_treated, v.n_never, v.mean_never, v.std_diff) == (12, 5.5, None, None, None)
    assert w.variable == "w" and w.n_treated is None
