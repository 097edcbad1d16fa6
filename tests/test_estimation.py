"""Event-study estimator against a dense dummy-variable regression, the
hand-made unbalanced panel, and invariance properties."""

import math

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from denialkit.operators import estimation as E

SCHEMA = "npi string, year int, den_rate_clm double, tot_claims bigint, cohort int, ssastate int"

# Hand-made unbalanced panel: (npi, state, cohort, {year: (denied, claims)}).
HAND = [
    ("a", 1, 2011, {2009: (1, 10), 2010: (2, 20), 2011: (4, 10), 2012: (9, 20)}),
    ("b", 2, 2011, {2009: (4, 20), 2010: (3, 10), 2011: (10, 20)}),
    ("c", 3, 2012, {2009: (1, 10), 2010: (3, 20), 2011: (2, 10), 2012: (12, 30)}),
    ("d", 4, 2012, {2010: (2, 10), 2011: (6, 20), 2012: (5, 10)}),
    ("e", 5, 10000, {2009: (2, 20), 2010: (1, 10), 2011: (3, 20), 2012: (2, 10)}),
    ("f", 6, 10000, {2009: (3, 10), 2010: (6, 20), 2011: (4, 10), 2012: (7, 20)}),
    ("g", 2, 10000, {2009: (1, 10), 2010: (2, 10), 2012: (3, 10)}),
]


def hand_rows():
    return [(npi, y, d / t, t, coh, st_) for npi, st_, coh, cells in HAND for y, (d, t) in cells.items()]


def fit_main(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return E.fit_event_studies(E.label_fits(df, {"Main": None})).fits["Main"]


def test_hand_panel(spark):
    fit = fit_main(spark, hand_rows())
    effects = {(c.cohort, c.rel_year): (round(c.effect, 6), c.weight) for c in fit.cells}
    assert effects == {(2011, -2): (-0.017659, 30), (2011, 0): (0.196627, 30), (2011, 1): (0.252778, 20),
                       (2012, -3): (-0.024952, 10), (2012, -2): (-0.013071, 30), (2012, 0): (0.177262, 40)}
    dyn = {k: (round(e, 6), round(s, 6)) for k, e, s, _, _ in fit.dynamic()}
    assert dyn == {-3: (-0.024952, 0.038987), -2: (-0.015365, 0.027251),
                   0: (0.185561, 0.029588), 1: (0.252778, 0.036491)}
    att, se, _, _ = fit.att()
    assert (round(att, 6), round(se, 6)) == (0.200498, 0.031113)
    assert fit.correction == pytest.approx(1.92)


def dense_model(rows, never=10000):
    """Dummy-variable WLS with a cluster sandwich, as a brute-force reference: cells,
    their effects and covariance, residuals and the number of coefficients."""
    units = sorted({r[0] for r in rows})
    years = sorted({r[1] for r in rows})
    cells = sorted({(r[4], r[1] - r[4]) for r in rows if r[4] != never and r[1] - r[4] != -1})
    cols = len(units) + len(years) - 1 + len(cells)
    X = np.zeros((len(rows), cols))
    y = np.array([r[2] for r in rows])
    w = np.array([r[3] for r in rows], dtype=float)
    g = [r[5] for r in rows]
    for i, r in enumerate(rows):
        X[i, units.index(r[0])] = 1
        if years.index(r[1]) > 0:
            X[i, len(units) + years.index(r[1]) - 1] = 1
        key = (r[4], r[1] - r[4])
        if key in cells:
            X[i, len(units) + len(years) - 1 + cells.index(key)] = 1
    XtWX = X.T @ (w[:, None] * X)
    inv = np.linalg.pinv(XtWX)
    beta = inv @ X.T @ (w * y)
    u = y - X @ beta
    meat = np.zeros((cols, cols))
    clusters = sorted(set(g))
    for gv in clusters:
        idx = [i for i, x in enumerate(g) if x == gv]
        s = X[idx].T @ (w[idx] * u[idx])
        meat += np.outer(s, s)
    n, G, K = len(rows), len(clusters), len(cells) + len(years)
    V = (G / (G - 1)) * ((n - 1) / (n - K)) * inv @ meat @ inv
    off = len(units) + len(years) - 1
    return cells, beta[off:], V[off:, off:], u, cols


def dense_fit(rows):
    cells, effects, cov, _, _ = dense_model(rows)
    return {c: (effects[j], math.sqrt(cov[j, j])) for j, c in enumerate(cells)}


def random_panel(seed, n_units=40):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_units):
        cohort = int(rng.choice([2011, 2012, 2013, 10000]))
        state = int(i % 9)
        alpha = rng.normal(0, 0.1)
        for year in range(2009, 2016):
            if rng.random() < 0.2:
                continue
            t = int(rng.integers(1, 60))
            effect = 0.05 * (year - cohort + 1) if cohort != 10000 and year >= cohort else 0.0
            rate = float(np.clip(0.2 + alpha + 0.01 * (year - 2009) + effect + rng.normal(0, 0.05), 0, 1))
            rows.append((f"p{i}", year, rate, t, cohort, state))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_dense_regression(spark, seed):
    rows = random_panel(seed)
    fit = fit_main(spark, rows)
    dense = dense_fit(rows)
    ours = {(c.cohort, c.rel_year): (c.effect, c.se) for c in fit.cells}
    assert set(ours) == set(dense)
    for key, (est, se) in dense.items():
        assert ours[key][0] == pytest.approx(est, abs=1e-9)
        assert ours[key][1] == pytest.approx(se, rel=1e-7)


def test_within_residuals_sum_to_zero(spark):
    df = spark.createDataFrame(random_panel(5), SCHEMA)
    res = E.fit_event_studies(E.label_fits(df, {"Main": None})).residuals
    from pyspark.sql import functions as F
    for key in ("npi", "year"):
        sums = res.groupBy(key).agg(F.sum(F.col("w") * F.col("y_within")).alias("s")).collect()
        assert max(abs(r.s) for r in sums) < 1e-9


@settings(max_examples=4, deadline=None)
@given(scale=st.integers(min_value=2, max_value=50), shift=st.floats(min_value=-1, max_value=1))
def test_invariance_to_weight_scale_and_constants(spark, scale, shift):
    rows = random_panel(11, n_units=25)
    base = fit_main(spark, rows)
    moved = [(n, y, v + shift + 0.01 * (y - 2009) + (0.3 if n.endswith("1") else 0.0), t * scale, c, s)
             for n, y, v, t, c, s in rows]
    other = fit_main(spark, moved)
    for a, b in zip(base.cells, other.cells):
        assert (a.cohort, a.rel_year) == (b.cohort, b.rel_year)
        assert b.effect == pytest.approx(a.effect, abs=1e-9)
        assert b.se == pytest.approx(a.se, rel=1e-6)


def test_planted_effect_is_recovered(spark):
    rows = []
    for i in range(30):
        cohort = [2012, 2013, 10000][i % 3]
        for year in range(2009, 2016):
            effect = 0.1 if cohort != 10000 and year >= cohort else 0.0
            rows.append((f"p{i}", year, 0.1 + 0.01 * i + 0.02 * (year - 2009) + effect, 5 + i, cohort, i % 6))
    fit = fit_main(spark, rows)
    att, se, _, _ = fit.att()
    assert att == pytest.approx(0.1, abs=1e-9)
    for c in fit.cells:
        assert c.effect == pytest.approx(0.1 if c.rel_year >= 0 else 0.0, abs=1e-9)


def test_cells_without_controls_are_null(spark):
    rows = [r for r in hand_rows() if r[4] != 10000]
    fit = fit_main(spark, rows)
    assert fit.cells and all(c.effect is None for c in fit.cells)
    assert fit.att()[0] is None


def test_unobserved_cohort_becomes_never_and_no_pre_period_is_dropped(spark):
    rows = hand_rows() + [("h", 2009, 0.1, 10, 2030, 7), ("h", 2010, 0.2, 10, 2030, 7),
                          ("k", 2011, 0.3, 10, 2011, 8), ("k2", 2012, 0.3, 10, 2009, 8)]
    df = spark.createDataFrame(rows, SCHEMA)
    design = E.event_design(E.label_fits(df, {"Main": None}))
    got = {r.npi: r.cohort for r in design.df.collect()}
    assert got["h"] == 10000 and got["k"] == 2011 and "k2" not in got


def test_pretrend_test_on_hand_panel(spark):
    fit = fit_main(spark, hand_rows())
    stat, df1, df2, p, n = fit.pretrend()
    pre = [(c.effect, q) for q, c in enumerate(fit.cells) if c.rel_year <= -2]
    idx = [fit.identified.index(q) for _, q in pre]
    d = np.array([e for e, _ in pre])
    v = fit.cov[np.ix_(idx, idx)]
    assert (n, df1, df2) == (3, 3, 5)
    assert stat == pytest.approx(float(d @ np.linalg.inv(v) @ d) / 3, rel=1e-9)
    assert 0.0 < p < 1.0


def test_pretrend_is_null_without_pre_cells(spark):
    rows = [r for r in hand_rows() if not (r[4] != 10000 and r[1] - r[4] <= -2)]
    fit = fit_main(spark, rows)
    assert fit.pretrend()[0] is None
