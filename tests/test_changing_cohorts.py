"""Event study with changing cohorts against a dense regression with all dummies."""

import numpy as np
import pytest

from denialkit.functions.tdist import two_sided_p
from denialkit.jobs import study
from denialkit.operators.changing_cohorts import fit_changing_cohorts
from denialkit.operators.estimation import fit_event_studies, label_fits, terms_frame
from tests.test_estimation import SCHEMA, hand_rows, random_panel

NEVER = 10000


def dense_terms(rows):
    """Terms from the full dummy matrix: (estimate, se, p) per relative year and overall."""
    units, years = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    cells = sorted({(r[4], r[1] - r[4]) for r in rows if r[4] != NEVER and r[1] - r[4] != -1})
    x = np.array([[r[0] == u for u in units] + [r[1] == y for y in years] + [(r[4], r[1] - r[4]) == c for c in cells]
                  for r in rows], dtype=float)
    y, w = np.array([r[2] for r in rows]), np.array([r[3] for r in rows], dtype=float)
    _, size, axes = np.linalg.svd(x)
    rank = int((size > 1e-9 * size[0]).sum())
    free = np.abs(axes[rank:, -len(cells):]).max(axis=0, initial=0) > 1e-7
    inverse = np.linalg.pinv(x.T @ (w[:, None] * x), rcond=1e-12)
    beta = inverse @ x.T @ (w * y)
    score = x * (w * (y - x @ beta))[:, None]
    states = sorted({r[5] for r in rows})
    sums = np.array([score[[r[5] == s for r in rows]].sum(axis=0) for s in states]) @ inverse
    g, n = len(states), len(rows)
    cov = g / (g - 1) * (n - 1) / (n - rank) * sums.T @ sums
    first = len(units) + len(years)
    size = {c: sum(r[3] for r in rows if (r[4], r[1] - r[4]) == c) for c in cells}
    terms = {}
    for term in [*sorted({k for (_, k), f in zip(cells, free) if not f}), "ATT"]:
        pick = np.zeros(x.shape[1])
        for i, c in enumerate(cells):
            if not free[i] and (c[1] >= 0 if term == "ATT" else c[1] == term):
                pick[first + i] = size[c]
        pick /= pick.sum()
        estimate, se = pick @ beta, np.sqrt(pick @ cov @ pick)
        terms[str(term)] = (estimate, se, two_sided_p(estimate / se, g - 1))
    return terms, int(free.sum())


def fitted_terms(spark, rows):
    fit = fit_changing_cohorts(spark.createDataFrame(rows, SCHEMA).repartition(5))
    return {r.term: (r.estimate, r.se, r.p_value) for r in terms_frame(spark, fit).collect()}


def moving(rows, seed):
    """The rows with every third provider moving to another cohort and state halfway."""
    rng = np.random.default_rng(seed)
    out = []
    for unit in sorted({r[0] for r in rows}):
        cohort, state, moves = int(rng.choice([2011, 2012, 2013, NEVER])), int(rng.integers(0, 9)), rng.random() < .34
        out += [(*r[:4], cohort, state) if moves and r[1] >= 2012 else r for r in rows if r[0] == unit]
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_moving_providers_match_a_dense_regression(spark, seed):
    rows = moving(random_panel(seed), seed)
    want, _ = dense_terms(rows)
    got = fitted_terms(spark, rows)
    assert sorted(got) == sorted(want)
    for term in want:
        assert got[term] == pytest.approx(want[term], rel=1e-6, abs=1e-9)


def test_undetermined_cells_are_left_out(spark):
    rows = [r for r in moving(random_panel(3), 3) if r[4] != 2013]
    # A cohort of one provider without a row just before its change.
    rows += [("alone", y, .1 * (y - 2008), 9, 2013, 3) for y in (2009, 2010, 2013, 2014)]
    want, free = dense_terms(rows)
    assert free
    got = fitted_terms(spark, rows)
    assert sorted(got) == sorted(want)
    assert all(got[t] == pytest.approx(want[t], rel=1e-6, abs=1e-9) for t in want)


def test_fixed_cohorts_give_the_effects_of_the_separate_fits(spark):
    panel = spark.createDataFrame(hand_rows(), SCHEMA)
    separate = fit_event_studies(label_fits(panel, {"Main": None})).fit("Main")
    joint = fit_changing_cohorts(panel)
    assert [c.effect for c in joint.cells] == pytest.approx([c.effect for c in separate.cells])


def test_no_usable_row_gives_no_terms(spark):
    fit = fit_changing_cohorts(spark.createDataFrame(hand_rows(), SCHEMA).limit(0))
    assert [tuple(r) for r in terms_frame(spark, fit).collect()] == [("ATT", None, None, None, None)]


def test_registered_study_has_all_terms(spark, sf0001):
    rows = {r.term: r for r in study.time_varying_event_study(spark, sf0001).collect()}
    assert "ATT" in rows and "-1" not in rows and {"0", "1", "-2"} <= set(rows)
    assert all(r.se is None or r.se > 0 for r in rows.values())
