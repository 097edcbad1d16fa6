"""Event-study jobs on a small stored panel, against the estimator and a dense regression."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from denialkit.jobs import study
from denialkit.operators import estimation as E
from tests.test_estimation import SCHEMA, dense_model, fit_main, hand_rows

MOVED = {"a": False, "b": True, "c": False, "d": None, "e": False, "f": False, "g": False}
SPECIALTY = {"a": "Cardiology", "b": " cardiology ", "c": "CARDIOLOGY", "e": "cardiology", "f": "Cardiology", "d": "Surgery"}


@pytest.fixture(scope="module")
def panel(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("study") / "panel")
    extra = [(n, m, SPECIALTY.get(n), 0.2 if n in "abef" else 0.8, float("gfedcba".index(n)), float("abcdefg".index(n)))
             for n, m in MOVED.items()]
    (spark.createDataFrame(hand_rows(), SCHEMA)
     .join(spark.createDataFrame(extra, "npi string, moved boolean, specialty string, hosp_based double, "
                                        "log_volume double, log_tin double"), "npi")
     .write.parquet(path))
    return path


@pytest.fixture(scope="module")
def main(spark):
    return fit_main(spark, hand_rows())


def fit_of(spark, keep):
    return fit_main(spark, [r for r in hand_rows() if keep(r)])


def same(row, expected):
    assert tuple(row) == pytest.approx(expected, rel=1e-9, nan_ok=True)


def test_terms_of_the_main_fit(spark, panel, main):
    cells = study.cohort_relative_year_effects(spark, None, panel).collect()
    assert {(r.cohort, r.rel_year): (round(r.effect, 6), r.weight) for r in cells}[(2012, 0)] == (0.177262, 40)
    assert [r.rel_year for r in study.dynamic_event_effects(spark, None, panel).collect()] == [-3, -2, 0, 1]
    att = study.overall_att(spark, None, panel).first()
    assert (round(att.att, 6), round(att.se, 6), att.n_obs, att.n_npi) == (0.200498, 0.031113, len(hand_rows()), 7)
    same(study.pretrend_joint_test(spark, None, panel).first(), main.pretrend())


def test_absorbed_outcome_has_no_provider_or_year_effect(spark, panel):
    weight = {(r[0], r[1]): r[3] for r in hand_rows()}
    sums = {}
    for r in study.absorbed_outcome(spark, None, panel).collect():
        for key in (r.npi, r.year):
            sums[key] = sums.get(key, 0) + weight[r.npi, r.year] * r.y_within
    assert len(sums) == 11 and max(map(abs, sums.values())) < 1e-9


def test_covariance_and_statistics_match_a_dense_regression(spark, panel):
    cells, _, cov, resid, n_cols = dense_model(hand_rows())
    got = {((r.cohort_a, r.rel_year_a), (r.cohort_b, r.rel_year_b)): r["cov"]
           for r in study.clustered_covariance(spark, None, panel).collect()}
    for i, a in enumerate(cells):
        for j, b in enumerate(cells):
            assert got[a, b] == pytest.approx(cov[i, j], rel=1e-7, abs=1e-12)
    y, w = (np.array([r[i] for r in hand_rows()], dtype=float) for i in (2, 3))
    rss, tss = w @ resid ** 2, w @ (y - w @ y / w.sum()) ** 2
    stats = {r.model: r for r in study.fit_statistics(spark, None, panel).collect()}
    s, n = stats["Main"], len(y)
    assert (s.n_obs, s.n_npi, s.n_years, s.n_clusters, s.n_cells) == (n, 7, 4, 6, 6)
    same((s.rmse, s.r2, s.adj_r2), (math.sqrt(rss / w.sum()), 1 - rss / tss,
                                    1 - rss / tss * (n - 1) / (n - n_cols)))
    assert 0 < s.within_r2 < s.r2 and stats["No movers"].n_npi == 5


def test_curve_has_t_bounds_and_a_zero_reference_year(spark, panel, main):
    curve = {r.rel_year: r for r in study.event_study_curve(spark, None, panel).collect()}
    assert tuple(curve[-1]) == (-1, 0.0, 0.0, 0.0)
    for k, est, se, _, _ in main.dynamic():
        # 2.570582 is the 97.5% quantile of Student t with 5 degrees of freedom.
        assert tuple(curve[k])[1:] == pytest.approx((est, est - 2.570582 * se, est + 2.570582 * se), abs=1e-6)


def test_no_mover_fit_leaves_out_unknown_movers(spark, panel, main):
    fit = fit_of(spark, lambda r: MOVED[r[0]] is False)
    got = {r.term: r for r in study.no_mover_event_study(spark, None, panel).collect()}
    same(got["ATT"][1:], fit.att())
    table = {r.term: r for r in study.model_comparison_table(spark, None, panel).collect()}
    for k, est, se, _, _ in main.dynamic():
        same(table[str(k)][1:3], (est, se))
    for k, est, se, _, _ in fit.dynamic():
        same(table[str(k)][3:], (est, se))


def test_subgroups_are_fitted_alone(spark, panel):
    groups = {r.group: r for r in study.subgroup_att(spark, None, panel).collect()}
    assert len(groups) == 4
    assert groups["volume: low tercile"].n_npi == 3
    low = groups["hosp-based: low"]
    assert low.n_npi == 4
    same(low[1:3], fit_of(spark, lambda r: r[0] in "abef").att()[:2])
    masked = study.masked_subgroup_export(spark, None, panel).collect()
    assert len(masked) == 4 and all(r.masked and r.att is None and r.n_npi is None for r in masked)
    assert {r.group for r in study.practice_size_subgroup_att(spark, None, panel).collect()} == {
        study.SIZE_LOW, study.SIZE_HIGH}


def test_specialty_spellings_are_one_group(spark, panel):
    got = {r.group: r for r in study.specialty_subgroup_att(spark, None, panel).collect()}
    assert {g: r.n_npi for g, r in got.items()} == {"CARDIOLOGY": 5, "SURGERY": 1}
    same(got["CARDIOLOGY"][1:3], fit_of(spark, lambda r: r[0] in "abcef").att()[:2])


def test_run_study_writes_its_tables(spark, panel, main, scratch):
    terms = {(r.model, r.term): r for r in study.run_study(spark, None, scratch, panel).collect()}
    same(terms["Main", "ATT"][2:6], main.att())
    assert spark.read.option("header", True).csv(f"{scratch}/att").count() == 6
    assert spark.read.option("header", True).csv(f"{scratch}/dynamic_effects").count() == 4
    assert "main_estimate" in spark.read.option("header", True).csv(f"{scratch}/model_table").columns


def test_weight_shares_give_the_dynamic_estimates(spark, panel, main):
    shares = {(r.cohort, r.rel_year): r.share for r in study.cohort_weight_shares(spark, None, panel).collect()}
    assert shares == pytest.approx({(2011, -2): 1 / 2, (2012, -2): 1 / 2, (2012, -3): 1.0,
                                    (2011, 0): 3 / 7, (2012, 0): 4 / 7, (2011, 1): 1.0})


def test_each_state_is_left_out_once(spark, panel):
    got = {r.left_out_state: r for r in study.leave_one_state_out_att(spark, None, panel).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    for state in (2, 5):
        fit = fit_of(spark, lambda r: r[5] != state)
        same(got[state][1:], (*fit.att()[:2], fit.n_obs, fit.n_units))


def test_states_are_left_out_without_a_copy_of_the_panel_for_each(spark, panel, monkeypatch):
    fits = {state: fit_of(spark, lambda r: r[5] != state) for state in (1, 2, 6)}
    monkeypatch.setattr(study.E, "label_fits", None)
    study.leave_one_state_out_att(spark, None, panel)
    got = study.E.fit_without_each_cluster(spark.read.parquet(panel))
    for state, fit in fits.items():
        assert got[state].stats == pytest.approx(fit.stats, abs=1e-9)
        same([x for row in got[state].dynamic() for x in row], [x for row in fit.dynamic() for x in row])


def test_stored_panel_without_a_needed_column_fails(spark, panel, scratch):
    spark.read.parquet(panel).drop("moved").write.parquet(f"{scratch}/p")
    with pytest.raises(ValueError, match="moved"):
        study.overall_att(spark, None, f"{scratch}/p")
