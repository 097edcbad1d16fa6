"""Approximate jobs stay within their stated accuracy of the exact ones."""

from pyspark.sql import functions as F

from denialkit.jobs import claims, inputs, panel


def test_sketch_claim_counts_within_tolerance(spark, sf001):
    exact = {(r.npi, r.year, r.month): r for r in claims.monthly_provider_denials(spark, sf001).collect()}
    approx = claims.approx_monthly_claim_counts(spark, sf001).collect()
    assert len(approx) == len(exact)
    within5 = 0
    for r in approx:
        e = exact[(r.npi, r.year, r.month)]
        assert (r.tot_lines, r.den_lines) == (e.tot_lines, e.den_lines)
        for got, want in ((r.tot_claims, e.tot_claims), (r.den_claims, e.den_claims)):
            if want == 0:
                assert got == 0
            else:
                assert abs(got - want) <= 0.15 * want
        within5 += abs(r.tot_claims - e.tot_claims) <= 0.05 * e.tot_claims
    assert within5 >= 0.95 * len(approx)


def rank_ok(values, v, p, slack):
    xs = sorted(values)
    n = len(xs)
    lo = sum(1 for x in xs if x < v) + 1
    hi = sum(1 for x in xs if x <= v)
    return v in xs and any(abs(r - p * n) <= slack for r in range(lo, hi + 1))


def test_approx_profile_ranks(spark, sf001):
    got = claims.approx_yearly_denial_profile(spark, sf001).collect()
    exact = {(r.year, r.variable): r for r in claims.yearly_denial_profile(spark, sf001).collect()}
    den = claims.denial_panel(spark, sf001).collect()
    for r in got:
        e = exact[(r.year, r.variable)]
        assert (r.n, r.nmiss, r.min, r.max) == (e.n, e.nmiss, e.min, e.max)
        values = [float(getattr(x, r.variable)) for x in den
                  if x.year == r.year and getattr(x, r.variable) is not None]
        for p, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert rank_ok(values, v, p, 0.01 * len(values))


def test_approx_cutpoints_ranks(spark, sf001):
    got = panel.approx_subgroup_cutpoints(spark, sf001).first()
    rows = inputs.analysis_panel(spark, sf001).select("hosp_based", "log_volume").collect()
    hosp = [r.hosp_based for r in rows if r.hosp_based is not None]
    vol = [r.log_volume for r in rows if r.log_volume is not None]
    assert rank_ok(hosp, got.hosp_median, 0.5, 0.001 * len(hosp) + 1)
    assert rank_ok(vol, got.vol_t1, 1 / 3, 0.001 * len(vol) + 1)
    assert rank_ok(vol, got.vol_t2, 2 / 3, 0.001 * len(vol) + 1)
