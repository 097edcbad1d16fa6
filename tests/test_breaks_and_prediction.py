"""Shifts in denial rates against all splits, and expected denials on small made-up claims."""

import math

import numpy as np
import pytest

from denialkit.operators.breaks import greatest_shifts
from denialkit.operators.prediction import predict_denials
from tests.helpers import headers_df, lines_df


def likelihood(rows):
    n, d = sum(r[0] for r in rows), sum(r[1] for r in rows)
    return sum(k * math.log(k / n) for k in (d, n - d) if k)


def test_greatest_shift_matches_all_splits(spark):
    rng = np.random.default_rng(7)
    series = {k: [(2010 + m // 12, m % 12 + 1, n := int(rng.integers(1, 30)), int(rng.binomial(n, .2 + .3 * (m > 9 * k))))
                  for m in range(30) if rng.random() < .8] for k in range(3)}
    series[3] = [(2010, 1, 5, 2)]
    series[4] = [(2010, m, 4, 2) for m in range(1, 5)]
    rows = [(k, *r) for k, months in series.items() for r in months]
    got = {r.k: r for r in greatest_shifts(spark.createDataFrame(rows, "k int, year int, month int, claims long, denied long")
                                           .repartition(4), ["k"]).collect()}
    for k, months in series.items():
        counts = [r[2:] for r in months]
        gains = [likelihood(counts[:i]) + likelihood(counts[i:]) - likelihood(counts) for i in range(1, len(months))]
        assert got[k].claims == sum(n for n, _ in counts)
        if not gains:
            assert tuple(got[k])[2:] == (None,) * 5
            continue
        at = 1 + next(i for i, g in enumerate(gains) if g >= max(gains) - 1e-6)
        assert (got[k].shift_year, got[k].shift_month) == months[at][:2]
        assert got[k].gain == pytest.approx(max(gains), abs=1e-6)
        for rate, part in ((got[k].rate_before, counts[:at]), (got[k].rate_after, counts[at:])):
            assert rate == pytest.approx(sum(d for _, d in part) / sum(n for n, _ in part))


def test_claims_of_often_denied_providers_are_expected_to_be_denied(spark):
    old = [(2017, 1, "b", f"{npi}{i}", "0" if npi == "1000000001" else "1", npi)
           for npi in ("1000000001", "1000000002") for i in range(100)]
    new = [(2018, 1, "b", "x", "1", "1000000001"), (2018, 1, "b", "y", "0 ", "1000000002"), (2018, 1, "b", "z", "1", "1000000003")]

    def tables(rows):
        return headers_df(spark, [r[:5] for r in rows]), lines_df(spark, [(*r[:4], r[5], 10) for r in rows])

    headers, lines = tables(new)
    extra = headers_df(spark, [(2018, 2, "b", "no lines", "1"), new[0][:5]])
    got = {r.clm_id: r for r in predict_denials(*tables(old), headers.union(extra), lines.union(lines)).collect()}
    assert {k: r.denied for k, r in got.items()} == {"x": 0, "y": 1, "z": 0, "no lines": 0}
    assert 1 > got["x"].probability > .9 and 0 < got["y"].probability < .1
    assert got["z"].probability == got["no lines"].probability == pytest.approx(.5)


def test_without_known_claims_every_chance_is_even(spark):
    headers, lines = headers_df(spark, [(2018, 1, "b", "x", "0")]), lines_df(spark, [(2018, 1, "b", "x", "1000000001", 10)])
    got = predict_denials(headers.where("false"), lines.where("false"), headers, lines).collect()
    assert [r.probability for r in got] == [.5]
