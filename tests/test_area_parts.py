"""Area and provider parts against a dense regression with all dummies."""

import numpy as np
import pytest

from denialkit.operators.area_parts import area_parts

SCHEMA = "npi string, year int, area string, y double, w long"


def dense_parts(rows, areas):
    units, years = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    names = sorted({r[2] for r in rows})
    blocks = [np.array([[r[i] == v for v in values] for r in rows], dtype=float)
              for i, values in ((2, names), (0, units), (1, years))]
    x = np.hstack(blocks)
    y, w = np.array([r[3] for r in rows]), np.array([r[4] for r in rows], dtype=float)
    root = np.sqrt(w)
    beta = np.linalg.lstsq(x * root[:, None], y * root, rcond=1e-11)[0]
    ends = np.cumsum([0] + [b.shape[1] for b in blocks])
    effects = [b @ beta[i:j] for b, i, j in zip(blocks, ends, ends[1:])]
    linked = np.array([r[2] in areas for r in rows])
    out = {}
    for area in areas:
        own = np.array([r[2] == area for r in rows])
        out[area] = [np.average(v[own], weights=w[own]) - np.average(v[linked], weights=w[linked]) for v in (y, *effects)]
    return out


def test_parts_match_a_dense_regression(spark):
    rng = np.random.default_rng(4)
    rows = []
    for unit in range(60):
        home = "ABC"[unit % 3]
        for year in range(2010, 2016):
            if rng.random() < .8:
                area = "ABC"[int(rng.integers(3))] if unit < 20 else home
                rows.append((f"p{unit}", year, area, float(rng.random()), int(rng.integers(1, 90))))
    alone = [("q1", 2010, "Z", .5, 3), ("q1", 2011, "Z", .1, 4)]
    frame = spark.createDataFrame(rows + alone + [("q2", 2010, "A", None, 3)], SCHEMA).repartition(3)
    got = {r.area: r for r in area_parts(frame).collect()}
    want = dense_parts(rows + alone, "ABC")
    for area, parts in want.items():
        r = got[area]
        assert r.linked_group == "A"
        assert [r.gap, r.area_part, r.provider_part, r.year_part] == pytest.approx(parts, rel=1e-6, abs=1e-9)
        assert r.movers == len({u for u, _, a, *_ in rows if a == area}
                               & {u for u, _, a, *_ in rows if a != area})
    assert tuple(got["Z"]) == ("Z", "Z", 0, 0.0, 0.0, 0.0, 0.0)


def test_parts_that_the_rows_leave_open_are_null(spark):
    # Everybody moves from A to B in the same year, so that year and area can't be told apart.
    rows = [(f"p{i}", year, area, .1 * i + .3 * (area == "B"), 10) for i in range(4) for year, area in ((2010, "A"), (2011, "B"))]
    for r in area_parts(spark.createDataFrame(rows, SCHEMA)).collect():
        assert (r.area_part, r.year_part) == (None, None)
        assert r.provider_part == pytest.approx(0, abs=1e-9)
        assert abs(r.gap) == pytest.approx(.15)


def test_no_rows(spark):
    assert area_parts(spark.createDataFrame([], SCHEMA)).count() == 0
