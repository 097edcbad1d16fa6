"""Masked tables against the null space of their sums, on random tables."""

import numpy as np
import pytest

from denialkit.operators.publication import publish_with_totals


def disclosed(rows, masked):
    """Masked cells of one table whose value follows from the shown cells."""
    places = {c: i for i, c in enumerate(masked)}
    sums = []
    for axis in (0, 1):
        for key in {r[axis] for r in rows}:
            line = np.zeros(len(masked))
            for cell in rows:
                if cell[axis] == key and cell in places:
                    line[places[cell]] = -1 if cell[1 - axis] is None else 1
            sums.append(line)
    _, size, axes = np.linalg.svd(np.array(sums))
    free = axes[(size > 1e-9).sum():]
    return {c for c, i in places.items() if np.abs(free[:, i]).max(initial=0) < 1e-9}


@pytest.mark.parametrize("seed", range(3))
def test_no_small_cell_is_disclosed_and_none_masked_needlessly(spark, seed):
    rng = np.random.default_rng(seed)
    cells = [(year, state, name, int(rng.choice([3, 8, 15, 40, 90])), int(rng.integers(100, 900)))
             for year in (2010, 2011) for state in range(1, 6) for name in "ABCD" if rng.random() < .7]
    cells.append((2012, 1, "A", 4, 50))
    cells.append((2013, 1, "A", 40, 50))
    got = publish_with_totals(spark.createDataFrame(cells, "year int, state int, name string, providers int, claims int"),
                              "year", "state", "name", "providers", ["claims"]).collect()
    for year in (2010, 2011, 2012, 2013):
        exact = {}
        for _, state, name, n, claims in (c for c in cells if c[0] == year):
            for key in ((state, name), (state, None), (None, name), (None, None)):
                before = exact.get(key, (0, 0))
                exact[key] = (before[0] + n, before[1] + claims)
        rows = {(r.state, r.name): r for r in got if r.year == year}
        assert rows.keys() == exact.keys()
        masked = [k for k, r in rows.items() if r.masked]
        small = {k for k, (n, _) in exact.items() if n < 11}
        assert small <= set(masked)
        assert all((r.providers, r.claims) == ((None, None) if r.masked else exact[k]) for k, r in rows.items())
        assert not masked or not disclosed(exact, masked) & small
        for extra in set(masked) - small:
            assert disclosed(exact, [c for c in masked if c != extra]) & small


def test_empty_table(spark):
    cells = spark.createDataFrame([], "year int, state int, name string, providers int, claims int")
    assert publish_with_totals(cells, "year", "state", "name", "providers", ["claims"]).where("year is not null").count() == 0
