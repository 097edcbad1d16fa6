"""Exact quantiles ranked by a distributed sort, against their definitions."""

import random

import numpy as np
import pytest

from denialkit.operators import quality as QU
from denialkit.operators.order_stats import exact_quantiles
from denialkit.operators.rows import quantile_cutpoints


def type2_reference(xs, num, den):
    xs = sorted(xs)
    n = len(xs)
    if (n * num) % den == 0:
        m = n * num // den
        return (xs[m - 1] + xs[m]) / 2 if m < n else xs[m - 1]
    return xs[-(-n * num // den) - 1]


@pytest.fixture()
def many_partitions(spark):
    """Range partitions kept apart, so a group's values span several of them."""
    keys = {"spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_hot_group_with_repeats_and_nulls(spark, many_partitions):
    random.seed(11)
    # One group holds most rows (many distinct values and long runs of one
    # value); small groups, a null group key and null values complete it.
    rows = [("hot", float(random.randint(0, 5000))) for _ in range(6000)]
    rows += [("hot", 7.0)] * 3000
    rows += [(f"g{k}", float(random.randint(0, 9))) for k in range(40) for _ in range(k % 7 + 1)]
    rows += [(None, 3.0), (None, 1.0), ("nulls", None), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.1, 1 / 3, 0.5, 0.9, 1.0]
    got7 = {r.g: r for r in exact_quantiles(df, ["g"], "x", probs, "type7").collect()}
    got2 = {r.g: r for r in exact_quantiles(df, ["g"], "x", probs, "type2").collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert set(got7) == set(groups) == set(got2)  # the all-null group is absent
    for g, xs in groups.items():
        assert got7[g]._qn == len(xs)
        want7 = np.percentile(np.array(xs), [p * 100 for p in probs])
        assert [got7[g][f"q{i}"] for i in range(len(probs))] == pytest.approx(list(want7))
        for i, p in enumerate(probs[1:], start=1):
            num, den = {0.1: (1, 10), 1 / 3: (1, 3), 0.5: (1, 2), 0.9: (9, 10), 1.0: (1, 1)}[p]
            assert got2[g][f"q{i}"] == type2_reference(xs, num, den)


def test_global_quantiles_and_empty_input(spark, many_partitions):
    df = spark.createDataFrame([(float(v),) for v in range(1000, 0, -1)], "x double")
    assert quantile_cutpoints(df, "x", [0.25, 0.5]) == pytest.approx([250.75, 500.5])
    empty = df.where("x < 0")
    assert quantile_cutpoints(empty, "x", [0.5]) == [None]
    row = QU.summarize_column(empty, "x").collect()
    assert len(row) == 1 and row[0].median is None and row[0].n_missing == 0


def test_profile_keeps_groups_without_values(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, None)], "year int, x double")
    got = {r.year: r for r in QU.profile_by_group(df, ["year"], ["x"]).collect()}
    assert (got[1].n, got[1].p50, got[1].max) == (2, 3.0, 4.0)
    assert (got[2].n, got[2].nmiss, got[2].p50) == (0, 1, None)
