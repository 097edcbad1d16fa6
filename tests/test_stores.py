"""Stored-panel jobs: year replacement, resumable build and late-claim merge."""

import pathlib

import pytest
from pyspark.sql import types as T

from denialkit.jobs import claims, stores
from denialkit.plans import denial_panel as P
from denialkit.sources.tables import read_claims
from tests.helpers import rows_of


class Stop(RuntimeError):
    pass


def test_upsert_equals_full_build(spark, sf0001, scratch):
    got = stores.upsert_late_claims(spark, sf0001, panel_path=scratch + "/panel")
    assert rows_of(got) == rows_of(claims.denial_panel(spark, sf0001))


def test_replace_one_year_leaves_others(spark, sf0001, scratch):
    got = stores.replace_denial_panel_year(spark, sf0001, panel_path=scratch + "/panel")
    headers, lines = read_claims(spark, sf0001)
    cut = "2016-07-01 00:00:00"
    early = P.build_denial_panel(stores.arrived_before(headers, cut), stores.arrived_before(lines, cut))
    full = claims.denial_panel(spark, sf0001)
    assert rows_of(got.where("year = 2015")) == rows_of(full.where("year = 2015"))
    assert rows_of(got.where("year <> 2015")) == rows_of(early.where("year <> 2015"))


SMALL = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.LongType()),
                      T.StructField("year", T.IntegerType())])


def small(spark, *rows):
    return spark.createDataFrame(rows, SMALL)
