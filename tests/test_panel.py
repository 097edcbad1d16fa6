"""Analysis-panel operators on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from denialkit.operators import panel as P
from denialkit.operators.quality import DataCheckFailed
from denialkit.plans import analysis_panel as A
from denialkit.schemas import CROSSWALK, PROVIDER_YEARS


def xw(spark):
    return spark.createDataFrame([("11111", "01001", 1, "AL", "X", 2012, True),
                                  ("22222", "02001", 2, "AK", "Y", None, False),
                                  ("33333", "03001", 3, "AZ", None, None, None)], CROSSWALK)


def denials(spark, keys):
    return spark.createDataFrame(
        [(npi, y, 10, 2, 12, 3, None, None, 0.2, 0.25) for npi, y in keys],
        "npi string, year int, tot_claims bigint, den_claims bigint, tot_lines bigint, den_lines bigint, "
        "sbmt_charge decimal(38,2), den_charge decimal(38,2), den_rate_clm double, den_rate_line double")


def providers(spark, rows):
    return spark.createDataFrame([(npi, y, z, "S", 0.1, 0.2, 5, 9) for npi, y, z in rows], PROVIDER_YEARS)


def test_baseline_movers_and_drop(spark):
    den = denials(spark, [("p1", 2009), ("p1", 2010), ("p1", 2011),
                          ("p2", 2009), ("p2", 2010),
                          ("p3", 2009), ("p3", 2010),
                          ("p4", 2009)])
    prov = providers(spark, [("p1", 2009, None), ("p1", 2010, "11111"), ("p1", 2011, "22222"),
                             ("p2", 2009, "99999"), ("p2", 2010, "11111"),
                             ("p3", 2009, "11111"), ("p3", 2010, "99999"),
                             ("p4", 2009, "")])
    panel = A.build_analysis_panel(den, prov, xw(spark))
    got = {(r.npi, r.year): (r.zip5, r.area, r.moved, r.cohort, r.rel_year) for r in panel.collect()}
    assert got == {
        ("p1", 2009): (None, "X", True, 2012, -3),
        ("p1", 2010): ("11111", "X", True, 2012, -2),
        ("p1", 2011): ("22222", "X", True, 2012, -1),
        ("p3", 2009): ("11111", "X", False, 2012, -3),
        ("p3", 2010): ("99999", "X", False, 2012, -2),
    }


def test_duplicate_keys_stop_the_build(spark):
    den = denials(spark, [("p1", 2009)])
    prov = providers(spark, [("p1", 2009, "11111"), ("p1", 2009, "22222")])
    with pytest.raises(DataCheckFailed):
        A.build_analysis_panel(den, prov, xw(spark))


def test_event_timing_rules(spark):
    df = spark.createDataFrame([(2015, True, 2011), (2015, True, None), (2015, False, 2011),
                                (2015, None, 2011), (2015, None, None)],
                               "year int, ever_treated boolean, first_treat_year int")
    got = [(r.cohort, r.rel_year) for r in P.add_event_timing(df).collect()]
    assert got == [(2011, 4), (10000, None), (10000, None), (None, None), (10000, None)]


def test_moderators_propagate_nulls(spark):
    df = spark.createDataFrame([(0.1, 0.2, 0, 9), (None, 0.2, None, 0)],
                               "pos_inpat double, pos_opd double, npi_unq_benes bigint, tin1_unq_benes bigint")
    got = [tuple(r) for r in P.add_moderators(df).select("hosp_based", "log_volume", "log_tin").collect()]
    assert got[0][0] == pytest.approx(0.3) and got[0][1] == 0.0 and got[0][2] == pytest.approx(2.302585093)
    assert got[1] == (None, None, 0.0)
