"""Crosswalk operators on hand-made rows."""

from pyspark.sql import functions as F

from denialkit.operators import geography as G
from denialkit.plans import crosswalk as X
from denialkit.schemas import COUNTY_STATE, MAC_TRANSITIONS, ZIP_COUNTY


def zc(spark, rows):
    return spark.createDataFrame([(z, c, None, b, None, t, s) for z, c, b, t, s in rows], ZIP_COUNTY)


def test_padding_never_shortens(spark):
    got = G.normalize_zip_county(zc(spark, [("501", "1001", 1.0, 1.0, 1), ("123456", "51013", 1.0, 1.0, 2)]))
    assert sorted((r.zip5, r.fipscounty) for r in got.collect()) == [("00501", "01001"), ("123456", "51013")]


def test_dominant_county_ties_and_nulls(spark):
    rows = [("1", "11111", 0.5, 0.2, 1), ("1", "22222", 0.5, 0.7, 2), ("1", "33333", None, 0.9, 3),
            ("2", "44444", 0.0, 0.5, 4), ("2", "55555", 0.0, 0.5, 5),
            ("3", "66666", None, None, 6), ("3", "77777", None, 0.1, 7)]
    got = {r.zip5: r.fipscounty for r in G.dominant_county(G.normalize_zip_county(zc(spark, rows))).collect()}
    assert got == {"00001": "22222", "00002": "44444", "00003": "77777"}


def test_county_lookup_first_usable_row(spark):
    cs = spark.createDataFrame([("1001", "XX", "AL", "a", 1), ("1001", "05", "AL", "a", 2),
                                ("01001", "06", "AL", "a", 3), ("2001", "5.0", "AK", "b", 4),
                                ("3001", "", "AZ", "c", 5), ("4001", " 7 ", "AR", "d", 6)], COUNTY_STATE)
    got = {r.fipscounty: (r.ssastate, r.state_abbr) for r in G.clean_county_state(cs).collect()}
    assert got == {"01001": (5, "AL"), "02001": (5, "AK"), "04001": (7, "AR")}


def test_transition_collapse_three_valued_any(spark):
    mt = spark.createDataFrame([
        (1, "A", None, None, False, 2), (1, "A", "J1", None, None, 1),
        (2, "B", "J2", 2012, True, 3), (2, "B", "J2b", 2011, None, 4),
        (3, "C", "J3", 2013, False, 5), (3, None, "J9", 2009, True, 6),
        (47, "Virginia", "J01", 2011, True, 7)], MAC_TRANSITIONS)
    got = {r.state: (r.area, r.first_treat_year, r.ever_treated)
           for r in G.collapse_transitions(mt).collect()}
    assert got == {1: ("J1", None, None), 2: ("J2", 2011, True), 3: ("J3", 2013, False)}


def test_crosswalk_virginia_rules_and_unknown_county(spark):
    zips = zc(spark, [("100", "51013", 1.0, 1.0, 1), ("200", "51087", 1.0, 1.0, 2),
                      ("300", "66010", 1.0, 1.0, 3), ("400", "1001", 1.0, 1.0, 4)])
    cs = spark.createDataFrame([("51013", "49", "VA", "x", 1), ("51087", "49", "VA", "y", 2),
                                ("01001", "01", "AL", "z", 3)], COUNTY_STATE)
    mt = spark.createDataFrame([(49, "Virginia", "J01", 2011, True, 1), (1, "Alabama", "J10", 2012, True, 2)],
                               MAC_TRANSITIONS)
    got = {r.zip5: tuple(r)[1:] for r in X.build_zip_crosswalk(zips, cs, mt).collect()}
    assert got == {
        "00100": ("51013", 49, "VA", "VANorth", None, False),
        "00200": ("51087", 49, "VA", "VASouth", 2011, True),
        "00300": ("66010", None, None, None, None, None),
        "00400": ("01001", 1, "AL", "J10", 2012, True),
    }


def test_crosswalk_one_row_per_zip(spark, sf001):
    from denialkit.jobs.inputs import crosswalk
    xw = crosswalk(spark, sf001)
    assert xw.count() == xw.select("zip5").distinct().count()
    assert xw.where(F.col("zip5").isNull()).count() == 0
