"""Claims stage: flags, valid providers, the claim-month join and the measures."""

from decimal import Decimal

from pyspark.sql import functions as F

from denialkit.jobs import claims
from denialkit.operators import claims as C
from denialkit.operators import intake as I
from denialkit.plans import denial_panel as P
from tests.helpers import headers_df, lines_df, rows_of

# Hand-made claims, all in 2009: repeated and conflicting headers, an invalid
# provider, a null code, a line with another beneficiary and a header in
# another month.
HEADERS = [
    (2009, 1, "b1", "c1", "0"), (2009, 1, "b1", "c1", "0"),
    (2009, 1, "b2", "c2", "1"),
    (2009, 1, "b3", "c3", None),
    (2009, 1, "b4", "c4", "0"), (2009, 1, "b4", "c4", "1"),
    (2009, 2, "b1", "c1", "1"),
]
LINES = [
    (2009, 1, "b1", "c1", "A", 100), (2009, 1, "b1", "c1", "A", 50), (2009, 1, "b1", "c1", "B", None),
    (2009, 1, "b2", "c2", "A", 30), (2009, 1, "b2", "c2", "0000000000", 5),
    (2009, 1, "b3", "c3", "A", 20),
    (2009, 1, "b4", "c4", "C", 10),
    (2009, 1, "b9", "c2", "A", 999),
    (2009, 2, "b1", "c1", "A", 40),
    (2009, 2, "b2", "c2", "A", 7),
]


def test_hand_made_panel(spark):
    h, ln = headers_df(spark, HEADERS), lines_df(spark, LINES)
    got = rows_of(P.build_denial_panel(h, ln).drop("year"))
    assert got == [
        ("A", 4, 1, 5, 2, 240.0, 150.0, 0.25, 0.4),
        ("B", 1, 1, 1, 1, None, None, 1.0, 1.0),
        ("C", 1, 1, 2, 1, 20.0, 10.0, 1.0, 0.5),
    ]


def test_flag_rules(spark):
    h = headers_df(spark, [(2009, 1, "b", f"c{i}", code) for i, code in
                           enumerate(["0", "0 ", " 0", "00", None, "1"])])
    got = dict((r["clm_id"], r["denied"]) for r in C.flag_denied_claims(h).collect())
    assert got == {"c0": 1, "c1": 1, "c2": 0, "c3": 0, "c4": 0, "c5": 0}


def test_conflicting_claim_keeps_two_flag_rows(spark):
    h = headers_df(spark, HEADERS)
    flags = C.flag_denied_claims(h).where(F.col("clm_id") == "c4")
    assert sorted(r["denied"] for r in flags.collect()) == [0, 1]
    lines = C.explode_flags(C.flagged_lines(h, lines_df(spark, LINES))).where(F.col("clm_id") == "c4")
    assert sorted(r["denied"] for r in lines.collect()) == [0, 1]


def test_valid_provider_filter(spark):
    ln = lines_df(spark, [(2009, 1, "b", "c", npi, 1) for npi in
                          [None, "", "   ", "0000000000", "9999999999", "0000000000 ", "123", "ABCDEFGHIJ"]])
    kept = sorted(r["prf_physn_npi"] for r in C.filter_valid_providers(ln).collect())
    assert kept == ["123", "ABCDEFGHIJ"]
    kinds = {r["kind"]: r["lines"] for r in I.invalid_provider_counts(ln).collect()}
    assert kinds == {"null": 1, "blank": 2, "zeros": 2, "nines": 1}


def test_monthly_sums_match_annual(spark):
    h, ln = headers_df(spark, HEADERS), lines_df(spark, LINES)
    monthly = P.monthly_provider_denials(h, ln)
    assert rows_of(C.rollup_months(monthly)) == rows_of(C.annual_denials(P.claim_level_rows(h, ln)))


def test_orphans_and_conflicts(spark):
    h, ln = headers_df(spark, HEADERS), lines_df(spark, LINES)
    summary = I.orphan_summary(h, ln).collect()[0]
    # b9/c2 in January: other beneficiary; b2/c2 in February: other month.
    assert (summary["lines"], summary["orphan_lines"]) == (10, 2)
    assert (summary["orphan_other_month"], summary["orphan_other_bene"]) == (1, 1)
    assert summary["orphan_charge"] == Decimal("1006.00")
    conflicts = I.conflicting_headers(h, ln).collect()
    assert [(r["clm_id"], r["header_rows"], r["line_rows"]) for r in conflicts] == [("c4", 2, 1)]


def test_quarantine_reasons(spark):
    h, ln = headers_df(spark, HEADERS), lines_df(spark, LINES)
    got = sorted((r["clm_id"], r["month"], r["reason"]) for r in I.quarantine_lines(h, ln).collect())
    assert got == [("c2", 1, "invalid_provider"), ("c2", 1, "no_header"), ("c2", 2, "no_header")]


def test_result_does_not_depend_on_partitioning(spark):
    h, ln = headers_df(spark, HEADERS), lines_df(spark, LINES)
    base = rows_of(P.build_denial_panel(h, ln))
    assert rows_of(P.build_denial_panel(h.repartition(5), ln.repartition(7, "prf_physn_npi"))) == base


def test_denial_codes_are_counted_as_stored(spark, scratch):
    rows = [(2010, 1, "b1", "c1", "0"), (2010, 2, "b1", "c2", "0 "), (2010, 2, "b1", "c2", "0 "),
            (2010, 3, "b2", "c3", None), (2011, 1, "b2", "c4", "")]
    headers_df(spark, rows).write.parquet(scratch + "/claim_headers.parquet")
    assert rows_of(claims.denial_code_frequencies(spark, scratch)) == sorted(
        [(2010, "0", 1), (2010, "0 ", 2), (2010, None, 1), (2011, "", 1)], key=repr)
