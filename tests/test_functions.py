"""Quantile rules, t distribution and CSV exchange."""

import glob
import gzip
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from denialkit.functions.tdist import t_cdf, t_quantile, two_sided_p
from denialkit.operators import quality as QU
from denialkit.operators.order_stats import exact_quantiles
from denialkit.schemas import PROVIDER_YEARS
from denialkit.sources.csv_io import CsvSchemaError, read_text_csv, read_typed_csv, write_csv


def type2_reference(xs, num, den):
    xs = sorted(xs)
    n = len(xs)
    if (n * num) % den == 0:
        m = n * num // den
        return (xs[m - 1] + xs[m]) / 2 if m < n else xs[m - 1]
    return xs[-(-n * num // den) - 1]


def test_profile_percentiles_one_to_ten(spark):
    df = spark.createDataFrame([(1, float(v)) for v in range(1, 11)], "year int, x double")
    r = QU.profile_by_group(df, ["year"], ["x"]).collect()[0]
    assert (r.p10, r.p50, r.p90, r.n, r.nmiss) == (1.5, 5.5, 9.5, 10, 0)


def test_type2_matches_definition(spark):
    random.seed(7)
    rows = [(g, float(random.randint(0, 30))) for g in range(1, 80) for _ in range(g)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = exact_quantiles(df, ["g"], "x", [0.1, 0.9], "type2", ["a", "b"]).collect()
    groups = {}
    for g, x in rows:
        groups.setdefault(g, []).append(x)
    assert len(got) == len(groups)
    for r in got:
        assert r.a == type2_reference(groups[r.g], 1, 10)
        assert r.b == type2_reference(groups[r.g], 9, 10)


def test_type7_terciles(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    row = exact_quantiles(df, [], "x", [1 / 3, 2 / 3], "type7").first()
    assert [row.q0, row.q1] == pytest.approx([2.0, 3.0])


def test_t_distribution():
    assert t_quantile(0.975, 23) == pytest.approx(2.0686576, abs=1e-6)
    assert t_quantile(0.975, 1) == pytest.approx(12.7062047, abs=1e-6)
    assert two_sided_p(2.0, 10) == pytest.approx(0.0733880, abs=1e-6)
    for df in (1, 2, 5, 30):
        assert t_cdf(t_quantile(0.9, df), df) == pytest.approx(0.9, abs=1e-12)
        assert t_cdf(0.0, df) == 0.5


def test_csv_round_trip_keeps_zeros_blanks_and_nulls(spark, scratch):
    # Made-up provider rows for the test.
    rows = [("0000012345", 2010, "00501", "Cardiology ", 0.5, None, 3, None),
            ("0000012346", 2011, "", None, None, 1.25, None, 7)]
    df = spark.createDataFrame(rows, PROVIDER_YEARS)
    write_csv(df, scratch + "/p", null_value="NA", quote_text=True)
    back = read_typed_csv(spark, scratch + "/p", PROVIDER_YEARS)
    assert sorted(tuple(r) for r in back.collect()) == [
        ("0000012345", 2010, "00501", "Cardiology ", 0.5, None, 3, None),
        ("0000012346", 2011, None, None, None, 1.25, None, 7)]
    text = read_text_csv(spark, scratch + "/p").collect()
    assert text[0]["zip5"] == "00501" and text[0]["pos_opd"] == "NA"


def test_csv_reader_rejects_bad_values_and_missing_columns(spark, scratch):
    df = spark.createDataFrame([("1", "x2010")], "npi string, year string")
    write_csv(df, scratch + "/bad")
    with pytest.raises(CsvSchemaError):
        read_typed_csv(spark, scratch + "/bad", PROVIDER_YEARS)
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("npi", T.StringType()), T.StructField("year", T.IntegerType())])
    with pytest.raises(CsvSchemaError):
        read_typed_csv(spark, scratch + "/bad", schema)


def test_f_tail_matches_t_for_one_numerator_df():
    from denialkit.functions.fdist import f_upper_tail, regularized_beta
    for df in (1, 3, 10, 47):
        for t in (0.3, 1.0, 2.5, 6.0):
            assert f_upper_tail(t * t, 1, df) == pytest.approx(two_sided_p(t, df), rel=1e-9)
    assert regularized_beta(2.0, 3.0, 0.4) == pytest.approx(0.5248, abs=1e-12)
    # F(2, 2): P(F > f) = 1 / (1 + f)
    assert f_upper_tail(3.0, 2, 2) == pytest.approx(0.25, rel=1e-12)


def test_whole_number_takes_only_numbers(spark):
    from denialkit.functions.codes import whole_number
    texts = ["05", " 5.0 ", "5.5", "5d", "5F", "NaN", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select(whole_number("t").alias("a"), whole_number("t", truncate=False).alias("b")).collect()
    assert [r.a for r in got] == [5, 5, 5, None, None, None, None, None]
    assert [r.b for r in got] == [5, 5, None, None, None, None, None, None]


def test_small_p_values_keep_their_digits():
    from denialkit.functions.tdist import two_sided_p
    assert abs(two_sided_p(12.0, 50) / 2.5e-16 - 1) < 0.1


def test_utc_dates_in_any_session_zone(spark):
    from denialkit.operators.intake import utc_date
    rows = spark.sql("select timestamp '2020-03-01 02:00:00+00:00' ts")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert str(rows.select(utc_date("ts")).first()[0]) == "2020-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_reports_log_every_row(spark, caplog):
    from denialkit.operators.quality import log_rows
    with caplog.at_level("INFO", logger="denialkit"):
        log_rows(spark.range(300), "ids")
    assert caplog.text.count("'id'") == 300


def test_claim_join_can_spill(spark, capsys):
    from denialkit.operators.claims import attach_claim_flag
    key = "year int, month int, bene_id string, clm_id string"
    lines = spark.createDataFrame([(1, 1, "b", "c", "n", 1)], f"{key}, prf_physn_npi string, line_sbmtd_chrg_amt int")
    attach_claim_flag(lines, spark.createDataFrame([(1, 1, "b", "c", 1, 0)], f"{key}, paid int, denied int")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_csv_keeps_quotes_and_line_breaks(spark, scratch):
    rows = [('say "no"', 1), ("two\nlines", 2), ("a, b", 3), ("back\\slash", 4)]
    write_csv(spark.createDataFrame(rows, "t string, n int"), scratch + "/q")
    assert sorted(tuple(r) for r in read_text_csv(spark, scratch + "/q").selectExpr("t", "int(n)").collect()) == sorted(rows)
    written = "".join(open(f).read() for f in glob.glob(scratch + "/q/*.csv"))
    assert '"say ""no"""' in written


def test_csv_tells_missing_values_from_quoted_text(spark, scratch):
    rows = [("NA", 1, "x"), (None, None, "a,b"), ("", 3, 'say "NA",\r\nthen "NA"'), (" 007 ", 4, "\n")]
    write_csv(spark.createDataFrame(rows, "t string, n int, u string"), scratch + "/q", quote_text=True, single_file=False)
    schema = spark.createDataFrame([], "n int, t string, u string").schema
    back = read_typed_csv(spark, scratch + "/q", schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted([(n, t or None, u) for t, n, u in rows], key=str)
    written = "".join(open(f, newline="").read() for f in glob.glob(scratch + "/q/*.txt"))
    assert 'NA,NA,"a,b"' in written and '"NA",1,"x"' in written


def test_csv_parts_may_order_columns_differently(spark, scratch):
    os.makedirs(scratch + "/parts")
    for name, text in {"a.csv": "k,v\n1,NA\n", "b.csv": 'v,extra,k\n"NA",9,2\n', "c.csv": "", "d.csv": "k,v\n"}.items():
        with open(f"{scratch}/parts/{name}", "w") as f:
            f.write(text)
    with gzip.open(f"{scratch}/parts/e.csv.gz", "wt") as f:
        f.write("v,k\nz,3\n")
    schema = spark.createDataFrame([], "k int, v string").schema
    assert sorted(map(tuple, read_typed_csv(spark, scratch + "/parts", schema).collect())) == [(1, None), (2, "NA"), (3, "z")]


@pytest.mark.parametrize("quote_text", [True, False])
def test_large_csv_is_written_as_many_files_with_a_header_each(spark, scratch, quote_text):
    rows = [(f"0{i}, \"a\"", i) for i in range(25)]
    frame = spark.createDataFrame(rows, "t string, n int").coalesce(1)
    write_csv(frame, scratch + "/q", quote_text=quote_text, single_file=False, file_records=10)
    lines = [r.n for r in spark.read.text(scratch + "/q").groupBy(F.input_file_name()).agg(F.count("*").alias("n")).collect()]
    assert sorted(lines) == [6, 11, 11]
    assert sorted(tuple(r) for r in read_typed_csv(spark, scratch + "/q", frame.schema).collect()) == sorted(rows)
