"""Builds from monthly tables and from exchanged CSV files."""

import os

import pytest
from pyspark.sql import functions as F

from denialkit.jobs import claims, geography, panel
from denialkit.operators.quality import DataCheckFailed
from denialkit.plans import denial_panel as D
from denialkit.plans.crosswalk import zip_state
from denialkit.sources.csv_io import CsvSchemaError, write_csv
from denialkit.sources.monthly import MissingMonth, read_months
from denialkit.sources.tables import read_claims, read_table
from tests.helpers import headers_df, rows_of

BY_PLACE = "{table}/year={year}/month={month}"


def test_monthly_tables_give_the_same_panel(spark, sf0001, scratch):
    headers, lines = read_claims(spark, sf0001, 2012, 2013)
    for name, rows in (("claim_headers", headers), ("claim_lines", lines)):
        rows.repartition(3).write.partitionBy("year", "month").parquet(f"{scratch}/{name}")
        for year, month in ((2012, m) for m in range(1, 13)):
            assert os.path.exists(f"{scratch}/{name}/year={year}/month={month}")
        # A table of another year that can't be read.
        os.makedirs(f"{scratch}/{name}/year=2011/month=1")
        with open(f"{scratch}/{name}/year=2011/month=1/part.parquet", "w") as f:
            f.write("not a table")
    got = claims.run_monthly_build(spark, scratch, scratch + "/panel", 2012, 2013, BY_PLACE)
    assert rows_of(got) == rows_of(D.build_denial_panel(headers, lines, 2012, 2013))


def test_months_come_from_partition_folders(spark, scratch):
    rows = headers_df(spark, [(2010, m, "b", f"c{m}", "0") for m in range(1, 13)])
    rows.write.partitionBy("year", "month").parquet(f"{scratch}/claim_headers")
    read = read_months(spark, scratch, "claim_headers", 2010, 2010, BY_PLACE)
    assert rows_of(read) == rows_of(rows)
    assert "file_path" not in read._jdf.queryExecution().optimizedPlan().toString()


def test_months_come_from_table_names(spark, scratch):
    rows = headers_df(spark, [(2010, m, "b", f"c{m}", "0") for m in (1, 2, 12)])
    for month in range(1, 13):
        rows.where(F.col("month") == month).drop("year", "month").coalesce(1).write.parquet(f"{scratch}/claim_headers_2010_{month:02d}.parquet")
    read = read_months(spark, scratch, "claim_headers", 2010, 2010)
    assert read.schema.names == rows.schema.names
    assert rows_of(read) == rows_of(rows)
    assert "file_path" not in read._jdf.queryExecution().optimizedPlan().toString()
    with pytest.raises(MissingMonth, match="12 of 24 months"):
        read_months(spark, scratch, "claim_headers", 2010, 2011)


@pytest.fixture()
def exports(spark, sf0001, scratch):
    """The three exchanged files; a specialty is made up with a comma, quotes and a line break."""
    label = F.when(F.col("year") == 2012, 'Eye, "ear"\n and nose ').otherwise(F.col("specialty"))
    providers = read_table(spark, sf0001, "provider_years").withColumn("specialty", label)
    denials = claims.denial_panel(spark, sf0001)
    write_csv(denials.select(*reversed(denials.columns), F.lit("x").alias("extra")), scratch + "/d", null_value="", single_file=False)
    write_csv(providers, scratch + "/p", null_value="")
    geography.export_crosswalk_csv(spark, sf0001, scratch + "/x")
    return denials, providers, scratch


def test_exchanged_files_give_the_same_panel(spark, sf0001, exports):
    from denialkit.jobs import inputs
    from denialkit.plans.analysis_panel import build_analysis_panel
    denials, providers, folder = exports
    got = panel.run_exchanged_build(spark, folder + "/d", folder + "/p", folder + "/x", folder + "/out")
    blank = F.nullif("specialty", F.lit(""))
    want = build_analysis_panel(denials, providers, inputs.crosswalk(spark, sf0001)).withColumn("specialty", blank)
    assert got.where("specialty like '%\n and nose '").count() > 0
    assert rows_of(got) == rows_of(want)


def test_faulty_exports_stop_the_build(spark, exports):
    denials, providers, folder = exports
    write_csv(providers.unionByName(providers.limit(1)), folder + "/twice", null_value="")
    with pytest.raises(DataCheckFailed, match="repeats"):
        panel.run_exchanged_build(spark, folder + "/d", folder + "/twice", folder + "/x", folder + "/out")
    write_csv(denials.drop("den_claims"), folder + "/short", null_value="")
    with pytest.raises(CsvSchemaError, match="den_claims"):
        panel.run_exchanged_build(spark, folder + "/short", folder + "/p", folder + "/x", folder + "/out")


def test_fractional_state_codes_are_truncated_in_the_state_match(spark):
    zips = spark.createDataFrame([("501", "1001", 1.0, 1.0, 1.0, 1.0, 1)], "zip string, county string, res_ratio double, "
                                 "bus_ratio double, oth_ratio double, tot_ratio double, src_row long")
    states = spark.createDataFrame([("1001", "5.5", "AR", "x", 1)], "fipscounty string, ssastate string, state string, countyname string, src_row long")
    assert zip_state(zips, states, truncate=True).first().ssastate == 5
    assert zip_state(zips, states).first().ssastate is None
