"""Input tables are read with declared schemas and checked before use."""

import pytest
from pyspark.sql import functions as F

from denialkit.sources.tables import SchemaMismatch, read_table, scan_claims


def test_missing_or_retyped_column_fails(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/claim_lines.parquet")
    lines.drop("line_num").write.parquet(f"{scratch}/a/claim_lines.parquet")
    with pytest.raises(SchemaMismatch, match="missing column line_num"):
        read_table(spark, f"{scratch}/a", "claim_lines")
    lines.withColumn("year", F.col("year").cast("string")).write.parquet(f"{scratch}/b/claim_lines.parquet")
    with pytest.raises(SchemaMismatch, match="column year is string"):
        read_table(spark, f"{scratch}/b", "claim_lines")


def test_year_range_reaches_the_scan(spark, sf0001):
    df = scan_claims(read_table(spark, sf0001, "claim_lines"), 2012, 2014)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(year,2012)" in plan and "LessThanOrEqual(year,2014)" in plan
    assert {r.year for r in df.select("year").distinct().collect()} == {2012, 2013, 2014}


def test_checkpoint_root_reads_the_session(spark):
    from denialkit.session import checkpoint_root, new_work_dir
    root = checkpoint_root(spark)
    assert root and root == spark.sparkContext.getCheckpointDir()
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/") + "/x-")


def test_release_removes_only_folders_made_here(spark, scratch):
    import os

    from denialkit.session import cut_lineage, delete_own_dir, release_work_dirs
    kept = f"{scratch}/not_ours"
    spark.range(3).write.parquet(kept)
    staged = cut_lineage(spark.range(5), "release_check")
    assert staged.count() == 5
    with pytest.raises(ValueError, match="not created by this application"):
        delete_own_dir(spark, kept)
    removed = release_work_dirs(spark)
    assert any("/release_check-" in p for p in removed)
    assert not any(p.startswith(kept) for p in removed)
    assert os.path.exists(kept) and spark.read.parquet(kept).count() == 3
    assert release_work_dirs(spark) == []
