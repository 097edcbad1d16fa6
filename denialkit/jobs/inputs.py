"""Inputs shared by the jobs: the crosswalk, the stored denial panel and the
analysis panel, built from the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from denialkit.plans import analysis_panel as A
from denialkit.plans import crosswalk as X
from denialkit.plans import denial_panel as D
from denialkit.session import cut_lineage
from denialkit.sources.tables import read_claims, read_table


def geography(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "zip_county"),
            read_table(spark, data_dir, "county_state"),
            read_table(spark, data_dir, "mac_transitions"))


def crosswalk(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """The ZIP crosswalk (at most one row per ZIP), lazily or checkpointed once."""
    xw = X.build_zip_crosswalk(*geography(spark, data_dir))
    return cut_lineage(xw) if materialize else xw


def providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "provider_years")


def denial_panel(spark: SparkSession, data_dir: str, materialize: bool = True) -> DataFrame:
    """The provider-year denial panel; by default checkpointed once, so the
    duplicate check and every later join read the same stored rows."""
    headers, lines = read_claims(spark, data_dir)
    panel = D.build_denial_panel(headers, lines)
    return cut_lineage(panel) if materialize else panel


def checked_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Denial panel and provider attributes after the (npi, year) uniqueness check."""
    den = denial_panel(spark, data_dir)
    prov = providers(spark, data_dir)
    A.check_unique_provider_years(den, prov)
    return den, prov


def enriched_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis panel before dropping providers without a baseline area."""
    den, prov = checked_inputs(spark, data_dir)
    return A.enriched_panel(den, prov, crosswalk(spark, data_dir, materialize=True))


# Columns that the event-study jobs use.
STUDY_COLUMNS = ["npi", "year", "den_rate_clm", "tot_claims", "cohort", "ssastate", "moved",
                 "hosp_based", "log_volume", "log_tin", "specialty"]


def study_panel(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """The analysis panel stored at ``panel_path``; without a path, one built and stored
    from the tables in ``data_dir``."""
    if panel_path is None:
        return analysis_panel(spark, data_dir, materialize=True)
    panel = spark.read.parquet(panel_path)
    missing = [c for c in STUDY_COLUMNS if c not in panel.columns]
    if missing:
        raise ValueError(f"{panel_path}: missing columns {missing}")
    return panel


def analysis_panel(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """The analysis panel (placed providers only)."""
    den, prov = checked_inputs(spark, data_dir)
    panel = A.build_analysis_panel(den, prov, crosswalk(spark, data_dir, materialize=True),
                                   check=False)
    return cut_lineage(panel) if materialize else panel
