"""Jobs maintaining the stored denial panel: replacing one year, a resumable
year-by-year build and merging claims that arrive after the panel was built."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denialkit.functions.codes import is_valid_provider
from denialkit.operators.claims import CLAIM_MONTH_KEY
from denialkit.plans import denial_panel as P
from denialkit.schemas import DENIAL_PANEL
from denialkit.session import cut_lineage, new_work_dir
from denialkit.sources import panel_store as S
from denialkit.sources.tables import read_claims

log = logging.getLogger("denialkit")


def arrived_before(df: DataFrame, cutoff: str) -> DataFrame:
    """Rows received strictly before ``cutoff`` (a UTC timestamp literal)."""
    return df.where(F.col("rcvd_ts") < F.to_timestamp(F.lit(f"{cutoff}+00:00")))


def arrived_from(df: DataFrame, cutoff: str) -> DataFrame:
    """Rows received at or after ``cutoff``."""
    return df.where(F.col("rcvd_ts") >= F.to_timestamp(F.lit(f"{cutoff}+00:00")))


def rebuild_year(spark: SparkSession, headers: DataFrame, lines: DataFrame,
                 panel_path: str, year: int) -> None:
    """Recompute one service year from the given claims and replace only its partition."""
    S.replace_years(P.build_denial_panel(headers, lines, year, year), panel_path, [year])


def replace_denial_panel_year(spark: SparkSession, data_dir: str, year: int = 2015,
                              early_cutoff: str = "2016-07-01 00:00:00",
                              panel_path: str | None = None) -> DataFrame:
    """Store a panel from the claims received before ``early_cutoff``, then rebuild
    ``year`` from all claims; every other year keeps its stored values."""
    path = panel_path or new_work_dir(spark, "denial_panel")
    headers, lines = read_claims(spark, data_dir)
    S.write_panel(P.build_denial_panel(arrived_before(headers, early_cutoff),
                                       arrived_before(lines, early_cutoff)), path)
    rebuild_year(spark, headers, lines, path, year)
    return S.read_panel(spark, path)


def build_panel_by_year(spark: SparkSession, data_dir: str, panel_path: str,
                        years: range = range(P.FIRST_YEAR, P.LAST_YEAR + 1),
                        after_year: Callable[[int], None] | None = None) -> DataFrame:
    """Append one finished year at a time; on restart skip the completed years.

    A year is visible to readers, and counts as complete, once all its rows are stored; what
    a stopped run left of a year is never read.  ``after_year`` is called after each year is
    complete (used to observe or interrupt a run).
    """
    headers, lines = read_claims(spark, data_dir)
    done = S.stored_years(spark, panel_path)
    for year in years:
        if year in done:
            log.info("year %s already complete, skipped", year)
            continue
        rebuild_year(spark, headers, lines, panel_path, year)
        rows = S.read_panel(spark, panel_path, only=[(year,)]).count()
        log.info("ROWCHECK year %s npi-rows = %s (appended)", year, rows)
        if after_year is not None:
            after_year(year)
    return S.read_panel(spark, panel_path)


def resume_denial_panel_build(spark: SparkSession, data_dir: str,
                              panel_path: str | None = None) -> DataFrame:
    """Year-by-year build of the denial panel that resumes where a stopped run ended."""
    return build_panel_by_year(spark, data_dir, panel_path or new_work_dir(spark, "denial_panel"))


def affected_provider_years(headers: DataFrame, lines: DataFrame,
                            late_headers: DataFrame, late_lines: DataFrame) -> DataFrame:
    """(npi, year) of every valid line whose claim-month received a late header or line."""
    touched = (late_headers.select(*CLAIM_MONTH_KEY)
               .unionByName(late_lines.select(*CLAIM_MONTH_KEY)).distinct())
    return (lines.where(is_valid_provider("prf_physn_npi"))
            .join(touched, CLAIM_MONTH_KEY, "left_semi")
            .select(F.col("prf_physn_npi").alias("npi"), "year").distinct())


def merge_late_claims(spark: SparkSession, headers: DataFrame, lines: DataFrame,
                      cutoff: str, panel_path: str) -> None:
    """Correct the stored panel for claims received at or after ``cutoff``.

    Affected provider-years are recomputed from all claims (their lines, and the
    headers of those lines' claims only) and replaced in place by (npi, year).
    """
    affected = cut_lineage(affected_provider_years(headers, lines, arrived_from(headers, cutoff),
                                                   arrived_from(lines, cutoff)), "affected")
    their_lines = lines.join(affected.withColumnRenamed("npi", "prf_physn_npi"),
                             ["prf_physn_npi", "year"], "left_semi")
    their_headers = headers.join(their_lines.select(*CLAIM_MONTH_KEY).distinct(),
                                 CLAIM_MONTH_KEY, "left_semi")
    fresh = P.build_denial_panel(their_headers, their_lines)
    S.replace_keys(spark, panel_path, DENIAL_PANEL, affected, fresh, ["npi", "year"], ["year"])


def upsert_late_claims(spark: SparkSession, data_dir: str, cutoff: str = "2019-01-01 00:00:00",
                       panel_path: str | None = None) -> DataFrame:
    """Store the panel of claims received before ``cutoff``, then merge the later ones."""
    path = panel_path or new_work_dir(spark, "denial_panel")
    headers, lines = read_claims(spark, data_dir)
    S.write_panel(P.build_denial_panel(arrived_before(headers, cutoff),
                                       arrived_before(lines, cutoff)), path)
    merge_late_claims(spark, headers, lines, cutoff, path)
    return S.read_panel(spark, path)
