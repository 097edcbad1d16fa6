"""Jobs building and checking the ZIP crosswalk."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denialkit.jobs.inputs import crosswalk, geography
from denialkit.operators import geography as G
from denialkit.operators import quality as Q
from denialkit.plans import crosswalk as X
from denialkit.schemas import CROSSWALK, column_names
from denialkit.session import new_work_dir
from denialkit.sources.csv_io import read_text_csv, write_csv

log = logging.getLogger("denialkit")


def normalize_zip_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP-to-county rows with padded codes and numeric shares."""
    zc, _, _ = geography(spark, data_dir)
    return G.normalize_zip_county(zc)


def zip_dominant_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """One county per ZIP: the largest business-address share."""
    zc, _, _ = geography(spark, data_dir)
    return G.dominant_county(G.normalize_zip_county(zc))


def county_state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """County to numeric state code and abbreviation, first usable row per county."""
    _, cs, _ = geography(spark, data_dir)
    return G.clean_county_state(cs)


def state_transition_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contractor area, first change year and treated flag per state (Virginia excluded)."""
    _, _, mt = geography(spark, data_dir)
    return G.collapse_transitions(mt)


def zip_state_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ZIP's dominant county with its state; unknown counties keep nulls."""
    zc, cs, _ = geography(spark, data_dir)
    return X.zip_state(zc, cs, truncate=True)


def virginia_area_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Virginia ZIPs after the county rules (northern area never changed, the rest in 2011)."""
    xw = G.apply_area_overrides(X.crosswalk_before_overrides(*geography(spark, data_dir)))
    return (xw.where(F.col("state_abbr") == F.lit("VA"))
            .select("zip5", "fipscounty", "area", "first_treat_year", "ever_treated"))


def crosswalk_unmatched_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIPs in the crosswalk, those without a state and those without an area."""
    return Q.unmatched_counts(crosswalk(spark, data_dir), "zips",
                              {"no_state": "ssastate", "no_area": "area"})


def virginia_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP counts per (area, first_treat_year, ever_treated) among Virginia ZIPs."""
    xw = crosswalk(spark, data_dir).where(F.col("state_abbr") == F.lit("VA"))
    return Q.frequency_table(xw, ["area", "first_treat_year", "ever_treated"], "zips")


def treatment_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP counts per treated flag, unknown included."""
    return Q.frequency_table(crosswalk(spark, data_dir), ["ever_treated"], "zips")


def crosswalk_stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the dominant-county ZIPs, cleaned counties and final crosswalk."""
    zc, cs, _ = geography(spark, data_dir)
    return Q.row_counts([
        ("dominant_county", G.dominant_county(G.normalize_zip_county(zc))),
        ("county_lookup", G.clean_county_state(cs)),
        ("crosswalk", crosswalk(spark, data_dir)),
    ], label_col="stage")


def run_crosswalk_build(spark: SparkSession, data_dir: str, csv_path: str) -> DataFrame:
    """Build the crosswalk, write it as headed CSV (missing as NA) and report its checks.

    The crosswalk (one row per ZIP) is materialized once; the CSV and every
    report read that table.
    """
    xw = crosswalk(spark, data_dir, materialize=True)
    write_csv(xw, csv_path, null_value="NA")
    Q.log_rows(Q.unmatched_counts(xw, "zips", {"no_state": "ssastate", "no_area": "area"}),
               "crosswalk unmatched")
    Q.log_rows(Q.frequency_table(xw.where(F.col("state_abbr") == F.lit("VA")),
                                 ["area", "first_treat_year", "ever_treated"], "zips"), "Virginia split")
    Q.log_rows(Q.frequency_table(xw, ["ever_treated"], "zips"), "treatment coverage")
    log.info("wrote crosswalk to %s", csv_path)
    return xw


def build_zip_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """One treatment row per ZIP, written as CSV for the analysis side."""
    return run_crosswalk_build(spark, data_dir, new_work_dir(spark, "zip_crosswalk_csv"))


def export_crosswalk_csv(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """Write the crosswalk as one headed CSV file and return it read back as text."""
    path = csv_path or new_work_dir(spark, "zip_crosswalk_csv")
    write_csv(crosswalk(spark, data_dir), path, null_value="NA")
    return read_text_csv(spark, path).select(*column_names(CROSSWALK))
