"""Jobs over the claim feeds: flags, joins, provider-month and provider-year
denial measures, the stored panel and the feed checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denialkit.operators import claims as C
from denialkit.operators import intake as I
from denialkit.operators import quality as Q
from denialkit.plans import denial_panel as P
from denialkit.schemas import DENIAL_MEASURES
from denialkit.session import cut_lineage, new_work_dir
from denialkit.sources import panel_store as S
from denialkit.sources.monthly import MONTH_TABLE, read_months
from denialkit.sources.tables import read_claims, read_table, scan_claims

log = logging.getLogger("denialkit")

PROFILE_VARIABLES = ["tot_claims", "den_claims", "den_rate_clm", "den_rate_line", "sbmt_charge"]


def claim_denial_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (year, month, bene_id, clm_id, denied) of the claim headers."""
    return C.flag_denied_claims(read_table(spark, data_dir, "claim_headers"))


def denial_code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim headers per service year and payment denial code as stored, null included."""
    return Q.frequency_table(read_table(spark, data_dir, "claim_headers"),
                             ["year", "carr_clm_pmt_dnl_cd"], "headers")


def valid_provider_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service lines whose performing provider identifier is usable."""
    return C.filter_valid_providers(read_table(spark, data_dir, "claim_lines"))


def lines_with_claim_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid line once per distinct flag of its claim-month's headers."""
    headers, lines = read_claims(spark, data_dir)
    return C.explode_flags(C.flagged_lines(headers, lines))


def monthly_provider_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, denied claims, lines and charges per provider and service month."""
    headers, lines = read_claims(spark, data_dir)
    return P.monthly_provider_denials(headers, lines)


def annual_denials_from_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider-month measures summed to provider-years (no rates)."""
    return C.rollup_months(monthly_provider_denials(spark, data_dir))


def claim_lines_in_years(spark: SparkSession, data_dir: str,
                         year_start: int = 2012, year_end: int = 2014) -> DataFrame:
    """Rows read per table, service year and month for an inclusive year range."""
    headers, lines = read_claims(spark, data_dir, year_start, year_end)
    return I.rows_per_month([("claim_headers", headers), ("claim_lines", lines)])


def conflicting_claim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim-months whose headers disagree on denial (their lines count twice)."""
    headers, lines = read_claims(spark, data_dir)
    return I.conflicting_headers(headers, lines)


def orphan_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines without a header of the same month and beneficiary, per service year."""
    headers, lines = read_claims(spark, data_dir)
    return I.orphan_summary(headers, lines)


def invalid_provider_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and charges per year and kind of unusable provider identifier."""
    return I.invalid_provider_counts(read_table(spark, data_dir, "claim_lines"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lag in months after the service month, with cumulative shares."""
    headers, lines = read_claims(spark, data_dir)
    return I.late_arrival_profile(headers, lines)


def denial_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider-year denial panel as a lazy plan (nothing written)."""
    headers, lines = read_claims(spark, data_dir)
    return P.build_denial_panel(headers, lines)


def yearly_profile(panel: DataFrame, exact: bool = True) -> DataFrame:
    """Per-year distribution of the five headline measures of the panel."""
    return Q.profile_by_group(panel, ["year"], PROFILE_VARIABLES, exact=exact)


def store_denial_panel(panel: DataFrame, panel_path: str) -> DataFrame:
    """Replace the stored panel, log row counts and the yearly profile.

    Returns the stored panel read back.
    """
    S.write_panel(panel, panel_path)
    stored = S.read_panel(panel.sparkSession, panel_path)
    per_year = stored.groupBy("year").count().orderBy("year").collect()
    for r in per_year:
        log.info("ROWCHECK year %s npi-rows = %s", r["year"], r["count"])
    log.info("ROWCHECK final panel npi-years = %s", sum(r["count"] for r in per_year))
    Q.log_rows(yearly_profile(stored).orderBy("year", "variable"), "yearly denial profile")
    return stored


def run_denial_build(spark: SparkSession, data_dir: str, panel_path: str) -> DataFrame:
    """The batch build from one table of headers and one of lines."""
    return store_denial_panel(denial_panel(spark, data_dir), panel_path)


def run_monthly_build(spark: SparkSession, tables_dir: str, panel_path: str, first_year: int = P.FIRST_YEAR,
                      last_year: int = P.LAST_YEAR, template: str = MONTH_TABLE) -> DataFrame:
    """The batch build from one header table and one line table per month, as claims are
    delivered; see ``sources.monthly`` for their places."""
    headers, lines = (read_months(spark, tables_dir, table, first_year, last_year, template)
                      for table in ("claim_headers", "claim_lines"))
    return store_denial_panel(P.build_denial_panel(headers, lines, first_year, last_year), panel_path)


def build_denial_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the provider-year denial panel (2009-2018); return the stored rows."""
    return run_denial_build(spark, data_dir, new_work_dir(spark, "denial_panel"))


def yearly_denial_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-year profile of the denial panel (percentiles averaged at jumps)."""
    return yearly_profile(cut_lineage(denial_panel(spark, data_dir)), exact=True)


def approx_yearly_denial_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-year profile with approximate percentiles, for very large panels."""
    return yearly_profile(denial_panel(spark, data_dir), exact=False)


def denial_build_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled row counts: inputs read, panel rows per year and the final panel."""
    headers, lines = read_claims(spark, data_dir, P.FIRST_YEAR, P.LAST_YEAR)
    panel = P.build_denial_panel(headers, lines)
    per_year = (panel.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.format_string("year %d npi-rows", F.col("year")).alias("label"), "row_count"))
    return (Q.row_counts([("headers", headers), ("lines", lines)])
            .unionByName(per_year)
            .unionByName(Q.row_count(panel, "final panel npi-years")))


def approx_monthly_claim_counts(spark: SparkSession, data_dir: str,
                                lg_config_k: int = 12) -> DataFrame:
    """Provider-month counts with sketch-based distinct claim counts.

    Skips the exact claim-level shuffle: lines are counted exactly and claims
    with a DataSketches HLL sketch per provider-month.  The sketch keeps a short
    list of hashed coupons while a group is small (near exact there) and moves
    to 2^lg_config_k registers for large groups (about 1.6% relative error at 12).
    """
    headers, lines = read_claims(spark, data_dir)
    flagged = C.flagged_lines(headers, lines)
    denied_claim = F.when(F.col("denied") == 1, F.col("clm_id"))
    return (flagged.groupBy("npi", "year", "month")
            .agg(F.hll_sketch_agg("clm_id", lg_config_k).alias("_all"),
                 F.hll_sketch_agg(denied_claim, lg_config_k).alias("_den"),
                 F.sum("copies").cast("bigint").alias("tot_lines"),
                 F.sum("denied").cast("bigint").alias("den_lines"))
            .select("npi", "year", "month",
                    F.hll_sketch_estimate("_all").cast("bigint").alias("tot_claims"),
                    F.hll_sketch_estimate("_den").cast("bigint").alias("den_claims"),
                    "tot_lines", "den_lines"))


def validate_claim_inputs(spark: SparkSession, data_dir: str,
                          quarantine_path: str | None = None) -> DataFrame:
    """Check both claim tables against their declared schemas, then quarantine
    unusable lines with the reason, write them as a table and log counts per reason."""
    headers = read_table(spark, data_dir, "claim_headers", validate=True)
    lines = read_table(spark, data_dir, "claim_lines", validate=True)
    path = quarantine_path or new_work_dir(spark, "quarantined_lines")
    I.quarantine_lines(headers, lines).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    for r in stored.groupBy("reason").count().collect():
        log.info("quarantined lines reason=%s count=%s", r["reason"], r["count"])
    return stored
