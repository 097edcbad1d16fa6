"""Jobs assembling, checking and describing the analysis panel."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denialkit.jobs import inputs
from denialkit.operators import panel as P
from denialkit.operators import quality as Q
from denialkit.operators.disclosure import mask_small_cells
from denialkit.operators.rows import quantile_cutpoints, split_by_quantile
from denialkit.plans import analysis_panel as A
from denialkit.schemas import ANALYSIS_PANEL, CROSSWALK, DENIAL_PANEL, PROVIDER_YEARS
from denialkit.session import cut_lineage, new_work_dir
from denialkit.sources.csv_io import read_typed_csv, write_csv

log = logging.getLogger("denialkit")

# Subgroup labels of the facility-share and volume splits.
HOSP_LOW, HOSP_HIGH = "hosp-based: low", "hosp-based: high"
VOL_LOW, VOL_HIGH = "volume: low tercile", "volume: high tercile"


def provider_year_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(npi, year) keys repeated in the denial panel or the provider attributes."""
    den = inputs.denial_panel(spark, data_dir, materialize=False)
    prov = inputs.providers(spark, data_dir)
    return (Q.duplicate_keys(den, ["npi", "year"], "denials")
            .unionByName(Q.duplicate_keys(prov, ["npi", "year"], "provider_years")))


def _with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    den, prov = inputs.checked_inputs(spark, data_dir)
    return P.attach_provider_attributes(den, prov)


def denials_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each denial-panel row with its provider-year attributes."""
    return _with_attributes(spark, data_dir).select(
        "npi", "year", "den_rate_clm", "tot_claims", *P.ATTRIBUTE_COLS)


def attribute_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denial-panel rows, rows with a practice ZIP and the percentage."""
    return Q.match_rate(_with_attributes(spark, data_dir), "zip5")


def provider_baseline_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's baseline ZIP: that of the first year with claims and a ZIP."""
    return P.baseline_zip(_with_attributes(spark, data_dir)).select("npi", "base_year", "zip5")


def provider_baseline_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """State, area and change timing of each provider's baseline ZIP."""
    base = P.baseline_zip(_with_attributes(spark, data_dir))
    return P.lookup_baseline_treatment(base, inputs.crosswalk(spark, data_dir))


def provider_yearly_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contractor area of every provider-year with a practice ZIP."""
    return P.lookup_yearly_area(_with_attributes(spark, data_dir), inputs.crosswalk(spark, data_dir))


def provider_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers whose yearly ZIPs fall in more than one contractor area."""
    return P.flag_movers(provider_yearly_area(spark, data_dir))


def provider_moderators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility-based share and log volumes per provider-year."""
    return P.add_moderators(_with_attributes(spark, data_dir)).select(
        "npi", "year", "hosp_based", "log_volume", "log_tin")


def event_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment cohort and years since change per provider-year."""
    return inputs.enriched_panel(spark, data_dir).select("npi", "year", "cohort", "rel_year")


def unplaced_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dropped because the baseline ZIP has no contractor area."""
    enriched = inputs.enriched_panel(spark, data_dir)
    return Q.attrition(enriched.withColumn("_placed", F.col("area").isNotNull()), "_placed")


def panel_yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct providers per year of the analysis panel."""
    return Q.yearly_coverage(inputs.analysis_panel(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis-panel rows per cohort, never treated and unknown included."""
    return Q.frequency_table(inputs.analysis_panel(spark, data_dir), ["cohort"], "rows")


def mover_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct movers and distinct providers in the analysis panel."""
    return Q.mover_summary(inputs.analysis_panel(spark, data_dir))


def denial_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles, mean, max and missing count of the claim denial rate."""
    return Q.summarize_column(inputs.analysis_panel(spark, data_dir, materialize=True), "den_rate_clm")


def run_panel_build(spark: SparkSession, data_dir: str, csv_path: str) -> DataFrame:
    """Build the analysis panel from claims, attributes and geography; see ``report_panel_build``."""
    den, prov = inputs.checked_inputs(spark, data_dir)
    return report_panel_build(den, prov, inputs.crosswalk(spark, data_dir, materialize=True), csv_path)


def run_exchanged_build(spark: SparkSession, denials_csv: str, providers_csv: str, crosswalk_csv: str,
                        csv_path: str) -> DataFrame:
    """Build the analysis panel where neither claims nor geography are at hand, from three
    CSV exports: denial panel and attributes with missing values empty, crosswalk with NA."""
    den = cut_lineage(read_typed_csv(spark, denials_csv, DENIAL_PANEL, null_values=("",)), "denials")
    prov = cut_lineage(read_typed_csv(spark, providers_csv, PROVIDER_YEARS, null_values=("",)), "providers")
    xw = cut_lineage(read_typed_csv(spark, crosswalk_csv, CROSSWALK, null_values=("NA", "")), "crosswalk")
    A.check_unique_provider_years(den, prov)
    return report_panel_build(den, prov, xw, csv_path)


def report_panel_build(den: DataFrame, prov: DataFrame, xw: DataFrame, csv_path: str) -> DataFrame:
    """Build the analysis panel with its reports and write it as CSV (missing empty).

    The enriched panel is materialized once; the attrition report and the placed
    panel (and its reports) read it.
    """
    Q.log_rows(Q.match_rate(P.attach_provider_attributes(den, prov), "zip5"), "attribute match rate")
    enriched = cut_lineage(A.enriched_panel(den, prov, xw), "enriched_panel")
    Q.log_rows(Q.attrition(enriched.withColumn("_placed", F.col("area").isNotNull()), "_placed"),
               "rows dropped without an area")
    panel = P.drop_unplaced(enriched)
    write_csv(panel, csv_path, null_value="", single_file=False)
    Q.log_rows(Q.yearly_coverage(panel).orderBy("year"), "rows and providers per year")
    Q.log_rows(Q.frequency_table(panel, ["cohort"], "rows").orderBy("cohort"), "cohort sizes")
    Q.log_rows(Q.mover_summary(panel), "movers")
    Q.log_rows(Q.summarize_column(panel, "den_rate_clm"), "den_rate_clm summary")
    return panel


def build_analysis_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis panel, ready for estimation (also written as CSV)."""
    return run_panel_build(spark, data_dir, new_work_dir(spark, "analysis_panel_csv"))


def export_analysis_panel_csv(spark: SparkSession, data_dir: str,
                              csv_path: str | None = None) -> DataFrame:
    """Write the analysis panel as headed CSV (missing empty) and read it back typed."""
    path = csv_path or new_work_dir(spark, "analysis_panel_csv")
    write_csv(inputs.analysis_panel(spark, data_dir), path, null_value="", single_file=False)
    return read_typed_csv(spark, path, ANALYSIS_PANEL, null_values=("",))


def placed_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider-years with the contractor area and timing of that year's ZIP."""
    dwa = _with_attributes(spark, data_dir).where(F.col("zip5").isNotNull())
    xw = (inputs.crosswalk(spark, data_dir)
                            .select("zip5", "ssastate", "area", "first_treat_year", "ever_treated"))
    joined = dwa.select("npi", "year", "zip5", "den_rate_clm", "tot_claims").join(xw, "zip5", "inner")
    return joined.where(F.col("area").isNotNull())


def time_varying_treatment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider-years placed by that year's ZIP instead of the baseline ZIP."""
    ever, first, year = F.col("ever_treated"), F.col("first_treat_year"), F.col("year")
    treated_now = (F.when(ever & (first <= year), F.lit(True))
                   .when(~ever | (year < first), F.lit(False)))
    return placed_by_year(spark, data_dir).select("npi", "year", "zip5", "ssastate", "area", "first_treat_year",
                                                  "ever_treated", treated_now.alias("treated_now"))


def area_year_denial_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim-weighted denial rate per baseline contractor area and year."""
    panel = inputs.analysis_panel(spark, data_dir)
    return (panel.groupBy("area", "year")
            .agg(F.count_distinct("npi").alias("providers"),
                 F.sum("tot_claims").cast("bigint").alias("tot_claims"),
                 F.sum("den_claims").cast("bigint").alias("den_claims"))
            .withColumn("den_rate", F.try_divide(F.col("den_claims").cast("double"), F.col("tot_claims"))))


def cohort_year_means(panel: DataFrame) -> DataFrame:
    """Claim-weighted mean denial rate per cohort and calendar year."""
    sample = panel.where(F.col("cohort").isNotNull() & F.col("den_rate_clm").isNotNull()
                         & (F.col("tot_claims") > 0))
    return (sample.groupBy("cohort", "year")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("npi").alias("providers"),
                 F.sum("tot_claims").cast("bigint").alias("weight"),
                 F.sum(F.col("tot_claims") * F.col("den_rate_clm")).alias("_wy"))
            .select("cohort", "year",
                    F.when(F.col("cohort") != F.lit(P.NEVER_TREATED),
                           F.col("year") - F.col("cohort")).cast("int").alias("rel_year"),
                    "rows", "providers", "weight",
                    (F.col("_wy") / F.col("weight")).alias("mean_rate")))


def cohort_year_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw cohort-by-year picture behind the event study."""
    return cohort_year_means(inputs.analysis_panel(spark, data_dir))


def masked_cohort_year_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort-by-year means with cells resting on fewer than 11 providers masked."""
    means = cohort_year_means(inputs.analysis_panel(spark, data_dir))
    return mask_small_cells(means, "providers", ["providers", "weight", "mean_rate"]).select(
        "cohort", "year", "masked", "providers", "weight", "mean_rate")


def cutpoints(panel: DataFrame, exact: bool = True) -> dict[str, float | None]:
    """Median facility-based share and volume terciles over all provider-years."""
    hosp = quantile_cutpoints(panel, "hosp_based", [0.5], exact)
    vol = quantile_cutpoints(panel, "log_volume", [1 / 3, 2 / 3], exact)
    return {"hosp_median": hosp[0], "vol_t1": vol[0], "vol_t2": vol[1]}


def _cutpoint_frame(spark: SparkSession, cuts: dict) -> DataFrame:
    return spark.createDataFrame([(cuts["hosp_median"], cuts["vol_t1"], cuts["vol_t2"])],
                                 "hosp_median double, vol_t1 double, vol_t2 double")


def subgroup_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cut points (linear interpolation between order statistics)."""
    return _cutpoint_frame(spark, cutpoints(inputs.analysis_panel(spark, data_dir, materialize=True), exact=True))


def approx_subgroup_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate cut points for very large panels."""
    return _cutpoint_frame(spark, cutpoints(inputs.analysis_panel(spark, data_dir), exact=False))


def subgroup_conditions(cuts: dict) -> dict:
    """Facility-share halves and outer volume terciles (a row may be in several)."""
    return {**split_by_quantile("hosp_based", cuts["hosp_median"], cuts["hosp_median"],
                                HOSP_LOW, HOSP_HIGH),
            **split_by_quantile("log_volume", cuts["vol_t1"], cuts["vol_t2"], VOL_LOW, VOL_HIGH)}


def subgroup_labels(cuts: dict):
    """Array column of the facility-share and volume subgroups a row belongs to."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(label))
                                     for label, cond in subgroup_conditions(cuts).items()]))


def subgroup_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct providers per facility-share and volume subgroup."""
    panel = inputs.analysis_panel(spark, data_dir, materialize=True)
    cuts = cutpoints(panel)
    return (panel.select("npi", F.explode(subgroup_labels(cuts)).alias("group"))
            .groupBy("group").agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_distinct("npi").alias("n_npi")))
