"""Event-study jobs: the main fit, the no-mover refit, subgroup fits and their
exports.  Fits requested together share every pass over the panel.

With ``panel_path`` a job reads the analysis panel stored there (Parquet) and no claims;
without it the panel is built from the tables in ``data_dir``."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from denialkit.functions.codes import normalized_label
from denialkit.jobs import inputs
from denialkit.jobs.panel import cutpoints, placed_by_year, subgroup_conditions
from denialkit.operators import estimation as E
from denialkit.operators.changing_cohorts import fit_changing_cohorts
from denialkit.operators.disclosure import mask_small_cells
from denialkit.operators.panel import add_event_timing
from denialkit.operators.rows import quantile_cutpoints, split_by_quantile
from denialkit.session import cut_lineage, new_work_dir
from denialkit.sources.csv_io import write_csv

log = logging.getLogger("denialkit")

MAIN = "Main"
NO_MOVERS = "No movers"
SIZE_LOW, SIZE_HIGH = "practice size: low tercile", "practice size: high tercile"
GROUP_SCHEMA = "group string, att double, se double, n_npi bigint"


def no_mover_condition() -> Column:
    return F.col("moved") == F.lit(False)


def fit_samples(panel: DataFrame, fits: dict[str, Column | None]) -> E.EventStudy:
    """Fit the labelled samples of ``panel`` together."""
    return E.fit_event_studies(E.label_fits(panel, fits))


def _main(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> E.FitResult:
    panel = inputs.study_panel(spark, data_dir, panel_path)
    return fit_samples(panel, {MAIN: None}).fits.get(MAIN, E.empty_fit(MAIN))


def event_study_design(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """Estimation sample of the main fit with cohort, relative year and cell flag."""
    panel = inputs.study_panel(spark, data_dir, panel_path)
    design = E.event_design(E.label_fits(panel, {MAIN: None})).df
    return design.select("npi", "year", "cohort", "rel_year", "in_cell", "y", "w",
                         F.col("cluster").cast("int").alias("cluster"))


def absorbed_outcome(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """Denial rate net of claim-weighted provider and year effects (main sample)."""
    panel = inputs.study_panel(spark, data_dir, panel_path)
    study = fit_samples(panel, {MAIN: None})
    return study.residuals.select("npi", "year", "y_within")


def cohort_relative_year_effects(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """Effect, clustered SE, claim weight and rows of each (cohort, relative year) cell."""
    return E.cells_frame(spark, _main(spark, data_dir, panel_path))


def dynamic_event_effects(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """Claim-weighted effect per relative year with clustered SE, t and p."""
    return E.dynamic_frame(spark, _main(spark, data_dir, panel_path))


def overall_att(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """Overall effect on the treated (relative years >= 0) of the main fit."""
    return E.att_frame(spark, _main(spark, data_dir, panel_path))


def clustered_covariance(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """State-clustered covariance of the identified cell effects."""
    return E.covariance_frame(spark, _main(spark, data_dir, panel_path))


def event_study_curve(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """Estimates with 95% bounds per relative year, the reference year at zero."""
    return E.curve_frame(spark, _main(spark, data_dir, panel_path))


def pretrend_joint_test(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """Joint test that all pre-change cell effects of the main fit are zero.

    A clustered Wald F test with G-1 denominator degrees of freedom; a small
    p-value flags diverging trends before the contractor change.
    """
    return E.pretrend_frame(spark, _main(spark, data_dir, panel_path))


def _main_and_no_movers(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> tuple[E.FitResult, E.FitResult]:
    panel = inputs.study_panel(spark, data_dir, panel_path)
    study = fit_samples(panel, {MAIN: None, NO_MOVERS: no_mover_condition()})
    return (study.fits.get(MAIN, E.empty_fit(MAIN)),
            study.fits.get(NO_MOVERS, E.empty_fit(NO_MOVERS)))


def no_mover_event_study(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """Relative-year and overall terms of the refit without movers."""
    panel = inputs.study_panel(spark, data_dir, panel_path)
    study = fit_samples(panel, {NO_MOVERS: no_mover_condition()})
    return E.terms_frame(spark, study.fits.get(NO_MOVERS, E.empty_fit(NO_MOVERS)))


def fit_statistics(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """Observations, fixed-effect levels, RMSE and R-squared measures of both fits.

    rmse is the claim-weighted root mean squared residual; r2 and adj_r2 are
    weighted and count provider and year effects and cells as parameters;
    within_r2 compares with the provider-and-year-effects-only fit.
    """
    main, nomove = _main_and_no_movers(spark, data_dir, panel_path)
    return E.statistics_frame(spark, [(MAIN, main), (NO_MOVERS, nomove)])


def model_comparison_table(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """Main and no-mover relative-year coefficients side by side."""
    main, nomove = _main_and_no_movers(spark, data_dir, panel_path)
    return E.comparison_frame(spark, main, nomove)


def group_att(spark: SparkSession, panel: DataFrame, labeled: DataFrame,
              groups: list[str] | None = None) -> DataFrame:
    """ATT, SE and distinct providers (before the fit drops rows) of each group.

    ``groups`` lists the groups to report (also those without rows); by default
    every label present in ``labeled``.
    """
    n_npi = {r["fit"]: r["n"] for r in
             labeled.groupBy("fit").agg(F.countDistinct("npi").alias("n")).collect()}
    study = E.fit_event_studies(labeled)
    groups = sorted(n_npi) if groups is None else groups
    rows = []
    for g in groups:
        fit = study.fits.get(g, E.empty_fit(g))
        est, se, _, _ = fit.att()
        rows.append((g, est, se, int(n_npi.get(g, 0))))
    return spark.createDataFrame(rows, GROUP_SCHEMA)


def subgroup_att(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """ATT within facility-share halves and outer volume terciles, each fitted alone."""
    panel = inputs.study_panel(spark, data_dir, panel_path)
    conds = subgroup_conditions(cutpoints(panel))
    return group_att(spark, panel, E.label_fits(panel, conds), list(conds))


def masked_subgroup_export(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """Subgroup effects with groups of fewer than 11 providers masked."""
    res = subgroup_att(spark, data_dir, panel_path)
    return mask_small_cells(res, "n_npi", ["att", "se", "n_npi"]).select(
        "group", "masked", "att", "se", "n_npi")


def specialty_subgroup_att(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """ATT per provider specialty (trimmed, upper-cased), each fitted alone."""
    panel = inputs.study_panel(spark, data_dir, panel_path)
    labeled = (panel.withColumn("fit", normalized_label("specialty"))
               .where(F.col("fit").isNotNull()))
    return group_att(spark, panel, labeled)


def practice_size_subgroup_att(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """ATT within the lowest and highest practice-size (log_tin) terciles."""
    panel = inputs.study_panel(spark, data_dir, panel_path)
    t1, t2 = quantile_cutpoints(panel, "log_tin", [1 / 3, 2 / 3])
    conds = split_by_quantile("log_tin", t1, t2, SIZE_LOW, SIZE_HIGH)
    return group_att(spark, panel, E.label_fits(panel, conds), list(conds))


def run_study(spark: SparkSession, data_dir: str | None, out_dir: str,
              panel_path: str | None = None) -> DataFrame:
    """All six fits in one set of passes: main, no movers and four subgroups.

    Writes dynamic effects, ATTs (with subgroup provider counts) and the model
    table as CSV under ``out_dir``; returns every term of every fit.
    """
    panel = inputs.study_panel(spark, data_dir, panel_path)
    conds = {MAIN: None, NO_MOVERS: no_mover_condition(), **subgroup_conditions(cutpoints(panel))}
    labeled = E.label_fits(panel, conds)
    study = E.fit_event_studies(labeled)
    n_npi = {r["fit"]: r["n"] for r in
             labeled.groupBy("fit").agg(F.countDistinct("npi").alias("n")).collect()}
    rows = []
    for name in conds:
        fit = study.fits.get(name, E.empty_fit(name))
        for k, est, se, t, p in fit.dynamic():
            rows.append((name, str(k), est, se, t, p, int(n_npi.get(name, 0))))
        rows.append((name, "ATT", *fit.att(), int(n_npi.get(name, 0))))
    result = spark.createDataFrame(
        rows, "model string, term string, estimate double, se double, t_value double, "
              "p_value double, n_npi bigint")
    main = study.fits.get(MAIN, E.empty_fit(MAIN))
    nomove = study.fits.get(NO_MOVERS, E.empty_fit(NO_MOVERS))
    write_csv(E.dynamic_frame(spark, main), f"{out_dir}/dynamic_effects", null_value="")
    write_csv(E.comparison_frame(spark, main, nomove), f"{out_dir}/model_table", null_value="")
    write_csv(result.where(F.col("term") == "ATT"), f"{out_dir}/att", null_value="")
    log.info("wrote event-study exports to %s", out_dir)
    return result


def run_event_study(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """Fit and export the main, no-mover and subgroup event studies."""
    return run_study(spark, data_dir, new_work_dir(spark, "event_study"), panel_path)


def event_study_from_stored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the analysis panel once and fit every model from that store alone.

    Relative-year terms of the main and no-mover fits, and the overall term of all."""
    path = new_work_dir(spark, "stored_panel")
    inputs.analysis_panel(spark, data_dir).write.parquet(path)
    terms = run_study(spark, None, new_work_dir(spark, "event_study"), path)
    return (terms.where((F.col("term") == "ATT") | F.col("model").isin(MAIN, NO_MOVERS))
            .select("model", "term", "estimate", "se", "n_npi"))


def cohort_weight_shares(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """Share of each cohort in the claim weight of each relative year of the main fit."""
    fit = _main(spark, data_dir, panel_path)
    cells = [fit.cells[i] for i in fit.identified]
    total: dict[int, int] = {}
    for c in cells:
        total[c.rel_year] = total.get(c.rel_year, 0) + c.weight
    return spark.createDataFrame([(c.cohort, c.rel_year, c.weight, c.weight / total[c.rel_year]) for c in cells],
                                 "cohort int, rel_year int, weight bigint, share double")


def leave_one_state_out_att(spark: SparkSession, data_dir: str | None, panel_path: str | None = None) -> DataFrame:
    """Overall effect refitted without each state in turn; all refits share one pass."""
    panel = inputs.study_panel(spark, data_dir, panel_path)
    rows = []
    for state, fit in E.fit_without_each_cluster(panel).items():
        est, se, _, _ = fit.att()
        rows.append((int(state), est, se, fit.n_obs, fit.n_units))
    return spark.createDataFrame(rows, "left_out_state int, att double, se double, n_obs bigint, n_npi bigint")


def time_varying_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dynamic effects and overall effect when each provider-year counts where it practised that
    year, so that a provider who moves can change its cohort.  Shows how much the main
    result owes to fixing providers at their first ZIP."""
    placed = add_event_timing(placed_by_year(spark, data_dir))
    panel = cut_lineage(placed.select("npi", "year", "den_rate_clm", "tot_claims", "cohort", "ssastate"), "placed_by_year")
    return E.terms_frame(spark, fit_changing_cohorts(panel))
