"""Jobs on what goes with denials and what follows them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from denialkit.jobs import inputs
from denialkit.jobs.panel import placed_by_year
from denialkit.operators import claim_history as H
from denialkit.operators import claims as C
from denialkit.operators.area_parts import area_parts
from denialkit.operators.balance import baseline_balance
from denialkit.operators.breaks import greatest_shifts
from denialkit.operators.logit import fit_logit
from denialkit.operators.prediction import predict_denials
from denialkit.operators.publication import publish_with_totals
from denialkit.plans import denial_panel as P
from denialkit.session import cut_lineage
from denialkit.sources.tables import read_claims

BALANCE_VARIABLES = ["den_rate_clm", "tot_claims", "hosp_based", "log_volume", "log_tin"]


def baseline_balance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How treated and never-treated providers differed before the contractor change."""
    return baseline_balance(inputs.analysis_panel(spark, data_dir), BALANCE_VARIABLES)


def provider_denial_determinants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds that a claim is denied by facility share, patient volume and practice size."""
    predictors = ["hosp_based", "log_volume", "log_tin"]
    sample = (inputs.analysis_panel(spark, data_dir).where("tot_claims > 0").dropna(subset=[*predictors, "ssastate"])
              .select("year", "ssastate", "den_claims", "tot_claims", *predictors))
    return fit_logit(cut_lineage(sample, "determinants"), "den_claims", "tot_claims", predictors)


def provider_exit_after_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds that a year is a provider's last one, by the share of claims denied in it.

    The last year of the panel is left out, since nobody can be seen to stay after it."""
    last = F.max("year").over(Window.partitionBy("npi"))
    panel = inputs.analysis_panel(spark, data_dir).withColumn("exit", (F.col("year") == last).cast("int"))
    sample = (panel.where((F.col("year") < P.LAST_YEAR) & F.col("den_rate_clm").isNotNull())
              .select("year", "ssastate", "exit", F.lit(1).alias("one"), "den_rate_clm", F.log1p("tot_claims").alias("log_claims")))
    sample = cut_lineage(sample, "exits")
    mixed = [r.year for r in sample.groupBy("year").agg(F.min("exit").alias("lo"), F.max("exit").alias("hi"))
             .where("lo < hi").collect()]
    return fit_logit(sample.where(F.col("year").isin(mixed)), "exit", "one", ["den_rate_clm", "log_claims"])


def patient_return_after_denial(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often patients see the same provider again within a year, by denial of the visit."""
    headers, lines = read_claims(spark, data_dir, P.FIRST_YEAR, P.LAST_YEAR)
    return H.return_rates(H.patient_visits(C.flagged_lines(headers, lines)), P.LAST_YEAR - 1)


def denial_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, how late and over how much money a first payment decision is reversed."""
    headers, lines = read_claims(spark, data_dir)
    return H.reversal_summary(cut_lineage(H.claim_decisions(headers), "decisions"), lines)


def area_provider_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each area's denial rate is the area's and how much its providers'."""
    rows = placed_by_year(spark, data_dir).select("npi", "year", "area", F.col("den_rate_clm").alias("y"),
                                                  F.col("tot_claims").alias("w"))
    return area_parts(cut_lineage(rows, "placed_rows"))


def denial_shift_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month in which each state's denial rate shifted most, beside its contractor change."""
    series = ["ssastate", "area", "first_treat_year"]
    placed = inputs.analysis_panel(spark, data_dir).select("npi", *series).distinct()
    headers, lines = read_claims(spark, data_dir, P.FIRST_YEAR, P.LAST_YEAR)
    months = (P.monthly_provider_denials(headers, lines).join(placed, "npi").groupBy(*series, "year", "month")
              .agg(F.sum("tot_claims").alias("claims"), F.sum("den_claims").alias("denied")))
    return greatest_shifts(months, series).select(*series, "claims", "shift_year", "shift_month", "rate_before",
                                                  "rate_after", "gain")


def publish_denial_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denial rates by year, state and specialty with totals, safe to publish."""
    name = F.upper(F.trim("specialty"))
    cells = (inputs.analysis_panel(spark, data_dir)
             .withColumn("specialty", F.when(name != "", name).otherwise("UNKNOWN"))
             .groupBy("year", "ssastate", "specialty")
             .agg(F.count("*").alias("providers"), F.sum("tot_claims").alias("tot_claims"), F.sum("den_claims").alias("den_claims")))
    shown = publish_with_totals(cut_lineage(cells, "cells"), "year", "ssastate", "specialty", "providers",
                                ["tot_claims", "den_claims"])
    return shown.withColumn("den_rate", F.col("den_claims") / F.col("tot_claims"))


def predict_claim_denials(spark: SparkSession, data_dir: str, year: int = P.LAST_YEAR) -> DataFrame:
    """Expected and actual denial of each claim of ``year``, from what was known when it began."""
    headers, lines = read_claims(spark, data_dir)
    known = (F.col("year") < year) & (F.col("rcvd_ts") < F.make_timestamp(
        F.lit(year), *[F.lit(x) for x in (1, 1, 0, 0, 0)], F.lit("UTC")))
    return predict_denials(headers.where(known), lines.where(known), headers.where(F.col("year") == year),
                           lines.where(F.col("year") == year))
