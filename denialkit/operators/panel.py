"""Analysis-panel operators: attributes, baseline geography, movers, moderators
and event timing.

Per-provider values (baseline ZIP, mover flag) are window aggregates over the
provider's own rows.  A provider has at most one row per year, so each window
partition is bounded by the number of years and the whole enrichment costs a
single shuffle on ``npi``; the crosswalk lookups are size-checked broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from denialkit.functions.codes import empty_as_null
from denialkit.operators.rows import baseline_value

# Cohort code of providers whose contractor never changed.
NEVER_TREATED = 10000

TREATMENT_COLS = ["ssastate", "state_abbr", "area", "first_treat_year", "ever_treated"]
ATTRIBUTE_COLS = ["zip5", "specialty", "pos_inpat", "pos_opd", "npi_unq_benes", "tin1_unq_benes"]


def clean_attributes(providers: DataFrame) -> DataFrame:
    """Provider-year attributes with an empty ZIP read as missing."""
    return providers.withColumn("zip5", empty_as_null("zip5"))


def attach_provider_attributes(panel: DataFrame, providers: DataFrame) -> DataFrame:
    """Left join of the provider-year attributes on (npi, year)."""
    return panel.join(clean_attributes(providers).select("npi", "year", *ATTRIBUTE_COLS),
                      ["npi", "year"], "left")


def baseline_zip(panel: DataFrame) -> DataFrame:
    """Per provider, the ZIP of the earliest year with a non-null ZIP, and that year."""
    return baseline_value(panel, "npi", "year", "zip5", time_name="base_year")


def lookup_baseline_treatment(baseline: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Treatment columns of each provider's baseline ZIP (null when unknown)."""
    return baseline.join(crosswalk.select("zip5", *TREATMENT_COLS),
                         "zip5", "left").select("npi", "zip5", *TREATMENT_COLS)


def lookup_yearly_area(panel: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Area of every provider-year that has a ZIP."""
    return (panel.where(F.col("zip5").isNotNull()).select("npi", "year", "zip5")
            .join(crosswalk.select("zip5", "area"), "zip5", "left")
            .select("npi", "year", "zip5", "area"))


def flag_movers(yearly_area: DataFrame, unit: str = "npi") -> DataFrame:
    """moved: the provider's rows show more than one distinct non-null area."""
    return (yearly_area.groupBy(unit)
            .agg(F.coalesce(F.min("area") != F.max("area"), F.lit(False)).alias("moved")))


def add_moderators(panel: DataFrame) -> DataFrame:
    """hosp_based = pos_inpat + pos_opd; log_volume and log_tin = ln(1 + count)."""
    return panel.withColumns({
        "hosp_based": F.col("pos_inpat") + F.col("pos_opd"),
        "log_volume": F.log1p(F.col("npi_unq_benes").cast("double")),
        "log_tin": F.log1p(F.col("tin1_unq_benes").cast("double")),
    })


def add_event_timing(panel: DataFrame, never: int = NEVER_TREATED) -> DataFrame:
    """cohort: the change year when treated and known; ``never`` when untreated or
    the year is unknown; null when the treated flag is unknown.  rel_year is
    year - cohort, null for never-treated and unknown cohorts."""
    treated, first = F.col("ever_treated"), F.col("first_treat_year")
    cohort = (F.when(first.isNull(), F.lit(never))
              .when(treated, first)
              .when(~treated, F.lit(never))
              .cast("int"))
    return (panel.withColumn("cohort", cohort)
            .withColumn("rel_year", F.when(F.col("cohort") != F.lit(never),
                                           F.col("year") - F.col("cohort")).cast("int")))


def drop_unplaced(panel: DataFrame) -> DataFrame:
    """Rows whose provider has a baseline contractor area."""
    return panel.where(F.col("area").isNotNull())


def attach_baseline_and_movers(panel: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Baseline treatment columns and the mover flag on every row of a provider.

    One window over the provider's rows gives the baseline ZIP (first non-null
    ZIP by year) and the distinct-area test of the mover flag; both crosswalk
    lookups are broadcast joins, so no per-provider table is joined back.
    """
    xw = crosswalk.select("zip5", *TREATMENT_COLS)
    yearly = (panel
              .join(xw.select(F.col("zip5").alias("_yzip"), F.col("area").alias("_yarea")),
                    F.col("zip5") == F.col("_yzip"), "left")
              .drop("_yzip"))
    w = (Window.partitionBy("npi").orderBy("year")
         .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    with_unit = yearly.withColumns({
        "_base_zip": F.first("zip5", ignorenulls=True).over(w),
        "moved": F.when(F.count("zip5").over(w) > 0,
                        F.coalesce(F.min("_yarea").over(w) != F.max("_yarea").over(w),
                                   F.lit(False))),
    }).drop("_yarea")
    base = xw.select(F.col("zip5").alias("_base_zip"), *TREATMENT_COLS)
    return with_unit.join(base, "_base_zip", "left").drop("_base_zip")
