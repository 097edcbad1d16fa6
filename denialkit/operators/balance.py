"""Comparison of treated and never-treated providers before any change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from denialkit.operators.disclosure import MIN_CELL_PROVIDERS
from denialkit.operators.panel import NEVER_TREATED

GROUPS = ("treated", "never")


def baseline_balance(panel: DataFrame, variables: Sequence[str], least: int = MIN_CELL_PROVIDERS) -> DataFrame:
    """Means and spreads of both groups in each provider's first year with a ZIP.

    Treated providers count only if that year lies before their change.  ``std_diff`` is the
    difference of means over the root of the mean variance.  A group with fewer than
    ``least`` providers is masked, and with it the difference.  Every variable has a row.
    """
    first = (panel.where(F.col("zip5").isNotNull()).groupBy("npi")
             .agg(F.min_by(F.struct("year", "cohort", *variables), "year").alias("base")).select("base.*"))
    never = F.col("cohort") == NEVER_TREATED
    member = {"treated": ~never & (F.col("year") < F.col("cohort")), "never": never}
    sums = first.agg(*[f(F.when(member[g], F.col(v).cast("double"))).alias(f"{name}_{g}_{v}") for v in variables for g in GROUPS
                       for name, f in (("n", F.count), ("mean", F.avg), ("sd", F.stddev_samp))])
    # One row of sums becomes one row per variable.
    stacked = sums.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), *[F.when(F.col(f"n_{g}_{v}") >= least, F.col(f"{name}_{g}_{v}")).alias(f"{name}_{g}")
                                               for g in GROUPS for name in ("n", "mean", "sd")])
        for v in variables])).alias("row")).select("row.*")
    spread = F.sqrt((F.col("sd_treated") ** 2 + F.col("sd_never") ** 2) / 2)
    return stacked.withColumn("std_diff", F.try_divide(F.col("mean_treated") - F.col("mean_never"), spread))
