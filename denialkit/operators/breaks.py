"""The month in which a series of denial rates shifted most."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Gains this close count as equal; the earliest month wins.
TIE = 1e-6


def _log_likelihood(denied: Column, claims: Column) -> Column:
    """Log-likelihood of ``denied`` of ``claims`` at their own rate, where 0 * ln(0) is 0."""
    def term(n: Column) -> Column:
        return F.when(n > 0, n * F.log(n / claims)).otherwise(0.0)
    return term(denied.cast("double")) + term((claims - denied).cast("double"))


def greatest_shifts(months: DataFrame, series: Sequence[str]) -> DataFrame:
    """One row per series with the month that best splits it into two constant rates.

    ``months`` has ``year``, ``month``, ``claims`` and ``denied``, one row per series and
    month.  ``gain`` is the log-likelihood that two rates gain over one.  The split month
    belongs to the later part.  A series of one month has nulls.
    """
    every = Window.partitionBy(*series)
    before = every.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    sums = months.select(*series, "year", "month", *[
        F.sum(c).over(w).alias(f"{c}_{name}") for c in ("claims", "denied") for name, w in (("all", every), ("before", before))])
    after = {c: F.col(f"{c}_all") - F.col(f"{c}_before") for c in ("claims", "denied")}
    gain = (_log_likelihood(F.col("denied_before"), F.col("claims_before")) + _log_likelihood(after["denied"], after["claims"])
            - _log_likelihood(F.col("denied_all"), F.col("claims_all")))
    split = F.struct(F.col("year").alias("shift_year"), F.col("month").alias("shift_month"),
                     (F.col("denied_before") / F.col("claims_before")).alias("rate_before"),
                     (after["denied"] / after["claims"]).alias("rate_after"), gain.alias("gain"))
    # The first month has nothing before it and is no split.
    splits = sums.groupBy(*series).agg(F.max("claims_all").alias("claims"), F.sort_array(F.collect_list(
        F.when(F.col("claims_before").isNotNull(), split))).alias("splits"))
    highest = F.array_max(F.transform("splits", lambda s: s["gain"]))
    best = F.get(F.filter("splits", lambda s: s["gain"] >= highest - TIE), F.lit(0))
    return splits.withColumn("best", best).select(*series, "claims", "best.*")
