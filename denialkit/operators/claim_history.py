"""What happens after a claim or a visit: reversed decisions and returning patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from denialkit.functions.codes import denial_flag
from denialkit.operators.claims import CLAIM_MONTH_KEY
from denialkit.operators.order_stats import attach_quantiles, exact_quantiles
from denialkit.schemas import MONEY_SUM


def patient_visits(flagged: DataFrame) -> DataFrame:
    """Visits, one per patient, provider and month, with ``denied`` and ``returned``.

    ``flagged`` holds service lines with their claims' flags.  A visit is returned when the
    same patient sees the provider again 1 to 12 calendar months later.
    """
    month = F.col("year") * 12 + F.col("month")
    visits = (flagged.groupBy("bene_id", "npi", "year", "month").agg(F.max("denied").alias("denied"))
              .withColumn("at", month))
    later = F.lead("at").over(Window.partitionBy("bene_id", "npi").orderBy("at"))
    return visits.withColumn("returned", F.coalesce(later - F.col("at") <= 12, F.lit(False))).drop("at")


def return_rates(visits: DataFrame, last_year: int) -> DataFrame:
    """Visits and returns per service year and denial, without years after ``last_year``,
    whose patients have had less than 12 months to return."""
    return (visits.where(F.col("year") <= last_year).groupBy("year", "denied")
            .agg(F.count("*").alias("visits"), F.count_if("returned").alias("returned"))
            .withColumn("return_rate", F.col("returned") / F.col("visits")))


def claim_decisions(headers: DataFrame) -> DataFrame:
    """First and final payment decision of every claim, and days to the first change.

    Headers received at one instant that disagree count as denied there.
    """
    flags = headers.select(*CLAIM_MONTH_KEY, "rcvd_ts", denial_flag("carr_clm_pmt_dnl_cd").alias("denied"))
    first_at = F.min("rcvd_ts").over(Window.partitionBy(*CLAIM_MONTH_KEY))
    later = F.col("rcvd_ts") > F.col("first_at")
    claims = flags.withColumn("first_at", first_at).groupBy(*CLAIM_MONTH_KEY).agg(
        F.min("first_at").alias("first_at"),
        F.max(F.when(~later, F.col("denied"))).alias("first_denied"),
        F.max(F.struct("rcvd_ts", "denied"))["denied"].alias("final_denied"),
        F.min(F.when(later & (F.col("denied") == 0), F.col("rcvd_ts"))).alias("paid_at"),
        F.min(F.when(later & (F.col("denied") == 1), F.col("rcvd_ts"))).alias("denied_at"))
    changed = F.when(F.col("first_denied") == 1, F.col("paid_at")).otherwise(F.col("denied_at"))
    days = (F.unix_micros(changed) - F.unix_micros("first_at")) / F.lit(86_400_000_000.0)
    return claims.select(*CLAIM_MONTH_KEY, "first_denied", (F.col("first_denied") != F.col("final_denied")).alias("reversed"),
                         days.alias("days"))


def reversal_summary(decisions: DataFrame, lines: DataFrame) -> DataFrame:
    """Reversed claims per service year and first decision: share, median days and charges.

    ``decisions`` is read three times, so it should be stored.
    """
    by = ["year", "first_denied"]
    turned = decisions.where("reversed")
    counts = (decisions.groupBy(*by).agg(F.count("*").alias("claims"), F.count_if("reversed").alias("reversed"))
              .withColumn("reversal_rate", F.col("reversed") / F.col("claims")))
    charges = (lines.join(turned.select(*CLAIM_MONTH_KEY, "first_denied"), CLAIM_MONTH_KEY).groupBy(*by)
               .agg(F.sum("line_sbmtd_chrg_amt").cast(MONEY_SUM).alias("reversed_charge")))
    medians = exact_quantiles(turned, by, "days", [0.5], "type7", ["median_days"])
    return (attach_quantiles(counts, medians, by, ["median_days"]).join(charges, by, "left")
            .select(*by, "claims", "reversed", "reversal_rate", "median_days", "reversed_charge"))
