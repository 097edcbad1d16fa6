"""Claims operators: denial flags, valid lines, the line-to-header join and the
provider-month and provider-year denial measures.

Scale notes.  Service lines are the largest table.  The plan shuffles them once,
on the claim-month key of the join.  Headers are first collapsed to one row per
claim-month (two flag bits) with a partial aggregate, so repeated headers never
cross the network twice and the flag side arrives already partitioned on the
join key.  The claim-level aggregate that follows groups by
(npi, year, month, clm_id): its shuffle key contains the claim, so a provider
holding a large share of all lines is spread over many tasks, and all lines of a
claim are combined map-side before that shuffle.  Provider-month and
provider-year totals are then plain sums with partial aggregation.  A claim-month
holding a very large share of lines is split by adaptive skew-join handling;
its flag side has at most one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from denialkit.functions.codes import DENIED_CODE, denial_flag, is_valid_provider, provider_id_kind
from denialkit.schemas import MONEY_SUM

CLAIM_MONTH_KEY = ["year", "month", "bene_id", "clm_id"]


def flag_denied_claims(headers: DataFrame, denied_code: str = DENIED_CODE) -> DataFrame:
    """Distinct (year, month, bene_id, clm_id, denied) over all headers.

    A claim whose headers disagree keeps two rows, one per flag.
    """
    return (headers
            .select("year", "month", "bene_id", "clm_id",
                    denial_flag("carr_clm_pmt_dnl_cd", denied_code).alias("denied"))
            .distinct())


def claim_flag_sets(headers: DataFrame, denied_code: str = DENIED_CODE) -> DataFrame:
    """One row per claim-month with the flags present among its headers.

    ``paid`` is 1 when some header has flag 0, ``denied`` is 1 when some header
    has flag 1.  This is the set of distinct flag rows of a claim-month, folded
    into one row so that the join below multiplies nothing but the lines.
    """
    flag = denial_flag("carr_clm_pmt_dnl_cd", denied_code)
    return (headers
            .groupBy(*CLAIM_MONTH_KEY)
            .agg(F.max(F.lit(1) - flag).alias("paid"), F.max(flag).alias("denied")))


def filter_valid_providers(lines: DataFrame) -> DataFrame:
    """Lines whose performing provider is usable (not null, blank or a placeholder)."""
    return lines.where(is_valid_provider("prf_physn_npi"))


def attach_claim_flag(valid_lines: DataFrame, flag_sets: DataFrame) -> DataFrame:
    """Each line with its claim-month's flags; lines without a header are dropped.

    ``copies`` is the number of distinct flags of the claim (1 or 2): a line of a
    claim with both a denied and a paid header counts twice, once per flag.
    """
    # A sort-merge join spills, so a large partition needs no more memory, and neither
    # side is broadcast, whatever the size estimates say.
    return (valid_lines
            .select(F.col("prf_physn_npi").alias("npi"), *CLAIM_MONTH_KEY, "line_sbmtd_chrg_amt")
            .join(flag_sets.hint("merge"), CLAIM_MONTH_KEY, "inner")
            .withColumn("copies", F.col("paid") + F.col("denied")))


def explode_flags(flagged: DataFrame) -> DataFrame:
    """One row per line and flag: the line-level form of ``attach_claim_flag``."""
    flags = F.array_compact(F.array(F.when(F.col("paid") == 1, F.lit(0)),
                                    F.when(F.col("denied") == 1, F.lit(1))))
    return (flagged
            .select("npi", "year", "month", "clm_id", "line_sbmtd_chrg_amt",
                    F.explode(flags).alias("denied")))


def claim_provider_totals(flagged: DataFrame) -> DataFrame:
    """Per (npi, year, month, clm_id): lines, denied lines and charges of the claim.

    Charge sums skip nulls and stay null when every charge is null.
    """
    charge = F.col("line_sbmtd_chrg_amt")
    return (flagged
            .groupBy("npi", "year", "month", "clm_id")
            .agg(F.sum("copies").alias("lines"),
                 F.sum("denied").alias("den_lines"),
                 F.sum(charge * F.col("copies")).alias("charge"),
                 F.sum(charge * F.col("denied")).alias("den_charge"),
                 F.max("denied").alias("any_denied")))


def _measures() -> list:
    return [
        F.count(F.lit(1)).alias("tot_claims"),
        F.sum("any_denied").cast("bigint").alias("den_claims"),
        F.sum("lines").cast("bigint").alias("tot_lines"),
        F.sum("den_lines").cast("bigint").alias("den_lines"),
        F.sum("charge").cast(MONEY_SUM).alias("sbmt_charge"),
        F.sum("den_charge").cast(MONEY_SUM).alias("den_charge"),
    ]


def monthly_denials(claim_rows: DataFrame) -> DataFrame:
    """Provider-month measures from claim-level rows.

    tot_claims counts distinct claims of the month, den_claims those with a
    denied header; a claim with lines from two providers counts for each.
    """
    return claim_rows.groupBy("npi", "year", "month").agg(*_measures())


def annual_denials(claim_rows: DataFrame) -> DataFrame:
    """Provider-year measures: the monthly measures summed over the months.

    Counting claim-level rows per (npi, year) equals summing each month's
    distinct claim count, because claim-level rows are keyed by month.
    """
    return claim_rows.groupBy("npi", "year").agg(*_measures())


def rollup_months(monthly: DataFrame) -> DataFrame:
    """Provider-year sums of provider-month measures (the final half of the build)."""
    return (monthly.groupBy("npi", "year")
            .agg(F.sum("tot_claims").cast("bigint").alias("tot_claims"),
                 F.sum("den_claims").cast("bigint").alias("den_claims"),
                 F.sum("tot_lines").cast("bigint").alias("tot_lines"),
                 F.sum("den_lines").cast("bigint").alias("den_lines"),
                 F.sum("sbmt_charge").cast(MONEY_SUM).alias("sbmt_charge"),
                 F.sum("den_charge").cast(MONEY_SUM).alias("den_charge")))


def add_denial_rates(panel: DataFrame) -> DataFrame:
    """den_rate_clm = den_claims/tot_claims and den_rate_line = den_lines/tot_lines."""
    return panel.withColumns({
        "den_rate_clm": F.try_divide(F.col("den_claims").cast("double"), F.col("tot_claims")),
        "den_rate_line": F.try_divide(F.col("den_lines").cast("double"), F.col("tot_lines")),
    })


def flagged_lines(headers: DataFrame, lines: DataFrame, denied_code: str = DENIED_CODE) -> DataFrame:
    """Valid lines joined to their claim-month flags (one row per line)."""
    return attach_claim_flag(filter_valid_providers(lines), claim_flag_sets(headers, denied_code))


def provider_id_kinds(lines: DataFrame) -> DataFrame:
    """Lines with an unusable provider identifier, tagged with its kind."""
    return (lines.withColumn("kind", provider_id_kind("prf_physn_npi"))
            .where(F.col("kind").isNotNull()))
