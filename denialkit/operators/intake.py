"""Checks on the claim feeds: conflicting headers, orphan lines, unusable
providers, arrival lags and the quarantine of lines the panel cannot use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from denialkit.functions.codes import DENIED_CODE, denial_flag, is_valid_provider
from denialkit.operators.claims import CLAIM_MONTH_KEY, provider_id_kinds
from denialkit.operators.rows import stack_tables
from denialkit.schemas import MONEY_SUM


def conflicting_headers(headers: DataFrame, lines: DataFrame,
                        denied_code: str = DENIED_CODE) -> DataFrame:
    """Claim-months whose headers carry both flags, with header and line row counts."""
    flag = denial_flag("carr_clm_pmt_dnl_cd", denied_code)
    conflicts = (headers.groupBy(*CLAIM_MONTH_KEY)
                 .agg(F.count(F.lit(1)).alias("header_rows"),
                      F.min(flag).alias("_lo"), F.max(flag).alias("_hi"))
                 .where(F.col("_lo") != F.col("_hi"))
                 .drop("_lo", "_hi"))
    line_rows = (lines.select(*CLAIM_MONTH_KEY)
                 .join(conflicts.select(*CLAIM_MONTH_KEY), CLAIM_MONTH_KEY, "left_semi")
                 .groupBy(*CLAIM_MONTH_KEY).agg(F.count(F.lit(1)).alias("line_rows")))
    return (conflicts.join(line_rows, CLAIM_MONTH_KEY, "left")
            .select(*CLAIM_MONTH_KEY, "header_rows",
                    F.coalesce(F.col("line_rows"), F.lit(0)).cast("bigint").alias("line_rows")))


def tag_orphans(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines with ``orphan`` true when no header shares year, month, bene_id and clm_id."""
    keys = headers.select(*CLAIM_MONTH_KEY).distinct().withColumn("_hdr", F.lit(True))
    return (lines.join(keys, CLAIM_MONTH_KEY, "left")
            .withColumn("orphan", F.col("_hdr").isNull()).drop("_hdr"))


def orphan_summary(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per service year: lines, orphans, and orphans explained by another month
    (same beneficiary and claim) or another beneficiary (same month and claim).

    Only orphan lines take part in the two explaining joins.
    """
    tagged = tag_orphans(headers, lines.select(*CLAIM_MONTH_KEY, "line_sbmtd_chrg_amt"))
    totals = tagged.groupBy("year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("orphan")).alias("orphan_lines"),
        F.sum(F.when(F.col("orphan"), F.col("line_sbmtd_chrg_amt"))).cast(MONEY_SUM).alias("orphan_charge"))
    other_month = headers.select("bene_id", "clm_id").distinct().withColumn("_om", F.lit(True))
    other_bene = headers.select("year", "month", "clm_id").distinct().withColumn("_ob", F.lit(True))
    explained = (tagged.where(F.col("orphan"))
                 .join(other_month, ["bene_id", "clm_id"], "left")
                 .join(other_bene, ["year", "month", "clm_id"], "left")
                 .groupBy("year")
                 .agg(F.count_if(F.col("_om").isNotNull()).alias("orphan_other_month"),
                      F.count_if(F.col("_ob").isNotNull()).alias("orphan_other_bene")))
    return (totals.join(explained, "year", "left")
            .select("year", "lines", "orphan_lines",
                    F.coalesce("orphan_other_month", F.lit(0)).cast("bigint").alias("orphan_other_month"),
                    F.coalesce("orphan_other_bene", F.lit(0)).cast("bigint").alias("orphan_other_bene"),
                    "orphan_charge"))


def invalid_provider_counts(lines: DataFrame) -> DataFrame:
    """Lines and charges per service year and kind of unusable provider identifier."""
    return (provider_id_kinds(lines).groupBy("year", "kind")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("line_sbmtd_chrg_amt").cast(MONEY_SUM).alias("charge")))


def utc_date(ts: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def arrival_lag_months(year: str = "year", month: str = "month", ts: str = "rcvd_ts"):
    """Calendar months between the service month and the arrival month (UTC)."""
    day = utc_date(ts)
    return ((F.year(day) * 12 + F.month(day)) - (F.col(year) * 12 + F.col(month))).cast("int")


def stack_sources(named: list[tuple[str, DataFrame]], cols: list[str]) -> DataFrame:
    """Union of several tables' ``cols`` with a ``source`` label column."""
    return stack_tables([df.select(F.lit(label).alias("source"), *cols) for label, df in named])


def late_arrival_profile(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows per (source, service year, lag in months) and the cumulative share.

    The cumulative window runs over the already aggregated lag counts of one
    source-year, a few hundred rows at most.
    """
    from pyspark.sql import Window
    stacked = stack_sources([("claim_headers", headers), ("claim_lines", lines)],
                            ["year", arrival_lag_months().alias("lag_months")])
    counts = stacked.groupBy("source", "year", "lag_months").agg(F.count(F.lit(1)).alias("rows"))
    w_cum = (Window.partitionBy("source", "year").orderBy("lag_months")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_all = Window.partitionBy("source", "year")
    return counts.withColumn(
        "cum_share", F.sum("rows").over(w_cum).cast("double") / F.sum("rows").over(w_all))


def rows_per_month(named: list[tuple[str, DataFrame]]) -> DataFrame:
    """Rows per source, service year and month."""
    return (stack_sources(named, ["year", "month"])
            .groupBy("source", "year", "month").agg(F.count(F.lit(1)).alias("row_count")))


def quarantine_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per rejected line and reason ('invalid_provider', 'no_header')."""
    cols = ["bene_id", "clm_id", "line_num", "prf_physn_npi", "year", "month"]
    tagged = tag_orphans(headers, lines.select(*cols))
    reasons = F.array_compact(F.array(
        F.when(~is_valid_provider("prf_physn_npi"), F.lit("invalid_provider")),
        F.when(F.col("orphan"), F.lit("no_header"))))
    return (tagged.where(~is_valid_provider("prf_physn_npi") | F.col("orphan"))
            .select(*cols, F.explode(reasons).alias("reason")))


def daily_intake(named: list[tuple[str, DataFrame]], late_months: int = 4) -> DataFrame:
    """Records per source and UTC arrival day, and those arriving at least
    ``late_months`` calendar months after their service month."""
    stacked = stack_sources(named, ["year", "month", "rcvd_ts"])
    return (stacked.groupBy("source", F.to_date("rcvd_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(arrival_lag_months() >= late_months).alias("late_rows")))
