"""Data-quality checks, labelled counts and distribution profiles.

Every check returns a DataFrame; callers decide whether a hit stops the run
(see ``require_empty``).  Each is a single aggregate or a grouped aggregate, so
only a handful of result rows ever reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from denialkit.functions import quantiles as Q
from denialkit.operators.order_stats import attach_quantiles, exact_quantiles
from denialkit.operators.rows import stack_tables
from denialkit.session import new_work_dir

log = logging.getLogger("denialkit")


class DataCheckFailed(RuntimeError):
    """A blocking data check found offending rows."""


def duplicate_keys(df: DataFrame, keys: list[str], source: str | None = None) -> DataFrame:
    """Keys occurring more than once, with their row count (``rows``)."""
    out = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
           .where(F.col("rows") > 1))
    if source is not None:
        out = out.select(F.lit(source).alias("source"), *keys, "rows")
    return out


def require_empty(check: DataFrame, message: str) -> None:
    """Raise ``DataCheckFailed`` when the check returned any row.  All rows are stored,
    and the message states their number and the table."""
    if not check.isEmpty():
        path = new_work_dir(check.sparkSession, "failed_check")
        check.write.parquet(path)
        raise DataCheckFailed(f"{message}: {check.sparkSession.read.parquet(path).count()} rows, listed in {path}")


def row_count(df: DataFrame, label: str, label_col: str = "label") -> DataFrame:
    """One row (label, row_count)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(label).alias(label_col), "row_count")


def row_counts(named: list[tuple[str, DataFrame]], label_col: str = "label") -> DataFrame:
    """Labelled row counts of several tables stacked into one DataFrame."""
    return stack_tables([row_count(df, label, label_col) for label, df in named])


def log_rows(df: DataFrame, title: str) -> None:
    """Write all rows of a report to the package log."""
    rows = df.collect()
    log.info("%s\n%s", title, "\n".join(str(r.asDict()) for r in rows))


def frequency_table(df: DataFrame, cols: list[str], count_col: str = "rows") -> DataFrame:
    """Row count per distinct key, nulls forming their own group."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def unmatched_counts(df: DataFrame, total_col: str, checks: dict[str, str]) -> DataFrame:
    """One row: total rows and, per output name, rows where the column is null."""
    return df.agg(F.count(F.lit(1)).alias(total_col),
                  *[F.count_if(F.col(c).isNull()).alias(name) for name, c in checks.items()])


def match_rate(df: DataFrame, col: str) -> DataFrame:
    """rows, matched (non-null ``col``) and pct = 100*matched/rows."""
    return (df.agg(F.count(F.lit(1)).alias("rows"), F.count(col).alias("matched"))
            .withColumn("pct", F.try_divide(F.col("matched") * F.lit(100.0), F.col("rows"))))


def attrition(df: DataFrame, keep: str) -> DataFrame:
    """Rows before, dropped (``keep`` not true), percent dropped and rows left."""
    kept = F.coalesce(F.col(keep), F.lit(False))
    return (df.agg(F.count(F.lit(1)).alias("rows_before"),
                   F.count_if(~kept).alias("rows_dropped"))
            .withColumn("pct_dropped", F.try_divide(F.col("rows_dropped") * F.lit(100.0),
                                                    F.col("rows_before")))
            .withColumn("rows_left", F.col("rows_before") - F.col("rows_dropped")))


def long_values(df: DataFrame, by: list[str], variables: list[str]) -> DataFrame:
    """Unpivot ``variables`` into (by..., variable, value double)."""
    return (df.select(*by, *[F.col(v).cast("double").alias(v) for v in variables])
            .unpivot(by, variables, "variable", "value"))


def profile_by_group(df: DataFrame, by: list[str], variables: list[str],
                     probs=(0.1, 0.5, 0.9), exact: bool = True,
                     accuracy: int = 10_000) -> DataFrame:
    """Per group and variable: n, nmiss, mean, min, percentiles and max.

    Exact percentiles follow the empirical distribution with averaging at
    jumps and are ranked by a distributed sort (no group is gathered in one
    task); ``exact=False`` uses approximate percentiles instead.
    """
    longf = long_values(df, by, variables)
    v = F.col("value")
    names = [f"p{int(round(p * 100))}" for p in probs]
    stats = [F.count(v).alias("n"), F.count_if(v.isNull()).alias("nmiss"),
             F.avg(v).alias("mean"), F.min(v).alias("min")]
    keys = [*by, "variable"]
    if exact:
        base = longf.groupBy(*keys).agg(*stats, F.max(v).alias("max"))
        q = exact_quantiles(longf, keys, "value", list(probs), "type2", names)
        return (attach_quantiles(base, q, keys, names)
                .select(*keys, "n", "nmiss", "mean", "min", *names, "max"))
    arr = Q.approx("value", list(probs), accuracy)
    return (longf.groupBy(*keys).agg(*stats, arr.alias("_q"), F.max(v).alias("max"))
            .select(*keys, "n", "nmiss", "mean", "min",
                    *[F.col("_q")[i].alias(name) for i, name in enumerate(names)], "max"))


def summarize_column(df: DataFrame, col: str) -> DataFrame:
    """min, quartiles (linear interpolation), mean, max and missing count."""
    c = F.col(col).cast("double")
    names = ["q1", "median", "q3"]
    base = df.agg(F.min(c).alias("min"), F.avg(c).alias("mean"),
                  F.max(c).alias("max"), F.count_if(c.isNull()).alias("n_missing"))
    q = exact_quantiles(df, [], col, [0.25, 0.5, 0.75], "type7", names)
    return (attach_quantiles(base, q, [], names)
            .select("min", "q1", "median", "mean", "q3", "max", "n_missing"))


def yearly_coverage(panel: DataFrame, unit: str = "npi", time: str = "year") -> DataFrame:
    """Rows and distinct units per period."""
    return panel.groupBy(time).agg(F.count(F.lit(1)).alias("rows"),
                                   F.countDistinct(unit).alias("providers"))


def mover_summary(panel: DataFrame, unit: str = "npi", flag: str = "moved") -> DataFrame:
    """Distinct units flagged as movers, and all distinct units."""
    return panel.agg(F.countDistinct(F.when(F.col(flag), F.col(unit))).alias("movers"),
                     F.countDistinct(unit).alias("providers"))
