"""Generic row operators: first row per key, earliest value per unit,
stacking, ordered reports, quantile cut points and quantile splits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from denialkit.functions import quantiles as QT
from denialkit.operators.order_stats import exact_quantiles


def keep_first(df: DataFrame, keys: list[str], order_by: str, cols: list[str]) -> DataFrame:
    """The whole first row (``cols``) per key, by ascending ``order_by``.

    A ``min_by`` aggregate: it combines map-side, so a key holding many rows
    never gathers in one task, and unlike ``dropDuplicates`` the kept row is
    determined by the explicit order.
    """
    best = F.min_by(F.struct(*cols), order_by)
    return df.groupBy(*keys).agg(best.alias("_first")).select(*keys, *[f"_first.{c}" for c in cols])


def baseline_value(panel: DataFrame, unit: str, time: str, col: str,
                   value_name: str | None = None, time_name: str | None = None) -> DataFrame:
    """Each unit's value of ``col`` at its earliest period with a non-null value."""
    return (panel.where(F.col(col).isNotNull())
            .groupBy(unit)
            .agg(F.min(time).alias(time_name or time),
                 F.min_by(col, time).alias(value_name or col)))


def stack_tables(dfs: list[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def sort_rows(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Order a final report by several keys (Columns allow descending order)."""
    return df.orderBy(*keys)


def quantile_cutpoints(df: DataFrame, col: str, probs: list[float],
                       exact: bool = True, accuracy: int = 10_000) -> list[float | None]:
    """Quantiles of ``col`` over all rows, nulls ignored; only the values reach
    the driver.

    Exact values interpolate linearly between order statistics (ranked by a
    distributed sort); otherwise they are approximate values of the column.
    """
    if exact:
        row = exact_quantiles(df, [], col, probs, "type7").first()
        return [row[f"q{i}"] for i in range(len(probs))] if row else [None] * len(probs)
    got = df.agg(QT.approx(col, probs, accuracy).alias("q")).first()["q"]
    return list(got) if got is not None else [None] * len(probs)


def split_by_quantile(col: str, low_cut: float | None, high_cut: float | None,
                      low_label: str, high_label: str) -> dict[str, Column]:
    """Conditions of a low group (value <= low cut) and a high group (value > high cut).

    Nulls, and values between the cuts, fall in neither group.
    """
    value = F.col(col)
    return {low_label: value <= F.lit(low_cut).cast("double"),
            high_label: value > F.lit(high_cut).cast("double")}
