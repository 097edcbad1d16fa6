"""How much of the difference between areas is due to the area and how much to its providers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from denialkit.operators.changing_cohorts import cross_products, independent_columns

PARTS_SCHEMA = ("area string, linked_group string, movers long, gap double, area_part double, "
                "provider_part double, year_part double")
# A part is determined if less than this share of it lies where the rows say nothing.
UNDETERMINED = 1e-7


def _linked(areas: list[str], plain: np.ndarray, columns: np.ndarray) -> list[int]:
    """For each area, the first area that it is linked to through providers in both."""
    group = list(range(len(areas)))
    shared = columns.T @ np.abs(plain) @ columns > 1e-12
    for a, b in zip(*np.nonzero(shared)):
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def area_parts(rows: DataFrame) -> DataFrame:
    """Split each area's gap to the areas that it shares providers with into three parts.

    ``rows`` has one row per provider (``npi``) and year with ``area``, a rate ``y`` and a
    weight ``w``.  The rate is explained by provider, area and year effects (weighted least
    squares); a part is the area's mean effect minus its linked areas' mean effect.  Parts
    that the rows do not determine are null, such as the area's and the year's where everybody
    moved at the same time.  An area without links differs from nothing and has zeros.

    Provider effects are taken out in Spark; the driver gets one number per pair of
    (area, year), whatever the number of providers.  ``rows`` should be stored.
    """
    spark = rows.sparkSession
    rows = rows.where(F.col("y").isNotNull() & (F.col("w") > 0))
    state = F.struct("area", "year")
    states, cross, plain, moment, _, _ = cross_products(
        rows.select("npi", state.alias("state"), F.lit(0).alias("cluster"), "y", "w"))
    if not states:
        return spark.createDataFrame([], PARTS_SCHEMA)
    areas, years = sorted({s.area for s in states}), sorted({s.year for s in states})
    columns = np.array([[s.area == a for a in areas] + [s.year == y for y in years] for s in states], dtype=float)
    equal = columns.T @ plain @ columns
    kept, _ = independent_columns(equal)
    used = columns[:, kept]
    effects = np.zeros(columns.shape[1])
    if kept:
        weighted = used.T @ cross @ used
        scale = 1 / np.sqrt(np.diag(weighted))
        effects[kept] = scale * np.linalg.solve(weighted * np.outer(scale, scale), scale * (used.T @ moment))
    size, axes = np.linalg.eigh(equal)
    silent = axes[:, size <= 1e-10 * max(size[-1], 1.0)]

    def value(contrast: np.ndarray) -> float | None:
        lost = np.linalg.norm(contrast @ silent)
        return float(contrast @ effects) if lost <= UNDETERMINED * max(np.linalg.norm(contrast), 1e-3) else None

    totals = {(r.area, r.year): r for r in rows.groupBy("area", "year").agg(
        F.sum(F.col("w").cast("double")).alias("w"), F.sum(F.col("w") * F.col("y")).alias("wy")).collect()}
    weight = np.array([totals[s.area, s.year].w for s in states])
    outcome = np.array([totals[s.area, s.year].wy for s in states])
    movers = {r.area: r.movers for r in rows.groupBy("npi").agg(F.collect_set("area").alias("areas"))
              .where(F.size("areas") > 1).select(F.explode("areas").alias("area"))
              .groupBy("area").agg(F.count("*").alias("movers")).collect()}

    group = _linked(areas, plain, columns[:, :len(areas)])
    out = []
    for i, area in enumerate(areas):
        own = columns[:, i]
        linked = columns[:, [k for k, g in enumerate(group) if g == group[i]]].sum(axis=1)
        of_own, of_linked = own * weight / (own @ weight), linked * weight / (linked @ weight)
        if (own == linked).all():
            gap, parts = 0.0, [0.0, 0.0, 0.0]
        else:
            gap = own @ outcome / (own @ weight) - linked @ outcome / (linked @ weight)
            both = (of_own - of_linked) @ columns
            by_area, by_year = both.copy(), both.copy()
            by_area[len(areas):], by_year[:len(areas)] = 0, 0
            # Residuals sum to zero in each area, so the providers' part is what the others leave.
            rest = value(both)
            parts = [value(by_area), None if rest is None else float(gap - rest), value(by_year)]
        out.append((area, areas[group[i]], movers.get(area, 0), float(gap), *parts))
    return spark.createDataFrame(out, PARTS_SCHEMA)
