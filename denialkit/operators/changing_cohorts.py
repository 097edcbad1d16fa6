"""Event study for units whose treatment cohort or cluster may change over time.

The model is that of ``estimation``: unit effects, year effects and one effect per cell
(cohort, relative year), weighted least squares, cluster-robust errors.  There, each unit
stays in one cohort, so the fit separates by cohort.  Here it doesn't, so all effects are
solved together:

1. Spark, per unit: its rows (one per year), its total weight and mean outcome.
2. Spark, per pair of states, a state being a year inside or outside a cell: the sum over
   units of both rows' weights over the unit's weight.  With the states' totals this is
   the whole cross-product matrix after unit effects are taken out.
3. Driver: drop columns that depend on earlier ones, solve the rest.
4. Spark, per cluster and state: sums of weighted residuals, again without unit effects.
5. Driver: covariance and averages of the cells.

The driver holds (years x cohorts)^2 numbers, whatever the number of units.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from denialkit.operators.estimation import Cell, FitResult, Spec, empty_fit, event_design, label_fits

# A column is dependent when less than this share of it is left beside the others.
DEPENDENT = 1e-10
# Share of a dependent column that moves a coefficient; beyond it the cell is not determined.
SHARED = 1e-6
# A state's number is its cohort (0 outside all cells) times this, plus the year.
YEARS = 10_000


def _units(design: DataFrame) -> DataFrame:
    """One row per unit with its rows as an array, total weight and mean outcome and fit."""
    w = F.col("w").cast("double")
    return design.groupBy("npi").agg(
        F.collect_list(F.struct("state", "cluster", w.alias("w"), "y", "fitted")).alias("rows"), F.sum(w).alias("total"),
        (F.sum(w * F.col("y")) / F.sum(w)).alias("mean_y"), (F.sum(w * F.col("fitted")) / F.sum(w)).alias("mean_fit"))


def _pairs(units: DataFrame) -> DataFrame:
    """All pairs of a unit's rows; a unit has at most one row a year."""
    first = units.select("*", F.posexplode("rows").alias("i", "a"))
    return first.select("total", "mean_y", "mean_fit", "i", "a", F.size("rows").alias("n"), F.posexplode("rows").alias("j", "b"))


def cross_products(design: DataFrame) -> tuple[list, np.ndarray, np.ndarray, np.ndarray, int, int]:
    """Sums over all units, after unit effects are taken out, for each pair of states.

    ``design`` has a row per unit (``npi``) and year with ``state``, ``cluster``, outcome ``y``
    and weight ``w``.  Returns the states in order, the cross-products of their columns with
    the rows' weights and with equal weights, the weighted products with the outcome, and
    the numbers of units and rows.
    """
    pairs = _pairs(_units(design.withColumn("fitted", F.lit(0.0))))
    same = F.col("i") == F.col("j")
    a, b = F.col("a"), F.col("b")
    sums = pairs.groupBy(a["state"].alias("s"), b["state"].alias("t")).agg(
        F.sum(F.when(same, a["w"]).otherwise(0.0) - a["w"] * b["w"] / F.col("total")).alias("cross"),
        F.sum(F.when(same, F.lit(1.0)).otherwise(0.0) - 1 / F.col("n")).alias("plain"),
        F.sum(F.when(same, a["w"] * (a["y"] - F.col("mean_y"))).otherwise(0.0)).alias("moment"),
        F.sum(F.when(same, 1 / F.col("n")).otherwise(0.0)).alias("units"), F.count_if(same).alias("rows")).collect()

    states = sorted({r.s for r in sums})
    place = {s: i for i, s in enumerate(states)}
    cross, plain = np.zeros((len(states),) * 2), np.zeros((len(states),) * 2)
    moment = np.zeros(len(states))
    for r in sums:
        cross[place[r.s], place[r.t]], plain[place[r.s], place[r.t]] = r.cross, r.plain
        moment[place[r.s]] += r.moment
    return states, cross, plain, moment, round(sum(r.units for r in sums)), sum(r.rows for r in sums)


def independent_columns(cross: np.ndarray, dependent: float = DEPENDENT) -> tuple[list[int], np.ndarray]:
    """Columns that earlier ones don't determine, and which of all coefficients are unique.

    ``cross`` is the matrix of cross-products of the columns.
    """
    kept: list[int] = []
    unique = np.ones(len(cross), dtype=bool)
    for j in range(len(cross)):
        if cross[j, j] <= 0:
            unique[j] = False
            continue
        scale = np.sqrt(np.diag(cross)[kept])
        of_kept = np.linalg.solve(cross[np.ix_(kept, kept)] / np.outer(scale, scale), cross[kept, j] / scale) / scale
        if cross[j, j] - cross[j, kept] @ of_kept > dependent * cross[j, j]:
            kept.append(j)
        else:
            unique[j] = False
            unique[np.array(kept, dtype=int)[np.abs(of_kept) > SHARED]] = False
    return kept, unique


def fit_changing_cohorts(panel: DataFrame, spec: Spec = Spec(), name: str = "Main") -> FitResult:
    """Fit the event study on ``panel``, where cohort and cluster belong to the row.

    The sample is that of ``estimation.event_design``.  Cells that the sample doesn't
    determine uniquely have no effect and are left out of averages.  The small-sample
    factor counts all independent coefficients, unit and year effects included.
    ``panel`` is read three times, so it should be stored.
    """
    found = event_design(label_fits(panel, {name: None}), spec)
    if not found.years:
        return empty_fit(name)
    state = F.when(F.col("in_cell"), F.col("cohort")).otherwise(F.lit(0)) * YEARS + F.col("year")
    design = found.df.select("npi", "cluster", "y", "w", state.alias("state"))

    states, cross, plain, moment, n_units, n_rows = cross_products(design)
    place = {s: i for i, s in enumerate(states)}

    cells = [Cell(c, y - c, int(weight), int(rows)) for (c, y), (rows, weight) in sorted(found.cells[name].items())
             if c != spec.never and y - c != -1]
    years = sorted({s % YEARS for s in states})
    columns = np.array([[s % YEARS == y for y in years] + [s == c.cohort * YEARS + c.cohort + c.rel_year for c in cells]
                        for s in states], dtype=float)
    # Which effects are unique depends on the rows alone; equal weights round best.
    kept, unique = independent_columns(columns.T @ plain @ columns)
    used = columns[:, kept]
    scale = 1 / np.sqrt(np.maximum(np.diag(used.T @ cross @ used), 1e-300))
    inverse = np.linalg.inv(used.T @ cross @ used * np.outer(scale, scale)) * np.outer(scale, scale)
    effects = inverse @ used.T @ moment

    fits = panel.sparkSession.createDataFrame([(s, float(f)) for s, f in zip(states, used @ effects)], "state int, fitted double")
    same = F.col("i") == F.col("j")
    a, b = F.col("a"), F.col("b")
    residual = a["y"] - F.col("mean_y") - (a["fitted"] - F.col("mean_fit"))
    share = F.when(same, F.lit(1.0)).otherwise(0.0) - b["w"] / F.col("total")
    scores = (_pairs(_units(design.join(F.broadcast(fits), "state")))
              .groupBy(a["cluster"].alias("cluster"), b["state"].alias("state"))
              .agg(F.sum(a["w"] * residual * share).alias("score")).collect())
    clusters = sorted({r.cluster for r in scores})
    by_cluster = np.zeros((len(clusters), len(states)))
    for r in scores:
        by_cluster[clusters.index(r.cluster), place[r.state]] = r.score
    influence = by_cluster @ used @ inverse
    n_clusters, n_effects = len(clusters), n_units + len(kept)
    factor = (n_clusters / (n_clusters - 1) * (n_rows - 1) / (n_rows - n_effects)
              if n_clusters > 1 and n_rows > n_effects else float("nan"))
    covariance = factor * influence.T @ influence

    at = [(i, kept.index(len(years) + i)) for i in range(len(cells)) if unique[len(years) + i]]
    identified, spot = [i for i, _ in at], [k for _, k in at]
    covariance = covariance[np.ix_(spot, spot)]
    for n, (i, k) in enumerate(at):
        cells[i].effect = float(effects[k])
        cells[i].se = float(np.sqrt(covariance[n, n])) if covariance[n, n] >= 0 else None
    return FitResult(name, years, cells, covariance, identified, n_rows, n_units, n_clusters, n_effects, factor, {})
