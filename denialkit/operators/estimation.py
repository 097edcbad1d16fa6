"""Staggered event study with claim-weighted two-way fixed effects and
state-clustered standard errors (Sun and Abraham, 2021).

Model, for provider i in cohort e(i) and year t, weight w:

    y[i,t] = alpha[i] + lambda[t] + delta[e(i), t - e(i)] + u[i,t]

with delta = 0 for never-treated providers and at relative year -1.  The cells
are saturated in cohort by year, so the fit separates into one small exact
problem per cohort block (the never-treated block carries the year effects):

1. Spark, per provider: W = sum w, Sy = sum w*y and per-year w and w*y.
2. Spark, per (fit, cohort, year t): row t of A[t,s] = sum_i (w_it 1{t=s} -
   w_it w_is / W_i) and b[t] = sum_i w_it (y_it - ybar_i), one aggregate with
   partial aggregation (no per-provider pairs are emitted).
3. Driver, per (fit, cohort): theta solves A theta = b within each connected
   group of years (T x T, T = number of years).
   delta[c,k] = (theta_c[c+k] - theta_c[c-1]) - (theta_N[c+k] - theta_N[c-1]).
4. Spark, per row: residual u = (y - ybar_i) - (theta[t] - thetabar_i).
5. Spark, per (fit, cluster, cohort, year): S = sum w*u, plus fit statistics.
6. Driver: cluster scores h_g from step 3's inverses; V = c * sum_g h_g h_g',
   c = G/(G-1) * (N-1)/(N-K), K = identified cells + years.
7. Driver: claim-weighted averages of cells per relative year and overall.

All work that grows with the data runs on Spark; the driver holds
fits x cohorts x years^2 numbers and fits x clusters x cohorts x years sums.
Several fits (main, robustness samples, subgroups) share every pass through a
``fit`` label column.

A cell is reported only when its year and the reference year are linked through
shared providers both in its cohort and in the never-treated group; otherwise
it is null and left out of the averages and of K.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from denialkit.functions.fdist import f_upper_tail
from denialkit.functions.tdist import t_quantile, two_sided_p

NEVER_TREATED = 10000


@dataclass(frozen=True)
class Spec:
    """Column roles of the estimation."""
    outcome: str = "den_rate_clm"
    unit: str = "npi"
    time: str = "year"
    cohort: str = "cohort"
    weight: str = "tot_claims"
    cluster: str = "ssastate"
    never: int = NEVER_TREATED


class EstimationError(RuntimeError):
    """The sample breaks a precondition of the estimator."""


def label_fits(panel: DataFrame, fits: dict[str, Column | None]) -> DataFrame:
    """One copy of each panel row per fit whose condition it meets (``fit`` column).

    A condition of None takes every row; a null condition takes none.
    """
    labels = F.array_compact(F.array(*[
        F.when(F.lit(True) if cond is None else F.coalesce(cond, F.lit(False)), F.lit(name))
        for name, cond in fits.items()]))
    return panel.withColumn("fit", F.explode(labels))


@dataclass
class Design:
    """Estimation sample of every fit and its small (fit, cohort, year) summary.

    ``df`` has columns fit, npi, year, cohort, rel_year, in_cell, y, w, cluster.
    ``cells[fit][(cohort, year)]`` holds (rows, weight) of the recoded sample.
    """
    df: DataFrame
    years: list[int]
    cells: dict[str, dict[tuple[int, int], tuple[int, int]]]


def _sample(labeled: DataFrame, spec: Spec) -> DataFrame:
    return (labeled
            .where(F.col(spec.outcome).isNotNull() & F.col(spec.cohort).isNotNull()
                   & F.col(spec.cluster).isNotNull() & (F.col(spec.weight) > 0))
            .select("fit", F.col(spec.unit).alias("npi"), F.col(spec.time).cast("int").alias("year"),
                    F.col(spec.cohort).cast("int").alias("cohort"),
                    F.col(spec.outcome).cast("double").alias("y"),
                    F.col(spec.weight).cast("bigint").alias("w"),
                    F.col(spec.cluster).alias("cluster")))


def _kept_cohorts(cells: set[tuple[int, int]], never: int) -> dict[int, int]:
    """The cohorts that a sample with these (cohort, year) cells keeps, and as which."""
    years = {year for _, year in cells}
    recode = {c: c if (c == never or c in years) else never for c, _ in cells}
    has_pre = {recode[c] for c, year in cells if recode[c] != never and year < recode[c]}
    return {c: nc for c, nc in recode.items() if nc == never or nc in has_pre}


def event_design(labeled: DataFrame, spec: Spec = Spec()) -> Design:
    """Estimation sample of every fit, each row tagged with its cell.

    Rows need an outcome, cohort, cluster and positive weight.  A treated cohort
    that is not among the fit's sample years counts as never treated; a treated
    cohort without a sample row before its first year is dropped.  The recoding
    is decided on the driver from one (fit, cohort, year) summary of at most
    fits x cohorts x years rows, then applied with a broadcast join of that
    equally small mapping.
    """
    spark = labeled.sparkSession
    sample = _sample(labeled, spec)
    summary = (sample.groupBy("fit", "cohort", "year")
               .agg(F.count(F.lit(1)).alias("rows"), F.sum("w").alias("weight")).collect())
    by_fit: dict[str, list] = {}
    for r in summary:
        by_fit.setdefault(r["fit"], []).append(r)
    mapping, cells, all_years = [], {}, set()
    for fit, rows in by_fit.items():
        kept = _kept_cohorts({(r["cohort"], r["year"]) for r in rows}, spec.never)
        acc: dict[tuple[int, int], tuple[int, int]] = {}
        for r in rows:
            if r["cohort"] in kept:
                key = (kept[r["cohort"]], r["year"])
                n0, w0 = acc.get(key, (0, 0))
                acc[key] = (n0 + r["rows"], w0 + r["weight"])
                all_years.add(r["year"])
        cells[fit] = acc
        mapping += [(fit, int(c), int(nc)) for c, nc in kept.items()]
    mapping_df = spark.createDataFrame(mapping, "fit string, cohort int, _new int")
    never = F.lit(spec.never)
    df = (sample.join(F.broadcast(mapping_df), ["fit", "cohort"], "inner")
          .withColumn("cohort", F.col("_new")).drop("_new"))
    rel = F.when(F.col("cohort") != never, F.col("year") - F.col("cohort"))
    df = df.select("fit", "npi", "year", "cohort", rel.cast("int").alias("rel_year"),
                   F.coalesce((F.col("cohort") != never) & (rel != F.lit(-1)),
                              F.lit(False)).alias("in_cell"),
                   "y", "w", "cluster")
    return Design(df, sorted(all_years), cells)


# ---------------------------------------------------------------------------
# Driver-side algebra on the small per-cohort moment matrices.


def _components(observed: np.ndarray, linked: np.ndarray) -> list[int]:
    """Connected-group id of every year (-1 when the year is not observed)."""
    n = len(observed)
    parent = list(range(n))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for j in range(n):
        for k in range(j + 1, n):
            if observed[j] and observed[k] and linked[j, k]:
                parent[find(j)] = find(k)
    return [find(j) if observed[j] else -1 for j in range(n)]


@dataclass
class Block:
    """One cohort block of one fit: its moments and solution."""
    cohort: int
    units: int
    diag: np.ndarray
    a: np.ndarray
    b: np.ndarray
    comp: list[int] = field(default_factory=list)
    ginv: np.ndarray | None = None
    theta: np.ndarray | None = None

    def solve(self) -> None:
        n = len(self.b)
        observed = self.diag > 0
        linked = (-self.a) > 0
        self.comp = _components(observed, linked)
        self.ginv = np.zeros((n, n))
        groups: dict[int, list[int]] = {}
        for j, c in enumerate(self.comp):
            if c >= 0:
                groups.setdefault(c, []).append(j)
        for members in groups.values():
            rest = members[1:]
            if rest:
                sub = self.a[np.ix_(rest, rest)]
                self.ginv[np.ix_(rest, rest)] = np.linalg.inv(sub)
        self.theta = self.ginv @ self.b

    def linked(self, j: int, k: int) -> bool:
        return self.comp[j] >= 0 and self.comp[j] == self.comp[k]


@dataclass
class Cell:
    cohort: int
    rel_year: int
    weight: int
    rows: int
    effect: float | None = None
    se: float | None = None


@dataclass
class FitResult:
    """Estimates of one fit; everything here is small."""
    name: str
    years: list[int]
    cells: list[Cell]
    cov: np.ndarray          # over identified cells, in ``identified`` order
    identified: list[int]    # indices into ``cells``
    n_obs: int
    n_units: int
    n_clusters: int
    k_params: int
    correction: float
    stats: dict

    def df_t(self) -> int:
        return max(self.n_clusters - 1, 0)

    def _combine(self, select) -> tuple[float | None, float | None]:
        idx = [n for n, ci in enumerate(self.identified) if select(self.cells[ci])]
        if not idx:
            return None, None
        w = np.array([self.cells[self.identified[n]].weight for n in idx], dtype=float)
        if w.sum() <= 0:
            return None, None
        a = w / w.sum()
        est = float(a @ np.array([self.cells[self.identified[n]].effect for n in idx]))
        var = float(a @ self.cov[np.ix_(idx, idx)] @ a)
        return est, (math.sqrt(var) if var >= 0 else None)

    def _row(self, est, se):
        t = est / se if (est is not None and se not in (None, 0.0)) else None
        return est, se, t, two_sided_p(t, self.df_t()) if t is not None else None

    def dynamic(self) -> list[tuple]:
        """(rel_year, estimate, se, t, p) per relative year with an identified cell."""
        ks = sorted({self.cells[ci].rel_year for ci in self.identified})
        return [(k, *self._row(*self._combine(lambda c, k=k: c.rel_year == k))) for k in ks]

    def pretrend(self) -> tuple:
        """Joint Wald test that every identified pre-change cell (k <= -2) is zero.

        Returns (F statistic, df1 = rank of their covariance, df2 = G - 1,
        p-value, number of cells); the statistic is delta' V^+ delta / df1.
        """
        idx = [n for n, ci in enumerate(self.identified) if self.cells[ci].rel_year <= -2]
        if not idx or self.df_t() < 1:
            return None, None, None, None, len(idx)
        delta = np.array([self.cells[self.identified[n]].effect for n in idx])
        v = self.cov[np.ix_(idx, idx)]
        rank = int(np.linalg.matrix_rank(v))
        if rank == 0:
            return None, None, None, None, len(idx)
        stat = float(delta @ np.linalg.pinv(v) @ delta) / rank
        return stat, rank, self.df_t(), f_upper_tail(stat, rank, self.df_t()), len(idx)

    def att(self) -> tuple:
        """(estimate, se, t, p) of the claim-weighted average over relative years >= 0."""
        return self._row(*self._combine(lambda c: c.rel_year >= 0))


def _block_moments(design: DataFrame, years: list[int], by: str = "fit", more: Sequence[Column] = ()) -> DataFrame:
    """Rows of the per-cohort moment matrices: one row per (``by``, cohort, year t), with
    ``more`` aggregates.

    A window over each provider's own rows (at most one per year) gives the
    provider's total weight, weighted outcome and weight in every year s; one
    aggregate by (fit, cohort, year) then sums row t of A (``a{s}``), the year
    total ``d`` and ``b``.  Each input row stays one row: no provider pairs are
    emitted, and the aggregate has T + 5 columns.
    """
    w, y = F.col("w").cast("double"), F.col("y")
    unit = Window.partitionBy("fit", "npi")
    unit_year = Window.partitionBy("fit", "npi", "year")
    per_unit = {
        "_W": F.sum(w).over(unit),
        "_Sy": F.sum(w * y).over(unit),
        "_ymin": F.min("year").over(unit),
        "_bad": ((F.min("cohort").over(unit) != F.max("cohort").over(unit))
                 | (F.min("cluster").over(unit) != F.max("cluster").over(unit))
                 | (F.count(F.lit(1)).over(unit_year) > 1)),
    }
    per_unit.update({f"_w{j}": F.coalesce(F.sum(F.when(F.col("year") == F.lit(yv), w)).over(unit),
                                          F.lit(0.0))
                     for j, yv in enumerate(years)})
    rows = design.withColumns(per_unit)
    return rows.groupBy(by, "cohort", "year").agg(
        *more,
        F.sum(w).alias("d"),
        F.sum(w * (y - F.col("_Sy") / F.col("_W"))).alias("b"),
        F.count_if(F.col("year") == F.col("_ymin")).alias("units"),
        F.count_if(F.col("_bad")).alias("_bad"),
        *[F.sum(w * F.col(f"_w{j}") / F.col("_W")).alias(f"a{j}") for j in range(len(years))])


def _blocks_from_rows(rows, years: list[int]) -> dict[str, dict[int, Block]]:
    n = len(years)
    index = {yv: j for j, yv in enumerate(years)}
    acc: dict[tuple[str, int], dict] = {}
    for r in rows:
        if r["_bad"]:
            raise EstimationError(
                f"fit {r['fit']}: cohort or cluster varies within a provider, or a "
                f"provider-year repeats ({r['_bad']} rows)")
        key = (r["fit"], r["cohort"])
        blk = acc.setdefault(key, {"diag": np.zeros(n), "off": np.zeros((n, n)),
                                   "b": np.zeros(n), "units": 0})
        t = index[r["year"]]
        blk["diag"][t] = r["d"]
        blk["b"][t] = r["b"]
        blk["units"] += r["units"]
        blk["off"][t, :] = [r[f"a{j}"] for j in range(n)]
    out: dict[str, dict[int, Block]] = {}
    for (fit, cohort), blk in acc.items():
        off = (blk["off"] + blk["off"].T) / 2.0
        a = np.diag(blk["diag"]) - off
        out.setdefault(fit, {})[cohort] = Block(cohort, blk["units"], blk["diag"], a, blk["b"])
    return out


def _combined_block(blocks: dict[int, Block], n: int) -> Block:
    """Year-effects-only model: the sum of every cohort block."""
    diag = sum((b.diag for b in blocks.values()), np.zeros(n))
    a = sum((b.a for b in blocks.values()), np.zeros((n, n)))
    bb = sum((b.b for b in blocks.values()), np.zeros(n))
    blk = Block(-1, sum(b.units for b in blocks.values()), diag, a, bb)
    blk.solve()
    return blk


@dataclass
class EventStudy:
    """Fitted event studies of one or more fits, with the data-side tables."""
    spec: Spec
    years: list[int]
    design: DataFrame
    residuals: DataFrame
    fits: dict[str, FitResult]

    def fit(self, name: str) -> FitResult:
        return self.fits[name]


def fit_event_studies(labeled: DataFrame, spec: Spec = Spec()) -> EventStudy:
    """Fit every labelled sample of ``labeled`` (see ``label_fits``).

    Three Spark jobs whatever the number of fits: the design summary, the
    per-cohort moments and the residual scores.  ``labeled`` should be cheap to
    recompute (for instance read from a checkpointed panel).
    """
    spark = labeled.sparkSession
    design = event_design(labeled, spec)
    years, n = design.years, len(design.years)
    if n == 0:
        return EventStudy(spec, years, design.df, design.df.limit(0), {})
    blocks = _blocks_from_rows(_block_moments(design.df, years).collect(), years)
    for fit_blocks in blocks.values():
        for blk in fit_blocks.values():
            blk.solve()
    fe_only = {name: _combined_block(fb, n) for name, fb in blocks.items()}

    # Per-cohort solutions and the year-effects-only solution: fits x cohorts x
    # years rows, built on the driver, so their size is known before broadcasting.
    params = []
    for name, fb in blocks.items():
        for c, blk in fb.items():
            for j, yv in enumerate(years):
                params.append((name, int(c), int(yv), float(blk.theta[j]), float(fe_only[name].theta[j])))
    ptable = spark.createDataFrame(params, "fit string, cohort int, year int, theta double, lam double")
    residuals = _residuals(design.df, F.broadcast(ptable))
    score_rows = (residuals.groupBy("fit", "cluster", "cohort", "year")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.sum("w").alias("sw"), F.sum(F.col("w") * F.col("y")).alias("swy"),
                       F.sum(F.col("w") * F.col("y") * F.col("y")).alias("swyy"),
                       F.sum(F.col("w") * F.col("u")).alias("swu"),
                       F.sum(F.col("w") * F.col("u") * F.col("u")).alias("swuu"),
                       F.sum(F.col("w") * F.col("y_within") * F.col("y_within")).alias("swyw"))
                  .collect())
    by_fit: dict[str, list] = {}
    for r in score_rows:
        by_fit.setdefault(r["fit"], []).append(r)
    fits = {}
    for name, fb in blocks.items():
        cell_rows = [(c, yv - c, rows, weight)
                     for (c, yv), (rows, weight) in design.cells.get(name, {}).items()
                     if c != spec.never and yv - c != -1]
        fits[name] = _assemble(name, years, fb, cell_rows, by_fit.get(name, []), spec)
    return EventStudy(spec, years, design.df, residuals, fits)


def fit_without_each_cluster(panel: DataFrame, spec: Spec = Spec()) -> dict[int, FitResult]:
    """For every cluster of the sample, the fit over the rows of all others.

    A provider belongs to one cluster, so a fit's moments are sums over its clusters, and
    sums of residuals follow from moments and solution.  One pass over the panel thus serves
    all fits; the driver holds clusters x cohorts x years^2 numbers.
    """
    sample = _sample(panel.withColumn("fit", F.lit("every cluster")), spec)
    years = sorted(r["year"] for r in sample.select("year").distinct().collect())
    w, y = F.col("w"), F.col("y")
    more = [F.count(F.lit(1)).alias("n"), F.sum("w").alias("sw"), F.sum(w * y).alias("swy"), F.sum(w * y * y).alias("swyy"),
            F.sum(w * (y - F.col("_Sy") / F.col("_W")) ** 2).alias("q")]
    rows = _block_moments(sample, years, "cluster", more).collect()
    if bad := sum(r["_bad"] for r in rows):
        raise EstimationError(f"cohort or cluster varies within a provider, or a provider-year repeats ({bad} rows)")
    kept = _kept_cohorts({(r["cohort"], r["year"]) for r in rows}, spec.never)
    fits = {}
    for left_out in sorted({r["cluster"] for r in rows if r["cohort"] in kept}):
        others = [r for r in rows if r["cluster"] != left_out]
        cohorts = _kept_cohorts({(r["cohort"], r["year"]) for r in others}, spec.never)
        others = [r.asDict() | {"cohort": cohorts[r["cohort"]]} for r in others if r["cohort"] in cohorts]
        fits[left_out] = _fit_of_moments(str(left_out), years, others, spec) if others else empty_fit(str(left_out))
    return fits


def _fit_of_moments(name: str, years: list[int], rows: list[dict], spec: Spec) -> FitResult:
    """The fit over all rows that these moments per (cluster, cohort, year) sum up."""
    n, index = len(years), {yv: j for j, yv in enumerate(years)}
    blocks: dict[int, Block] = {}
    cells: dict[tuple[int, int], tuple[int, int]] = {}
    for r in rows:
        c, t = r["cohort"], index[r["year"]]
        blk = blocks.setdefault(c, Block(c, 0, np.zeros(n), np.zeros((n, n)), np.zeros(n)))
        r["row"] = -np.array([r[f"a{j}"] for j in range(n)])
        r["row"][t] += r["d"]
        blk.units += r["units"]
        blk.diag[t] += r["d"]
        blk.a[t] += r["row"]
        blk.b[t] += r["b"]
        count, weight = cells.get((c, r["year"]), (0, 0))
        cells[c, r["year"]] = count + r["n"], weight + r["sw"]
    for blk in blocks.values():
        blk.a = (blk.a + blk.a.T) / 2.0
        blk.solve()
    lam = _combined_block(blocks, n).theta
    for r in rows:
        t, theta = index[r["year"]], blocks[r["cohort"]].theta
        r["swu"] = r["b"] - r["row"] @ theta
        r["swuu"] = r["q"] - theta[t] * (r["b"] + r["swu"])
        r["swyw"] = r["q"] - lam[t] * (2 * r["b"] - r["row"] @ lam)
    cell_rows = [(c, yv - c, count, weight) for (c, yv), (count, weight) in cells.items()
                 if c != spec.never and yv - c != -1]
    return _assemble(name, years, blocks, cell_rows, rows, spec)


def _residuals(design: DataFrame, params: DataFrame) -> DataFrame:
    """Full-model residual ``u`` and year-effects-only residual ``y_within`` per row.

    The provider means come from a window over the provider's own rows (at most
    one row per year).
    """
    unit = Window.partitionBy("fit", "npi")
    w = F.col("w").cast("double")
    return (design.join(params, ["fit", "cohort", "year"], "left")
            .withColumns({
                "_W": F.sum(w).over(unit),
                "_wy": F.sum(w * F.col("y")).over(unit),
                "_wt": F.sum(w * F.col("theta")).over(unit),
                "_wl": F.sum(w * F.col("lam")).over(unit)})
            .withColumns({
                "u": (F.col("y") - F.col("_wy") / F.col("_W"))
                     - (F.col("theta") - F.col("_wt") / F.col("_W")),
                "y_within": (F.col("y") - F.col("_wy") / F.col("_W"))
                            - (F.col("lam") - F.col("_wl") / F.col("_W"))})
            .select("fit", "npi", "year", "cohort", "rel_year", "in_cell", "y", "w", "cluster",
                    "u", "y_within"))


def _assemble(name: str, years: list[int], blocks: dict[int, Block],
              cell_rows, score_rows, spec: Spec) -> FitResult:
    index = {yv: j for j, yv in enumerate(years)}
    never = blocks.get(spec.never)
    cells = sorted((Cell(int(c), int(k), int(weight), int(rows)) for c, k, rows, weight in cell_rows),
                   key=lambda c: (c.cohort, c.rel_year))
    identified = []
    contrasts = []   # (cohort, t index, r index)
    for n_cell, cell in enumerate(cells):
        t, r = cell.cohort + cell.rel_year, cell.cohort - 1
        blk = blocks.get(cell.cohort)
        if (blk is None or never is None or t not in index or r not in index):
            continue
        jt, jr = index[t], index[r]
        if not (blk.linked(jt, jr) and never.linked(jt, jr)):
            continue
        cell.effect = float((blk.theta[jt] - blk.theta[jr]) - (never.theta[jt] - never.theta[jr]))
        identified.append(n_cell)
        contrasts.append((cell.cohort, jt, jr))

    n_years = len(years)
    clusters = sorted({r["cluster"] for r in score_rows})
    n_obs = int(sum(r["n"] for r in score_rows))
    n_units = int(sum(b.units for b in blocks.values()))
    g = len(clusters)
    k_params = len(identified) + len({r["year"] for r in score_rows})
    correction = (g / (g - 1)) * ((n_obs - 1) / (n_obs - k_params)) if g > 1 and n_obs > k_params else float("nan")

    # Cluster scores: S[g][cohort] per year, mapped through each block's inverse.
    scores: dict = {}
    for r in score_rows:
        key = (r["cluster"], int(r["cohort"]))
        scores.setdefault(key, np.zeros(n_years))[index[r["year"]]] += r["swu"]
    m = len(identified)
    meat = np.zeros((m, m))
    for gv in clusters:
        h = np.zeros(m)
        infl = {}
        for c, blk in blocks.items():
            s = scores.get((gv, c))
            infl[c] = blk.ginv @ s if s is not None else np.zeros(n_years)
        for q, (c, jt, jr) in enumerate(contrasts):
            h[q] = (infl[c][jt] - infl[c][jr]) - (infl[spec.never][jt] - infl[spec.never][jr])
        meat += np.outer(h, h)
    cov = correction * meat if m else np.zeros((0, 0))
    for q, n_cell in enumerate(identified):
        v = cov[q, q]
        cells[n_cell].se = math.sqrt(v) if v >= 0 and not math.isnan(v) else None

    sw = sum(r["sw"] for r in score_rows)
    swy = sum(r["swy"] for r in score_rows)
    swyy = sum(r["swyy"] for r in score_rows)
    rss = sum(r["swuu"] for r in score_rows)
    within_tss = sum(r["swyw"] for r in score_rows)
    tss = swyy - swy * swy / sw if sw else float("nan")
    n_params = n_units + len({r["year"] for r in score_rows}) - 1 + m
    r2 = 1 - rss / tss if tss else None
    stats = {
        "n_obs": n_obs, "n_npi": n_units, "n_years": len({r["year"] for r in score_rows}),
        "n_clusters": g, "n_cells": m,
        "rmse": math.sqrt(rss / sw) if sw else None,
        "r2": r2,
        "adj_r2": (1 - (1 - r2) * (n_obs - 1) / (n_obs - n_params)) if r2 is not None and n_obs > n_params else None,
        "within_r2": 1 - rss / within_tss if within_tss else None,
    }
    return FitResult(name, years, cells, cov, identified, n_obs, n_units, g, k_params,
                     correction, stats)


# ---------------------------------------------------------------------------
# Result tables (small DataFrames built from the fitted estimates).

CELL_SCHEMA = "cohort int, rel_year int, effect double, se double, weight bigint, rows bigint"
DYNAMIC_SCHEMA = "rel_year int, estimate double, se double, t_value double, p_value double"


def cells_frame(spark: SparkSession, fit: FitResult) -> DataFrame:
    return spark.createDataFrame(
        [(c.cohort, c.rel_year, c.effect, c.se, c.weight, c.rows) for c in fit.cells], CELL_SCHEMA)


def dynamic_frame(spark: SparkSession, fit: FitResult) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in fit.dynamic()], DYNAMIC_SCHEMA)


def att_frame(spark: SparkSession, fit: FitResult) -> DataFrame:
    est, se, t, p = fit.att()
    return spark.createDataFrame([(est, se, t, p, fit.n_obs, fit.n_units)],
                                 "att double, se double, t_value double, p_value double, "
                                 "n_obs bigint, n_npi bigint")


def pretrend_frame(spark: SparkSession, fit: FitResult) -> DataFrame:
    stat, df1, df2, p, n = fit.pretrend()
    return spark.createDataFrame([(stat, df1, df2, p, n)],
                                 "f_stat double, df1 int, df2 int, p_value double, n_cells int")


def covariance_frame(spark: SparkSession, fit: FitResult) -> DataFrame:
    rows = []
    for qa, ca in enumerate(fit.identified):
        for qb, cb in enumerate(fit.identified):
            a, b = fit.cells[ca], fit.cells[cb]
            rows.append((a.cohort, a.rel_year, b.cohort, b.rel_year, float(fit.cov[qa, qb])))
    return spark.createDataFrame(
        rows, "cohort_a int, rel_year_a int, cohort_b int, rel_year_b int, cov double")


def terms_frame(spark: SparkSession, fit: FitResult) -> DataFrame:
    """Relative-year terms (as text) and the overall 'ATT' term."""
    rows = [(str(k), est, se, t, p) for k, est, se, t, p in fit.dynamic()]
    rows.append(("ATT", *fit.att()))
    return spark.createDataFrame(
        rows, "term string, estimate double, se double, t_value double, p_value double")


def curve_frame(spark: SparkSession, fit: FitResult, level: float = 0.95) -> DataFrame:
    """Estimate and confidence bounds per relative year; the reference year -1 is zero."""
    q = t_quantile(0.5 + level / 2, fit.df_t()) if fit.df_t() >= 1 else float("nan")
    rows = [(-1, 0.0, 0.0, 0.0)]
    for k, est, se, _, _ in fit.dynamic():
        lo = est - q * se if est is not None and se is not None else None
        hi = est + q * se if est is not None and se is not None else None
        rows.append((k, est, lo, hi))
    rows.sort(key=lambda r: r[0])
    return spark.createDataFrame(rows, "rel_year int, estimate double, ci_low double, ci_high double")


def statistics_frame(spark: SparkSession, fits: list[tuple[str, FitResult]]) -> DataFrame:
    rows = []
    for label, fit in fits:
        s = fit.stats
        rows.append((label, s["n_obs"], s["n_npi"], s["n_years"], s["n_clusters"], s["n_cells"],
                     s["rmse"], s["r2"], s["adj_r2"], s["within_r2"]))
    return spark.createDataFrame(
        rows, "model string, n_obs bigint, n_npi bigint, n_years bigint, n_clusters bigint, "
              "n_cells bigint, rmse double, r2 double, adj_r2 double, within_r2 double")


def comparison_frame(spark: SparkSession, main: FitResult, other: FitResult) -> DataFrame:
    """Relative-year terms of two fits side by side (null where a fit lacks the term)."""
    a = {k: (est, se) for k, est, se, _, _ in main.dynamic()}
    b = {k: (est, se) for k, est, se, _, _ in other.dynamic()}
    rows = [(str(k), *a.get(k, (None, None)), *b.get(k, (None, None)))
            for k in sorted(set(a) | set(b))]
    return spark.createDataFrame(
        rows, "term string, main_estimate double, main_se double, nomove_estimate double, nomove_se double")


def empty_fit(name: str) -> FitResult:
    """A fit with no estimation sample."""
    return FitResult(name, [], [], np.zeros((0, 0)), [], 0, 0, 0, 0, float("nan"),
                     {"n_obs": 0, "n_npi": 0, "n_years": 0, "n_clusters": 0, "n_cells": 0,
                      "rmse": None, "r2": None, "adj_r2": None, "within_r2": None})
