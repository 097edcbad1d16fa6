"""Logistic regression of counts with period effects and cluster-robust errors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from denialkit.operators.changing_cohorts import independent_columns

STEPS = 40
TERM_SCHEMA = "term string, estimate double, odds_ratio double, se double"


def fit_logit(rows: DataFrame, successes: str, trials: str, predictors: Sequence[str], period: str = "year",
              cluster: str = "ssastate") -> DataFrame:
    """Maximum-likelihood estimates, one row per coefficient.

    In each row ``successes`` of ``trials`` succeed, with log odds linear in an intercept, the
    ``predictors`` and an effect per period other than the first.  Each Newton step is one
    aggregation by period, so the driver gets a few sums per period; ``rows`` should be
    stored.  Errors are clustered, with the factor G/(G-1) * (N-1)/(N-K).  Estimates are
    null if no single maximum exists.  An empty sample gives no rows.
    """
    periods = [r[0] for r in rows.select(period).distinct().orderBy(period).collect()]
    if not periods:
        return rows.sparkSession.createDataFrame([], TERM_SCHEMA)
    basis = [F.lit(1.0), *[F.col(c).cast("double") for c in predictors]]
    k, size = len(basis), len(basis) + len(periods) - 1
    terms = ["intercept", *predictors, *[f"{period} {p}" for p in periods[1:]]]
    done, n = F.col(successes).cast("double"), F.col(trials).cast("double")

    def places(p: object) -> list[int]:
        """Coefficients of a row in period ``p``: the basis and the period's own, which repeats the constant."""
        return [*range(k), *([k + periods.index(p) - 1] if p != periods[0] else [])]

    def log_odds(beta: np.ndarray) -> F.Column:
        effect = F.create_map(*[F.lit(x) for p, b in zip(periods, [0.0, *beta[k:].tolist()]) for x in (p, b)])
        return sum((F.lit(float(b)) * x for b, x in zip(beta, basis)), effect[F.col(period)])

    def evaluate(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        eta = log_odds(beta)
        chance = 1 / (1 + F.exp(-eta))
        weight, off = n * chance * (1 - chance), done - n * chance
        fit = done * eta - n * (F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta))))
        pairs = [(i, j) for i in range(k) for j in range(i, k)]
        sums = rows.groupBy(period).agg(F.sum(fit), *[F.sum(off * x) for x in basis],
                                        *[F.sum(weight * basis[i] * basis[j]) for i, j in pairs]).collect()
        total, slope, bend = 0.0, np.zeros(size), np.zeros((size, size))
        for p, value, *rest in sorted(sums):
            at, own = places(p), np.zeros((k, k))
            for (i, j), s in zip(pairs, rest[k:]):
                own[i, j] = own[j, i] = s
            source = [*range(k), 0][:len(at)]
            total += value
            slope[at] += np.array(rest[:k])[source]
            bend[np.ix_(at, at)] += own[np.ix_(source, source)]
        return total, slope, bend

    beta = np.zeros(size)
    total, slope, bend = evaluate(beta)
    converged = False
    if len(independent_columns(bend)[0]) == size:
        for _ in range(STEPS):
            step = np.linalg.lstsq(bend, slope, rcond=None)[0]
            found = evaluate(beta + step)
            while found[0] < total - 1e-9 * abs(total) and np.abs(step).max() > 1e-9:
                step = step / 2
                found = evaluate(beta + step)
            beta, (total, slope, bend) = beta + step, found
            if np.abs(step).max() <= 1e-9 * (1 + np.abs(beta).max()):
                converged = True
                break
    if not converged:
        return rows.sparkSession.createDataFrame([(t, None, None, None) for t in terms], TERM_SCHEMA)

    off = done - n / (1 + F.exp(-log_odds(beta)))
    sums = rows.groupBy(cluster, period).agg(F.count("*").alias("rows"), *[F.sum(off * x) for x in basis]).collect()
    scores = {r[0]: np.zeros(size) for r in sums}
    for group, p, _, *score in sums:
        at = places(p)
        scores[group][at] += np.array(score)[[*range(k), 0][:len(at)]]
    n_rows, g = sum(r["rows"] for r in sums), len(scores)
    influence = np.array(list(scores.values())) @ np.linalg.inv(bend)
    factor = g / (g - 1) * (n_rows - 1) / (n_rows - size) if g > 1 and n_rows > size else None
    errors = [None] * size if factor is None else np.sqrt(factor * (influence ** 2).sum(axis=0)).tolist()
    return rows.sparkSession.createDataFrame(
        [(t, b, float(np.exp(b)), e) for t, b, e in zip(terms, beta.tolist(), errors)], TERM_SCHEMA)
