"""Approximate quantile aggregate expression.

Exact quantiles are computed by ``denialkit.operators.order_stats`` with a
distributed sort; this one-pass sketch serves the ``approx_*`` jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx(column: str, probs: list[float], accuracy: int = 100_000) -> Column:
    """Array of approximate quantiles; each is a value of the column whose rank
    is within about n/accuracy of p*n."""
    return F.percentile_approx(F.col(column).cast("double"), [float(p) for p in probs], accuracy)
