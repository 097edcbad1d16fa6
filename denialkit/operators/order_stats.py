"""Exact quantiles by group, computed without gathering any group in one task.

Spark's exact ``percentile`` / ``percentile_disc`` merge every distinct value
of a group into one aggregation buffer, so a group holding a large share of
the rows lands in a single task.  Here a group's values are instead ranked by a
distributed sort:

1. equal (group, value) pairs are counted first (map-side combine), so repeated
   values cost one row each;
2. the distinct pairs are range-partitioned and sorted by (group, value); the
   keys are unique, so the range partitioner can split a hot group over many
   partitions;
3. a running count inside each sorted partition plus the total of all earlier
   partitions (a table with one row per partition) gives every distinct value
   the interval of ranks it occupies;
4. each group's needed ranks (two per quantile) become global ranks; the
   partition holding each one is found in the per-partition table (bounded by
   the partition count, so it is broadcast), and the needs are joined to the
   ranked values on the partition id with a range condition.  A hot group is
   thereby read by as many join tasks as partitions it spans.

Two rules are supported (Hyndman and Fan, 1996):

* ``type7``: linear interpolation at position (n-1)p between the order
  statistics (Spark's ``percentile``);
* ``type2``: the empirical distribution with averaging at jumps; p is taken as
  an exact fraction so that np is tested for being whole without rounding.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from denialkit.session import cut_lineage

_V, _C, _PID, _BEFORE = "_qv", "_qc", "_qpid", "_qbefore"


def _running_counts(batches):
    """Rank of the first copy of each value within its (sorted) partition."""
    seen = 0
    for pdf in batches:
        counts = pdf[_C]
        pdf[_BEFORE] = counts.cumsum() - counts + seen
        seen += int(counts.sum())
        yield pdf


def ranked_values(df: DataFrame, by: list[str], value: str) -> tuple[DataFrame, DataFrame]:
    """Distinct (group, value) pairs with their count and first 0-based rank.

    Returns ``(ranked, partitions)``.  ``ranked`` has (by..., _qv, _qc, _qlo,
    _qpid): copies of ``_qv`` hold ranks ``_qlo .. _qlo + _qc - 1`` in the sort
    of all non-null values by (group, value), and ``_qpid`` is the sorted
    partition holding them; ranks within a group are offsets from the group's
    smallest ``_qlo``.  ``partitions`` has one row per sorted partition: its
    id, first rank ``_qoff`` and number of values ``_qpn``.  The sorted pairs
    are materialized once.
    """
    pairs = (df.select(*by, F.col(value).cast("double").alias(_V))
             .where(F.col(_V).isNotNull())
             .groupBy(*by, _V).agg(F.count(F.lit(1)).alias(_C)))
    ordered = (pairs.repartitionByRange(*by, _V)
               .sortWithinPartitions(*by, _V)
               .withColumn(_PID, F.spark_partition_id()))
    schema = StructType([*ordered.schema.fields, StructField(_BEFORE, LongType())])
    local = cut_lineage(ordered.mapInPandas(_running_counts, schema), "ranks")
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    partitions = (local.groupBy(_PID).agg(F.sum(_C).alias("_qpn"))
                  .select(_PID, "_qpn",
                          F.coalesce(F.sum("_qpn").over(before), F.lit(0)).alias("_qoff")))
    ranked = (local.join(F.broadcast(partitions.select(_PID, "_qoff")), _PID)
              .select(*by, _V, _C, (F.col("_qoff") + F.col(_BEFORE)).alias("_qlo"), _PID))
    return ranked, partitions


def _needs(n: Column, p: float, rule: str) -> tuple[Column, Column, Column, Column]:
    """Lower rank, upper rank and their weights (0-based ranks within a group)."""
    if rule == "type7":
        pos = (n - F.lit(1)).cast("double") * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        same = lo == hi
        return (lo, hi, F.when(same, F.lit(1.0)).otherwise(hi - pos),
                F.when(same, F.lit(0.0)).otherwise(pos - lo))
    if rule == "type2":
        frac = Fraction(p).limit_denominator(1_000_000)
        scaled = n * F.lit(frac.numerator)
        whole = (scaled % F.lit(frac.denominator)) == 0
        m = F.floor(scaled / F.lit(frac.denominator))
        lo = F.when(whole, m - F.lit(1)).otherwise(m)
        hi = F.when(whole, F.least(m, n - F.lit(1))).otherwise(m)
        lo = F.greatest(lo, F.lit(0))
        return lo, hi, F.lit(0.5), F.lit(0.5)
    raise ValueError(f"unknown quantile rule {rule!r}")


def exact_quantiles(df: DataFrame, by: list[str], value: str, probs: list[float],
                    rule: str = "type7", names: list[str] | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``by`` (nulls ignored).

    One row per group that has a non-null value: the ``by`` columns, ``_qn``
    (non-null count) and one double column per probability (``names``, by
    default ``q0``, ``q1``, ...).  Null group keys form their own group.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    ranked, partitions = ranked_values(df, by, value)
    groups = ranked.groupBy(*by).agg(F.min("_qlo").alias("_qstart"), F.sum(_C).alias("_qn"),
                                     F.min(_PID).alias("_qp0"), F.max(_PID).alias("_qp1"))
    wanted = []
    for i, p in enumerate(probs):
        lo, hi, wlo, whi = _needs(F.col("_qn"), p, rule)
        wanted += [F.struct(F.lit(i).alias("_qi"), F.lit(0).alias("_qside"),
                            lo.cast("long").alias("_qrank")),
                   F.struct(F.lit(i).alias("_qi"), F.lit(1).alias("_qside"),
                            hi.cast("long").alias("_qrank"))]
    needs = (groups.select("_qstart", "_qn", "_qp0", "_qp1",
                           F.explode(F.array(*wanted)).alias("_w"))
             .select("_qn", "_qp0", "_qp1", (F.col("_qstart") + F.col("_w._qrank")).alias("_qat"),
                     F.col("_w._qi").alias("_qi"), F.col("_w._qside").alias("_qside")))
    cols = ["_qn", "_qat", "_qi", "_qside", "_npid"]
    # A group inside one sorted partition names it directly.  Each partition
    # boundary splits at most one group, so fewer groups than partitions span
    # several; their needs are placed against the per-partition table (one row
    # per partition, broadcast): both sides are bounded by the partition count.
    single = (needs.where(F.col("_qp0") == F.col("_qp1"))
              .withColumn("_npid", F.col("_qp0")).select(*cols))
    span = partitions.select(F.col(_PID).alias("_npid"), "_qoff", "_qpn")
    inside = (F.col("_qat") >= F.col("_qoff")) & (F.col("_qat") < F.col("_qoff") + F.col("_qpn"))
    several = (needs.where(F.col("_qp0") < F.col("_qp1"))
               .join(F.broadcast(span), inside).select(*cols))
    located = single.unionByName(several)
    # Global ranks are unique, so the partition and the rank pick one value.
    hold = ((F.col(_PID) == F.col("_npid")) & (F.col("_qat") >= F.col("_qlo"))
            & (F.col("_qat") < F.col("_qlo") + F.col(_C)))
    hits = ranked.join(located, hold).select(*by, "_qn", "_qi", "_qside", _V)
    picks = []
    for i in range(len(probs)):
        for side in (0, 1):
            picks.append(F.max(F.when((F.col("_qi") == i) & (F.col("_qside") == side), F.col(_V)))
                         .alias(f"_x{i}_{side}"))
    wide = hits.groupBy(*by, "_qn").agg(*picks)
    out = []
    for i, p in enumerate(probs):
        _, _, wlo, whi = _needs(F.col("_qn"), p, rule)
        x0, x1 = F.col(f"_x{i}_0"), F.col(f"_x{i}_1")
        q = F.when(x0 == x1, x0).otherwise(wlo * x0 + whi * x1)
        out.append(q.alias(names[i]))
    return wide.select(*by, "_qn", *out)


def attach_quantiles(stats: DataFrame, quantiles: DataFrame, by: list[str],
                     names: list[str]) -> DataFrame:
    """Left-join quantile columns onto per-group statistics (null-safe keys)."""
    q = quantiles.select(*[F.col(c).alias(f"_g_{c}") for c in by], *names)
    if not by:
        stats, q = stats.withColumn("_g_all", F.lit(0)), q.withColumn("_g_all_q", F.lit(0))
        cond = F.col("_g_all") == F.col("_g_all_q")
        return stats.join(q, cond, "left").drop("_g_all", "_g_all_q")
    cond = reduce(lambda a, b: a & b, [stats[c].eqNullSafe(q[f"_g_{c}"]) for c in by])
    return stats.join(q, cond, "left").drop(*[f"_g_{c}" for c in by])
