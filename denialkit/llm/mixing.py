"""Mixing of document groups, such as sources, to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from denialkit.session import cut_lineage

# Groups of all balanced columns together; the driver solves a system of this size.
MAX_GROUPS = 2_000
NEWTON_STEPS = 60
TOLERANCE = 1e-6
# Steps between none and all of a group's documents at which an extra copy can end.
CUTS = 4096
# Single documents per group that may change at the end to come nearer to the target.
SWAPS = 3


def word_count(text: F.Column) -> F.Column:
    """Words of a text; none if it is null."""
    gap = r"[\x20\x09-\x0D]+"
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.coalesce(bare, F.lit("")) == "", F.lit(0)).otherwise(F.size(F.split(bare, gap))).cast("long")


def share_out(sizes: Mapping[object, float], weights: Mapping[object, float], total: float,
              most: float) -> dict[object, float]:
    """Share ``total`` by weight; no group gets more than ``most`` times its size.

    What a full group can't take goes to the others by their weights.  If all are full,
    the rest stays unshared.
    """
    targets: dict[object, float] = {}
    open_groups = dict(weights)
    left = total
    while open_groups:
        unit = left / sum(open_groups.values())
        full = [g for g, w in open_groups.items() if w * unit > most * sizes[g]]
        if not full:
            return {**targets, **{g: w * unit for g, w in open_groups.items()}}
        for g in full:
            targets[g] = float(most * sizes[g])
            left -= targets[g]
            del open_groups[g]
    return targets


def _rate(base: F.Column, tilt: F.Column, most: float) -> F.Column:
    """Copies a document should get: its base rate, its odds against ``most`` tilted by e^tilt."""
    grown = base * F.exp(tilt)
    return F.lit(float(most)) * grown / (F.lit(float(most)) - base + grown)


def _solve_dual(cells: DataFrame, group_columns: Sequence[str], targets: np.ndarray, most: float) -> np.ndarray:
    """Tilt of every group, by Newton steps on the dual of the balancing problem.

    The dual is convex and smooth.  Each step is one aggregation of ``cells``; only sums
    per combination of groups reach the driver.
    """
    def evaluate(tilt: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        tilts = F.array(*[F.lit(float(x)) for x in tilt])
        eta = sum((F.get(tilts, F.col(c)) for c in group_columns), F.lit(0.0))
        rate, top = _rate(F.col("base"), eta, most), F.lit(float(most))
        potential = top * F.ln((top - F.col("base") + F.col("base") * F.exp(eta)) / top)
        sums = cells.groupBy(*group_columns).agg(
            F.sum(F.col("size") * potential), F.sum(F.col("size") * rate),
            F.sum(F.col("size") * rate * (1 - rate / top))).collect()
        value, slope, bend = -float(tilt @ targets), -targets.copy(), np.zeros((len(tilt), len(tilt)))
        for *groups, p, r, b in sorted(sums):
            value += p
            slope[groups] += r
            bend[np.ix_(groups, groups)] += b
        return value, slope, bend

    tilt = np.zeros(len(targets))
    value, slope, bend = evaluate(tilt)
    for _ in range(NEWTON_STEPS):
        if np.all(np.abs(slope) <= TOLERANCE * np.maximum(targets, 1)):
            return tilt
        step = -np.linalg.lstsq(bend, slope, rcond=1e-12)[0]
        step *= min(1.0, 4 / max(np.abs(step).max(), 1e-300))
        gain = float(slope @ step)
        while True:
            new_value, new_slope, new_bend = evaluate(tilt + step)
            if new_value <= value + 1e-4 * gain + 1e-9 * abs(value) or np.abs(step).max() < 1e-9:
                break
            step, gain = step / 2, gain / 2
        tilt, value, slope, bend = tilt + step, new_value, new_slope, new_bend
    raise ValueError("no document rates meet all targets; do the columns' targets add up to the same total?")


def _group_number(column: str, values: Sequence[object], first: int) -> F.Column:
    """Number of the row's value among all groups; an unknown value is an error."""
    known = [v for v in values if v is not None]
    place = F.array_position(F.array(*[F.lit(v) for v in known]), F.col(column)) if known else F.lit(0)
    missing = F.raise_error(F.concat(F.lit(f"no target for {column} "), F.coalesce(F.col(column).cast("string"), F.lit("null"))))
    null = F.lit(first + len(known)) if None in values else missing.cast("int")
    return F.when(F.col(column).isNull(), null).when(place > 0, place + (first - 1)).otherwise(missing.cast("int")).cast("int")


def _draw_ends(drawn: DataFrame) -> DataFrame:
    """For every cell the cut below which documents get one more copy, so that the words
    taken come nearest to those its rates ask for."""
    steps = drawn.groupBy("cell", "cut").agg(F.sum("size").alias("words"))
    wanted = drawn.groupBy("cell").agg(F.sum(F.col("size") * (F.col("rate") - F.col("whole"))).alias("wanted"))
    so_far = F.sum("words").over(Window.partitionBy("cell").orderBy("cut"))
    steps = steps.where(F.col("cut").isNotNull()).select("cell", (F.col("cut") + 1).alias("end"), so_far.alias("sum"))
    steps = steps.unionByName(wanted.select("cell", F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("sum")))
    best = F.min(F.struct(F.abs(F.col("sum") - F.col("wanted")).alias("off"), "end"))
    return steps.join(wanted, "cell").groupBy("cell").agg(best["end"].alias("end"))


def mix_documents(docs: DataFrame, targets: Mapping[str, Mapping[object, float]], most: float = 2,
                  id_column: str = "doc_id", text_column: str = "text", base_column: str | None = None) -> DataFrame:
    """How many copies of every document a mixture takes, so that groups come near their targets.

    ``targets`` has for each column to balance the words wanted of each of its values
    (None for null); every value in the table needs one.  Several columns are balanced
    jointly.  Among all rates from 0 to ``most`` that meet the targets, those nearest to the
    base rates (``base_column``, else 1; null counts as 0) in word-weighted entropy are
    taken, so a group keeps its spread of short and long documents.  Rates become whole
    copies by a draw on the id that stops at the target; then a few single documents
    change where that brings a group nearer.

    Returns ``id``, the balanced columns, ``size`` (words), ``rate``, ``copies`` and
    ``taken`` (words of all copies).  Null and empty texts have no words, rate 0 and no
    copies.  Rows of one id and size get the same copies.  An empty table gives no rows.
    """
    count = sum(len(per) for per in targets.values())
    if count > MAX_GROUPS:
        raise ValueError(f"{count} groups to balance; the limit is {MAX_GROUPS}")
    names, numbers, wanted = [f"group_{i}" for i in range(len(targets))], [], []
    for name, (column, per) in zip(names, targets.items()):
        values = [v for v in per if v is not None] + [None] * (None in per)
        numbers.append(_group_number(column, values, len(wanted)).alias(name))
        wanted += [float(per[v]) for v in values]
    top = F.lit(float(most))
    base = F.lit(1.0) if base_column is None else F.coalesce(F.col(base_column).cast("double"), F.lit(0.0))
    rows = cut_lineage(docs.select(
        F.col(id_column).alias("id"), F.struct(*targets).alias("values"), word_count(F.col(text_column)).alias("size"),
        F.least(F.greatest(base, F.lit(0.0)), top).alias("base"), *numbers), "mix_sizes")
    with_words = rows.where("size > 0")
    cells = cut_lineage(with_words.groupBy(*names, "base").agg(F.sum("size").alias("size")), "mix_cells")
    tilts = F.array(*[F.lit(float(x)) for x in _solve_dual(cells, names, np.array(wanted), most)])

    rate = F.round(_rate(F.col("base"), sum((F.get(tilts, F.col(g)) for g in names), F.lit(0.0)), most), 9)
    spread = (F.shiftrightunsigned(F.xxhash64("id", F.lit("copies")), 11) + 0.5) / float(1 << 53)
    turn = F.when(F.col("rate") > F.col("whole"), F.least(spread / (F.col("rate") - F.col("whole")), F.lit(2.0)))
    drawn = (with_words.withColumn("rate", rate).withColumn("whole", F.floor("rate"))
             .withColumn("cut", F.floor(turn * (CUTS // 2))).withColumn("cell", F.concat_ws(",", *names)))
    spark = docs.sparkSession
    # One row per combination of groups, so these tables stay small.
    ends = spark.createDataFrame(_draw_ends(drawn).collect(), "cell string, end long")
    one_more = F.coalesce(F.col("cut") < F.col("end"), F.lit(False)).cast("long")
    mixed = drawn.join(F.broadcast(ends), "cell").withColumn("copies", F.col("whole") + one_more)
    for _ in range(SWAPS):
        mixed = _swap_nearest(mixed)
    copies = mixed.select("id", "values", "size", "rate", "copies")
    none = rows.where("size = 0").select("id", "values", "size", F.lit(0.0).alias("rate"), F.lit(0).cast("long").alias("copies"))
    return copies.unionByName(none).select("id", "values.*", "size", "rate", "copies",
                                           (F.col("size") * F.col("copies")).alias("taken"))


def _swap_nearest(mixed: DataFrame) -> DataFrame:
    """Give or take one copy of the document in each cell that brings its words nearest to its rates."""
    gaps = mixed.groupBy("cell").agg(F.sum(F.col("size") * (F.col("rate") - F.col("copies"))).alias("gap"))
    gaps = mixed.sparkSession.createDataFrame(gaps.collect(), "cell string, gap double")
    after = F.col("copies") + F.signum("gap")
    off = F.abs(F.abs("gap") - F.col("size"))
    found = (mixed.join(F.broadcast(gaps), "cell")
             .where((F.abs(after - F.col("rate")) < 1) & (off < F.abs("gap"))).groupBy("cell")
             .agg(F.min(F.struct(off.alias("off"), "id", "size", F.signum("gap").cast("long").alias("change"))).alias("swap")))
    swaps = mixed.sparkSession.createDataFrame(found.collect(), found.schema)
    hit = F.col("id").eqNullSafe(F.col("swap.id")) & (F.col("size") == F.col("swap.size"))
    change = F.when(hit, F.col("swap.change")).otherwise(F.lit(0))
    return (mixed.join(F.broadcast(swaps), "cell", "left").withColumn("copies", F.col("copies") + change).drop("swap"))
