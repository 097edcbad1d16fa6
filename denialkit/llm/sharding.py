"""Stable placement of records in weighted shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from denialkit.session import cut_lineage

# Slots of a shard are counted in this many parts, so no task orders a whole shard.
SLOT_PARTS = 256


def rendezvous_shard(key: Sequence[Column], weights: Sequence[float]) -> Column:
    """The shard, numbered from 0, whose draw for the key is best.

    Each shard draws ``-weight / ln(u)`` with ``u`` in (0, 1) from the hash of key and
    shard, so shards get keys in proportion to their weights.  A further shard only takes
    keys that it wins, and a removed one only gives up its own.
    """
    def draw(shard: int, weight: float) -> Column:
        spread = F.xxhash64(F.lit(shard), F.xxhash64(*key, F.lit(shard)))
        u = (F.shiftrightunsigned(spread, 11).cast("double") + 0.5) / float(1 << 53)
        return F.struct((F.lit(-float(weight)) / F.ln(u)).alias("draw"), F.lit(shard).alias("shard"))
    draws = [draw(i, w) for i, w in enumerate(weights) if w > 0]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], grown: Sequence[float] | None = None,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every record by its id and the shards' weights.

    Returns ``id``, ``size`` (UTF-8 bytes of the text and 8 more), ``text_crc32``,
    ``shard``, ``slot`` (place in the shard, from 0 without gaps) and ``grown_shard``, the
    shard under the weights ``grown``, by default one more shard of average weight.
    A null text has no bytes; all null ids share a shard, and so do repeated ids.
    """
    grown = grown or [*weights, sum(weights) / len(weights)]
    text = F.coalesce(F.col(text_column), F.lit(""))
    part = F.pmod(F.xxhash64("id", "text_crc32"), F.lit(SLOT_PARTS)).cast("int")
    rows = cut_lineage(
        docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32"))
        .withColumn("shard", rendezvous_shard([F.col("id")], weights))
        .withColumn("grown_shard", rendezvous_shard([F.col("id")], grown)).withColumn("part", part), "shards")
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    first = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", before.alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size"))
    return (rows.withColumn("place", place).join(F.broadcast(first), ["shard", "part"])
            .select("id", "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot"),
                    "grown_shard"))
