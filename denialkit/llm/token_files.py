"""Document lengths in flat files of token ids that have no index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from denialkit.session import cut_lineage

BLOCK_TOKENS = 1 << 20


def count_file_tokens(spark: SparkSession, folder: str, end_id: int, dtype: str = "<u2",
                      pattern: str = "*") -> DataFrame:
    """One row per document in the token files of ``folder``.

    A file is a run of ids of NumPy type ``dtype``; ``end_id`` closes each document.
    Returns ``file``, ``document`` (its number in the file, from 0), ``start`` (ids before
    it), ``n_tokens`` without the end, and ``closed``: false for ids after a file's last
    end.  An empty file has no document; two ends in a row enclose an empty one.  A
    file whose size is no multiple of the id size is an error.

    Blocks of a file are searched on their own.  Where a block's first document begins,
    and its number, follow from a running maximum and sum over the blocks before it.
    """
    width = np.dtype(dtype).itemsize
    size = BLOCK_TOKENS * width
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
             .select("path", "length", "content", F.explode(F.sequence(
                 F.lit(0).cast("long"), F.floor((F.greatest("length", F.lit(1)) - 1) / size))).alias("block")))
    blocks = files.select("path", "length", "block",
                          F.substring("content", (F.col("block") * size + 1).cast("int"), F.lit(size)).alias("ids"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for length, block, ids in zip(*(batch.column(c) for c in ("length", "block", "ids"))):
                if length.as_py() % width:
                    raise ValueError(f"{length} bytes are no whole number of {dtype} ids")
                ids = np.frombuffer(ids.as_buffer(), dtype=dtype)
                ends.append(np.flatnonzero(ids == end_id) + block.as_py() * BLOCK_TOKENS)
            yield pa.record_batch({"path": batch.column("path"), "length": batch.column("length"),
                                   "block": batch.column("block"), "ends": pa.array(ends, pa.list_(pa.int64()))})

    found = cut_lineage(blocks.mapInArrow(search, "path string, length long, block long, ends array<long>"), "ends")
    # Only two numbers of each block are put in order, not its document ends.
    order = Window.partitionBy("path").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select("path", "block", F.size("ends").alias("n"), F.array_max("ends").alias("final")).select(
        "path", "block", F.lead("block").over(order).isNull().alias("last"),
        F.coalesce(F.max("final").over(before), F.lit(-1).cast("long")).alias("previous"),
        F.coalesce(F.sum("n").over(before), F.lit(0).cast("long")).alias("number"))
    ends = F.concat("ends", F.when(F.col("last") & (F.coalesce(F.array_max("ends"), F.col("previous")) < F.col("total") - 1),
                                   F.array("total")).otherwise(F.array().cast("array<long>")))
    placed = (found.join(scanned, ["path", "block"]).withColumn("total", F.floor(F.col("length") / width))
              .withColumn("ends", ends))
    starts = F.transform(F.concat(F.array("previous"), "ends"), lambda x: x + 1)
    return (placed.withColumn("starts", starts)
            .select("path", "total", "number", "starts", F.posexplode("ends").alias("i", "end"))
            .select(F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("number") + F.col("i")).alias("document"),
                    F.get("starts", F.col("i")).alias("start"), (F.col("end") - F.get("starts", F.col("i"))).alias("n_tokens"),
                    (F.col("end") < F.col("total")).alias("closed")))
