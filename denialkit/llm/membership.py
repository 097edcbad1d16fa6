"""A filter of fixed size for 64-bit keys, sent to every task.

It lets most rows without a partner go before a join.  It never loses a key; some
foreign keys pass, and the join that follows removes them.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the filter if its maker gives no other number: 2 MB, whatever the number of keys.
# With very many keys all rows pass, and the join alone decides.
FILTER_BITS = 1 << 24


def bitmap_of(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> Broadcast:
    """Broadcast bitmap with the bit ``key mod bits`` set for every key.

    The bits are combined per 64-bit word on the executors; at most
    ``bits / 64`` words reach the Spark driver.
    """
    bit = F.pmod(F.col(column), F.lit(bits)).cast("int")
    words = (keys.where(F.col(column).isNotNull())
             .groupBy(F.shiftright(bit, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))")).alias("bits"))
             .toPandas())
    bitmap = np.zeros(bits // 64, dtype=np.int64)
    bitmap[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def holds(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each (unsigned) key may be among the filter's keys."""
    spot = keys % np.uint64(64 * len(bitmap))
    word = bitmap.view(np.uint64)[(spot >> np.uint64(6)).astype(np.int64)]
    return (word >> (spot & np.uint64(63)) & np.uint64(1)).astype(bool)
