"""Small-cell suppression for exported summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Exported cells resting on fewer providers than this are masked.
MIN_CELL_PROVIDERS = 11


def mask_small_cells(df: DataFrame, count_col: str, masked_cols: list[str],
                     threshold: int = MIN_CELL_PROVIDERS) -> DataFrame:
    """Add ``masked`` (count below threshold) and null the listed columns there.

    No row is removed; a null count counts as masked.
    """
    masked = F.coalesce(F.col(count_col) < F.lit(threshold), F.lit(True))
    return (df.withColumn("masked", masked)
            .withColumns({c: F.when(~F.col("masked"), F.col(c)) for c in masked_cols}))
