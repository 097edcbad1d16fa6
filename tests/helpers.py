"""Shared test helpers: building small tables and comparing results."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from denialkit.schemas import CLAIM_HEADERS, CLAIM_LINES


def norm(v, places: int = 9):
    import datetime as dt
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), 2)
    return v


def rows_of(df: DataFrame, places: int = 9) -> list[tuple]:
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=repr)


def rows_of_tuples(rows, places: int = 9) -> list[tuple]:
    return sorted((tuple(norm(x, places) for x in r) for r in rows), key=repr)


def headers_df(spark: SparkSession, rows) -> DataFrame:
    """Claim headers from (year, month, bene, claim, code) tuples; arrival at service month."""
    import datetime as dt
    full = [(b, c, code, y, m, dt.datetime(y, m, 15)) for y, m, b, c, code in rows]
    return spark.createDataFrame(full, CLAIM_HEADERS)


def lines_df(spark: SparkSession, rows) -> DataFrame:
    """Claim lines from (year, month, bene, claim, npi, charge) tuples."""
    import datetime as dt
    full = [(b, c, i + 1, npi, None if chg is None else Decimal(str(chg)), y, m, dt.datetime(y, m, 15))
            for i, (y, m, b, c, npi, chg) in enumerate(rows)]
    return spark.createDataFrame(full, CLAIM_LINES)
