"""Claims stored as one table per service month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from denialkit.schemas import INPUT_SCHEMAS
from denialkit.sources.panel_store import exists
from denialkit.sources.tables import check_schema

# Place of a month's table below the folder of all tables.
MONTH_TABLE = "{table}_{year:04d}_{month:02d}.parquet"


class MissingMonth(FileNotFoundError):
    """A requested month has no table."""


def read_months(spark: SparkSession, folder: str, table: str, first_year: int, last_year: int,
                template: str = MONTH_TABLE) -> DataFrame:
    """All rows of ``table`` in the service years from ``first_year`` to ``last_year``.

    The stored tables hold neither year nor month; both come from the table's place, which
    ``template`` describes.  Tables of other years are never opened.  A month without a
    table stops the read with ``MissingMonth``; a month without rows has an empty table.
    """
    places = {f"{folder.rstrip('/')}/{template.format(table=table, year=year, month=month)}": (year, month)
              for year in range(first_year, last_year + 1) for month in range(1, 13)}
    missing = [p for p in places if not exists(spark, p)]
    if missing:
        raise MissingMonth(f"{len(missing)} of {len(places)} months of {table} have no table: {', '.join(missing)}")
    declared = INPUT_SCHEMAS[table]
    stored = T.StructType([f for f in declared.fields if f.name not in ("year", "month")])
    if not places:
        return spark.createDataFrame([], declared)
    check_schema(spark.read.parquet(next(iter(places))).schema, stored, next(iter(places)))
    # Neither number is taken from the path of each row's file, which costs more than a whole build.
    place = f"{folder.rstrip('/')}/{template}".removesuffix("/year={year}/month={month}")
    if not place.endswith(template):
        rows = spark.read.schema(declared).option("basePath", place.format(table=table)).parquet(*places)
        return rows.select(*declared.names)
    return reduce(DataFrame.union, [
        spark.read.schema(stored).parquet(path)
        .select("*", F.lit(year).alias("year"), F.lit(month).alias("month")).select(*declared.names)
        for path, (year, month) in places.items()])
