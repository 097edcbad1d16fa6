"""Parquet inputs with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from denialkit.schemas import INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise when a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            # Parquet stores timestamps with or without zone; both read as TimestampType
            # or TimestampNTZType.  Only the former is accepted.
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str,
               validate: bool = True) -> DataFrame:
    """Read one input table with its declared schema.

    With ``validate`` the file schema (Parquet footer only, no data read) is
    compared with the declaration first, so a renamed or retyped column fails
    the run instead of silently reading as nulls.
    """
    declared = INPUT_SCHEMAS[name]
    path = table_path(data_dir, name)
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def scan_claims(df: DataFrame, year_start: int, year_end: int) -> DataFrame:
    """Rows of a claim table whose service year lies in [year_start, year_end].

    The predicate is on a plain column, so it reaches the Parquet scan as a
    pushed filter (and prunes partitions when the table is partitioned by year).
    """
    return df.where(F.col("year").between(F.lit(year_start), F.lit(year_end)))


def read_claims(spark: SparkSession, data_dir: str, year_start: int | None = None,
                year_end: int | None = None, validate: bool = True) -> tuple[DataFrame, DataFrame]:
    """Claim headers and service lines, optionally restricted to a year range."""
    headers = read_table(spark, data_dir, "claim_headers", validate)
    lines = read_table(spark, data_dir, "claim_lines", validate)
    if year_start is not None and year_end is not None:
        headers = scan_claims(headers, year_start, year_end)
        lines = scan_claims(lines, year_start, year_end)
    return headers, lines
