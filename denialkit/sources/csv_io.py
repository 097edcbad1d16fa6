"""Headed CSV exchange files, read by column name with declared types.

Spark's CSV reader binds a user schema by position, type inference strips leading zeros,
and neither tells a missing value from the same letters in quotes.  So each file is parsed
by Arrow inside a task, with every column as text, and the columns are cast one by one; a
value that does not parse fails the read.  A task holds one whole file, which may have up to
2 GB; large tables are exchanged as folders of many files.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Records in a part file of a table written as many files.
FILE_RECORDS = 200_000


class CsvSchemaError(ValueError):
    """A CSV file lacks a declared column or holds a value of the wrong type."""


def _as_text(c: str, dtype: T.DataType):
    col = F.col(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("TRUE")).when(~col, F.lit("FALSE"))
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def write_csv(df: DataFrame, path: str, null_value: str = "NA", single_file: bool = True,
              quote_text: bool = False, file_records: int = FILE_RECORDS) -> None:
    """Write ``df`` as headed CSV, replacing earlier output at ``path``.

    Booleans are written TRUE/FALSE, numbers in Spark's shortest exact form and
    missing values as ``null_value`` without quotes.  With ``quote_text`` all text is in
    quotes, so text that equals ``null_value`` stays text.  ``single_file`` writes one part
    file, meant for small exchange tables such as the crosswalk; otherwise a part file has at
    most ``file_records`` records, however few tasks write them, since one task reads it whole.
    """
    text = df.select(*[_as_text(f.name, f.dataType).alias(f.name) for f in df.schema.fields])
    if single_file:
        text, file_records = text.repartition(1), 0
    if quote_text:
        # A file's header is one of its lines.
        (_quoted_lines(text, df.schema, null_value, file_records).write.mode("overwrite")
         .option("maxRecordsPerFile", file_records and file_records + 1).text(path))
        return
    (text.write.mode("overwrite")
     .option("maxRecordsPerFile", file_records)
     .option("header", True)
     .option("nullValue", null_value)
     .option("emptyValue", '""')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def _quoted_lines(text: DataFrame, schema: T.StructType, null_value: str, file_records: int) -> DataFrame:
    """One CSV record per row, with the header first in every partition and again after each
    ``file_records`` records, if that is not 0."""
    def quoted(c: F.Column) -> F.Column:
        return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))

    fields = [F.coalesce(quoted(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name), F.lit(null_value))
              for f in schema.fields]
    header = ",".join('"' + f.name.replace('"', '""') + '"' for f in schema.fields)

    def with_header(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"value": [header]})
        in_file = 0
        for batch in batches:
            lines = pa.record_batch({"value": batch.column("value")})
            while lines.num_rows:
                if file_records and in_file == file_records:
                    yield pa.record_batch({"value": [header]})
                    in_file = 0
                part = lines.slice(0, file_records - in_file) if file_records else lines
                yield part
                in_file += part.num_rows
                lines = lines.slice(part.num_rows)

    return text.select(F.concat_ws(",", *fields).alias("value")).mapInArrow(with_header, "value string")


def read_text_csv(spark: SparkSession, path: str, null_values: Sequence[str] = ()) -> DataFrame:
    """Every field as text.  Fields without quotes that equal one of ``null_values`` are null;
    all others stay exactly as written.  Quotes inside text are doubled, and text may hold
    line breaks.  Files may differ in column order and in columns that the first one lacks."""
    names = spark.read.option("header", True).option("escape", '"').csv(path).columns
    options = arrow_csv.ConvertOptions(
        include_columns=names, column_types={n: pa.string() for n in names}, null_values=list(null_values),
        strings_can_be_null=True, quoted_strings_can_be_null=False)

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                if len(content.as_buffer()):
                    packed = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}.get(file.rsplit(".", 1)[-1])
                    source = pa.input_stream(content.as_buffer(), compression=packed)
                    yield from arrow_csv.open_csv(source, convert_options=options,
                                                  parse_options=arrow_csv.ParseOptions(newlines_in_values=True))

    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, schema)


_BOOL_TEXT = {"TRUE": True, "FALSE": False, "true": True, "false": False,
              "T": True, "F": False}


def _parse(c, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        expr = F.lit(None).cast("boolean")
        for text, value in _BOOL_TEXT.items():
            expr = F.when(c == F.lit(text), F.lit(value)).otherwise(expr)
        return expr
    return F.trim(c).try_cast(dtype)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType,
                   null_values: tuple[str, ...] = ("NA", ""), validate: bool = True) -> DataFrame:
    """Read a headed CSV by column name with declared types.

    Fields without quotes that equal one of ``null_values`` become null; quoted ones stay
    text, but for empty text where "" is a null value.  With ``validate`` the read fails on
    a missing column or on a value that does not parse as its declared type (one more pass
    over the files).
    """
    raw = read_text_csv(spark, path, null_values)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise CsvSchemaError(f"{path}: missing columns {missing}")
    cleaned = {}
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        cleaned[f.name] = F.nullif(c, F.lit("")) if "" in null_values else c
    typed = raw.select(*[_parse(cleaned[f.name], f.dataType).alias(f.name) for f in schema.fields])
    if validate:
        bad = [F.count_if(cleaned[f.name].isNotNull() & _parse(cleaned[f.name], f.dataType).isNull())
               .alias(f.name) for f in schema.fields if not isinstance(f.dataType, T.StringType)]
        if bad:
            counts = raw.agg(*bad).first().asDict()
            wrong = {k: v for k, v in counts.items() if v}
            if wrong:
                raise CsvSchemaError(f"{path}: values that do not parse as declared: {wrong}")
    return typed
