"""File scans and sinks: CSV, delimited text, JSON lines, Parquet and text lines.

CSV round trips keep every value: timestamps are written with microseconds,
NULL is an empty unquoted field and an empty string a quoted empty field, and
reads bind an explicit schema so nothing depends on inference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FORMATS = ("parquet", "csv", "json", "text")
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Marks NULL on reads so that an unquoted empty field is NULL and a quoted one is ''.
_NO_NULL_TOKEN = "\u0000"
NULL_TOKEN = "\\N"


def _csv_read_options(header: bool, sep: str, multi_line: bool = True) -> dict[str, str]:
    return {"header": str(header).lower(), "sep": sep, "multiLine": str(multi_line).lower(),
            "nullValue": _NO_NULL_TOKEN, "timestampNTZFormat": TIMESTAMP_FORMAT,
            "timestampFormat": TIMESTAMP_FORMAT, "mode": "PERMISSIVE"}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True, infer: bool = False, sep: str = ",",
             multi_line: bool = True) -> DataFrame:
    """CSV scan. With no schema and no inference every column is a string.

    Without ``multi_line`` fields hold no line breaks, and several tasks share a large file.
    """
    reader = spark.read.options(**_csv_read_options(header, sep, multi_line))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ";",
                   header: bool = True, corrupt_column: str | None = "_corrupt_record") -> DataFrame:
    """Typed scan of delimited text bound by position; malformed lines keep their raw text."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if corrupt_column:
        schema = StructType(list(schema.fields)).add(corrupt_column, "string")
    reader = spark.read.options(**_csv_read_options(header, sep)).schema(schema)
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON-lines scan; the schema is inferred when none is given."""
    reader = spark.read.option("timestampNTZFormat", TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_files(spark: SparkSession, path: str, fmt: str,
               schema: StructType | str | None = None) -> DataFrame:
    """Scan a file drop in ``fmt``: csv (with header), json (lines) or parquet."""
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "json":
        return read_json(spark, path, schema)
    if fmt == "parquet":
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    raise ValueError(f"unknown input format {fmt!r}")


def read_documents(spark: SparkSession, path: str, schema: StructType | str,
                   fmt: str = "json") -> DataFrame:
    """Scan an exported document collection with its declared nested schema.

    Exports are JSON lines (or Parquet); binding the schema keeps nested
    structs and arrays typed instead of inferring them from a sample.
    """
    return read_files(spark, path, fmt, schema)


def text_lines(df: DataFrame, sep: str = "\t", null_token: str = NULL_TOKEN) -> DataFrame:
    """One text line per row: columns as text joined by ``sep``, NULL as ``null_token``."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit(null_token)) for c in df.columns]
    return df.select(F.concat_ws(sep, *cols).alias("value"))


def write_files(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] | None = None, mode: str = "overwrite",
                replace_partitions_only: bool = False) -> None:
    """Write ``df`` in ``fmt`` (parquet, csv with header, json lines or text lines).

    ``replace_partitions_only`` overwrites just the partitions present in
    ``df`` and leaves the others readable. Unknown formats are refused.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}")
    data = text_lines(df) if fmt == "text" else df
    writer = data.write.mode(mode)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", "true").option("timestampNTZFormat", TIMESTAMP_FORMAT) \
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false") \
              .option("timestampFormat", TIMESTAMP_FORMAT).option("encoding", "UTF-8").csv(path)
    elif fmt == "json":
        writer.option("timestampNTZFormat", TIMESTAMP_FORMAT) \
              .option("timestampFormat", TIMESTAMP_FORMAT).option("ignoreNullFields", "false") \
              .json(path)
    elif fmt == "text":
        writer.text(path)
    else:
        writer.parquet(path)


def write_or_mark_empty(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write ``df``; when it has no rows, write only an empty marker under ``path/empty``.

    Returns True when rows were written.
    """
    if df.limit(1).count() == 0:
        df.sparkSession.createDataFrame([("",)], "value string").write.mode("overwrite") \
            .text(f"{path}/empty")
        return False
    write_files(df, path, fmt)
    return True
