"""Headed CSV readers and writers that bind columns by header name.

An explicit Spark schema binds CSV columns by *position*, so the readers here read every field
as text with the header, check that the required names are present, and cast by name. Extra
columns are dropped and column order never matters. Fields follow RFC 4180: quoted when they
hold commas, quotes (doubled) or line breaks; empty fields are NULL; the text ``NA`` stays text;
leading and trailing blanks are kept.

A file whose quoted fields may hold line breaks can only be read from its start, by a single task. Most
files hold none, which one parallel look at their lines tells; those are split among tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from spokeshare.sources.tables import STATIONS_SCHEMA, TRIPS_SCHEMA, MissingColumnError

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def files_with_breaks(spark: SparkSession, path: str) -> list[str]:
    """The files of which some field holds a line break: a line there has an odd number of quotes.

    A return inside a line may be part of a field too.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    inner_return = F.instr(line, "\r").between(1, F.length(line) - 1)
    lines = spark.read.text(path, lineSep="\n").where((quotes % 2 == 1) | inner_return)
    return [r.file_path for r in lines.select("_metadata.file_path").distinct().collect()]


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All fields of headed CSV as text, every file without line breaks in its fields split among tasks."""
    whole = spark.read.options(**CSV_OPTIONS).csv(path)
    lines = spark.read.options(**CSV_OPTIONS | {"multiLine": "false"}).schema(whole.schema).csv(path)
    broken = files_with_breaks(spark, path)
    if not broken:
        return lines
    is_broken = F.col("_metadata.file_path").isin(broken)
    return lines.where(~is_broken).union(whole.where(is_broken))


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType, table: str) -> DataFrame:
    """Read headed CSV as text and cast each declared column by its header name."""
    raw = read_csv_text(spark, path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise MissingColumnError(f"{table} CSV is missing required column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampNTZType):
            cols.append(F.to_timestamp_ntz(c, F.lit(TIMESTAMP_FORMAT)).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(cols)


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed trips from headed CSV files."""
    return read_csv_by_name(spark, path, TRIPS_SCHEMA, "trips")


def read_stations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed station register from headed CSV (booleans as True/False or true/false)."""
    return read_csv_by_name(spark, path, STATIONS_SCHEMA, "stations")


def csv_text(df: DataFrame) -> DataFrame:
    """Columns rendered as CSV text: timestamps with microseconds, booleans as written."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampNTZType):
            cols.append(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(cols)


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write headed RFC 4180 CSV, replacing ``path``; blanks and line breaks are preserved."""
    out = csv_text(df)
    if files is not None:
        out = out.coalesce(files)
    out.write.mode("overwrite").options(
        header="true",
        quote='"',
        escape='"',
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        quoteAll="false",
        emptyValue='""',
    ).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a typed table as Parquet, replacing ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
