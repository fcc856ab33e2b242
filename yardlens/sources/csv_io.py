"""CSV sources and sinks.

Reports are written with one header row and no row-number column, and
leading or trailing spaces inside values are kept (part names differ by them). Array
columns are written as JSON text, so names holding commas, quotes or
non-ASCII characters survive the round trip. In text columns a line break is written as
``\\n`` or ``\\r``, a backslash as two, and null as ``\\N``, so each record is one line and
null differs from empty text; ``read_csv_report`` undoes all this with the declared schema.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardlens.sources.schemas import DAILY_SALES

# Date layout of the yard's daily sales export, e.g. 3/7/2022.
SALES_EXPORT_DATE_FORMAT = "M/d/yyyy"


def read_daily_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily sales export: header, UTF-8 with a byte-order mark, ``M/d/yyyy`` dates.

    The schema is declared (no inference); a malformed row or date fails the
    read instead of becoming null. Spark's CSV reader drops the byte-order mark
    before the header.
    """
    return (
        spark.read.schema(DAILY_SALES)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("dateFormat", SALES_EXPORT_DATE_FORMAT)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )


NULL_TEXT = r"\N"
LINE_BREAKS = {"\n": r"\n", "\r": r"\r"}


def one_line(text: Column) -> Column:
    """Text without line breaks, from which ``original_text`` restores the value."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, code in LINE_BREAKS.items():
        out = F.replace(out, F.lit(char), F.lit(code))
    return F.coalesce(out, F.lit(NULL_TEXT))


def original_text(text: Column) -> Column:
    def with_breaks(piece: Column) -> Column:
        for char, code in LINE_BREAKS.items():
            piece = F.replace(piece, F.lit(code), F.lit(char))
        return piece

    # Between doubled backslashes, a single one always starts a code.
    decoded = F.array_join(F.transform(F.split(text, r"\\\\"), with_breaks), "\\")
    # The reader gives empty text as null.
    return F.when(text.isNull(), "").when(text != NULL_TEXT, F.when(text.contains("\\"), decoded).otherwise(text))


def csv_ready(df: DataFrame, as_is: Collection[str] = ()) -> DataFrame:
    """Turn array and struct columns into JSON text and text into single lines, except columns ``as_is``."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        elif isinstance(field.dataType, T.StringType) and field.name not in as_is:
            cols.append(one_line(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv_report(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as header CSV into a new folder ``path`` (an existing folder is an error)."""
    writer = (
        csv_ready(df, partition_by or ())
        .write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by ``write_csv_report`` back with its declared schema."""
    text_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)) else f.dataType)
            for f in schema.fields
        ]
    )
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.from_json(F.col(f.name), f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(original_text(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return raw.select(*cols)


# Timestamp layouts accepted in a vehicle export, tried in order.
VEHICLE_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd", "M/d/yyyy H:mm", "M/d/yyyy")


def lenient_timestamp(column: str):
    """Parse a text column as a zone-less timestamp; a value no layout fits becomes null."""
    text = F.trim(F.col(column))
    parsed = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in VEHICLE_TIME_FORMATS]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def read_vehicles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a vehicle export with a header, all columns as text, into the vehicles schema.

    Dates that cannot be parsed and years that are not numbers become null
    rather than failing the read, so such a stay is repaired or dropped like one
    with a missing date.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.select(
        F.col("VehicleRno").try_cast("bigint").alias("VehicleRno"),
        F.col("Year").try_cast("int").alias("Year"),
        F.col("Make"),
        F.col("Model"),
        F.col("Color"),
        lenient_timestamp("YardDtTm").alias("YardDtTm"),
        lenient_timestamp("CrushDtTm").alias("CrushDtTm"),
    )


# Stands for a missing value while a file is read; no text of an export holds it.
MISSING = "\ue000"


def calendar_day(column: str) -> Column:
    """Text as a date; null unless it is a real day written ``yyyy-MM-dd``."""
    return F.try_to_timestamp(F.col(column), F.lit("yyyy-MM-dd")).cast("date")


def read_vehicle_days_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a vehicle export with entry and removal days, as spreadsheets write it.

    Quoted text may hold commas, doubled quotes, backslashes and line breaks. A field with
    nothing in it is null, an empty pair of quotes is empty text. A file with quoted line breaks
    can't be cut, so large exports should come as several files.
    """
    text = [T.StructField(name, T.StringType()) for name in ("Make", "Model", "Color", "YardEnterDate", "YardRemovalDate")]
    schema = T.StructType([T.StructField("VehicleRno", T.LongType()), T.StructField("Year", T.IntegerType()), *text])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("nullValue", MISSING)
        .csv(path)
    )
    return raw.withColumns({name: calendar_day(name) for name in ("YardEnterDate", "YardRemovalDate")})
