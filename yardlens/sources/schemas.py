"""Declared schemas of the raw extracts and of the tables the jobs exchange.

Nothing is inferred: every reader passes one of these, so a wrong file fails
fast instead of silently changing a column type.
"""

from pyspark.sql import types as T

PARTS = T.StructType(
    [
        T.StructField("PartRno", T.LongType()),
        T.StructField("PartId", T.StringType()),
        T.StructField("LongName", T.StringType()),
    ]
)

SALE_LINES = T.StructType(
    [
        T.StructField("PosSaleDtlRno", T.LongType()),
        T.StructField("PosSaleHdrRno", T.LongType()),
        T.StructField("PartRno", T.LongType()),
        T.StructField("Seq", T.IntegerType()),
        T.StructField("PartPriceRno", T.LongType()),
        T.StructField("Qty", T.IntegerType()),
        T.StructField("UnitPrice", T.DecimalType(18, 2)),
        T.StructField("ExtPrice", T.DecimalType(18, 2)),
        T.StructField("CreDtTm", T.TimestampNTZType()),
    ]
)

VEHICLES = T.StructType(
    [
        T.StructField("VehicleRno", T.LongType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Make", T.StringType()),
        T.StructField("Model", T.StringType()),
        T.StructField("Color", T.StringType()),
        T.StructField("YardDtTm", T.TimestampNTZType()),
        T.StructField("CrushDtTm", T.TimestampNTZType()),
    ]
)

DAILY_SALES = T.StructType(
    [
        T.StructField("TotalPartsSold", T.LongType()),
        T.StructField("TotalPrice", T.DecimalType(18, 2)),
        T.StructField("Date", T.DateType()),
    ]
)

# Table name in a data folder -> declared schema.
TABLES = {
    "parts": PARTS,
    "pos_sale_details": SALE_LINES,
    "vehicles": VEHICLES,
}
