"""Declared schemas and the column names every operator agrees on."""

from pyspark.sql import types as T

DATE = "date"
SHOP = "shop"
ITEM = "item"
SALE = "sale"
KEYS = (SHOP, ITEM)
CELL = (DATE, SHOP, ITEM)

# Forecast horizon in days and rows, the look-backs of the window features and
# the value undefined features are replaced with.
HORIZON = 28
INTERVALS = (1, 2, 10)
GEOMETRIC_INTERVALS = (1, 2, 4, 8, 16, 32, 64, 128, 256, 512)
FILL_VALUE = 1

FACT_SCHEMA = T.StructType(
    [
        T.StructField(DATE, T.DateType()),
        T.StructField(SHOP, T.LongType()),
        T.StructField(ITEM, T.LongType()),
        T.StructField(SALE, T.IntegerType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField(SHOP, T.LongType()),
        T.StructField(ITEM, T.LongType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("sold_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("shop_tz", T.StringType()),
        T.StructField("till", T.StringType()),
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField(SHOP, T.LongType()),
        T.StructField(ITEM, T.LongType()),
        T.StructField("prediction", T.ArrayType(T.DoubleType())),
    ]
)

PARAMS_SCHEMA = T.StructType(
    [
        T.StructField(SHOP, T.LongType()),
        T.StructField(ITEM, T.LongType()),
        T.StructField("amp", T.DoubleType()),
        T.StructField("phase", T.DoubleType()),
    ]
)

LONG_FORECAST_SCHEMA = T.StructType(
    [
        T.StructField(SHOP, T.LongType()),
        T.StructField(ITEM, T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)
