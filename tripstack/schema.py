"""Names and types of the trip data and of the raw layer built from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 columns of a monthly trip file, in file order, with the Spark type each should have.
TRIP_COLUMN_TYPES: list[tuple[str, str]] = [
    ("hvfhs_license_num", "string"),
    ("dispatching_base_num", "string"),
    ("originating_base_num", "string"),
    ("request_datetime", "timestamp_ntz"),
    ("on_scene_datetime", "timestamp_ntz"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("trip_miles", "double"),
    ("trip_time", "bigint"),
    ("base_passenger_fare", "double"),
    ("tolls", "double"),
    ("bcf", "double"),
    ("sales_tax", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("tips", "double"),
    ("driver_pay", "double"),
    ("shared_request_flag", "string"),
    ("shared_match_flag", "string"),
    ("access_a_ride_flag", "string"),
    ("wav_request_flag", "string"),
    ("wav_match_flag", "string"),
    ("cbd_congestion_fee", "double"),
]

TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_COLUMN_TYPES]

# Raw-layer contexts: table name -> its columns, in order. Together they cover the 25 trip columns once.
DEFAULT_CONTEXTS: dict[str, list[str]] = {
    "raw_dispatch_base": [
        "hvfhs_license_num",
        "dispatching_base_num",
        "originating_base_num",
    ],
    "raw_trip_time_location": [
        "request_datetime",
        "on_scene_datetime",
        "pickup_datetime",
        "dropoff_datetime",
        "PULocationID",
        "DOLocationID",
        "trip_miles",
        "trip_time",
    ],
    "raw_fare_payment": [
        "base_passenger_fare",
        "tolls",
        "bcf",
        "sales_tax",
        "congestion_surcharge",
        "airport_fee",
        "tips",
        "driver_pay",
        "cbd_congestion_fee",
    ],
    "raw_request_flags": [
        "shared_request_flag",
        "shared_match_flag",
        "access_a_ride_flag",
        "wav_request_flag",
        "wav_match_flag",
    ],
}

RAW_TABLES: list[str] = list(DEFAULT_CONTEXTS)

# Key columns every raw table starts with.
TRIP_KEY = "trip_id"
PARTITION_COL = "processed_date"

# Lineage columns: which monthly file a row came from, and where it sits in storage.
SOURCE_FILE = "source_file"
SOURCE_MONTH = "source_month"
SOURCE_PATH = "source_path"
SOURCE_ROW = "source_row"
LINEAGE_COLUMNS = [SOURCE_FILE, SOURCE_PATH, SOURCE_ROW]

# Monthly file names at the source: fhvhv_tripdata_yyyy-MM.parquet
FILE_PREFIX = "fhvhv_tripdata_"
FILE_SUFFIX = ".parquet"


def month_file_name(month: str) -> str:
    """File name of a month (``yyyy-MM``) at the source."""
    return f"{FILE_PREFIX}{month}{FILE_SUFFIX}"


_SIMPLE_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
}


def spark_type(name: str) -> T.DataType:
    """Spark type from its short SQL name (the names ``DataType.simpleString`` prints)."""
    return _SIMPLE_TYPES[name]


def trip_schema() -> T.StructType:
    """The expected schema of one monthly trip file; every column nullable."""
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in TRIP_COLUMN_TYPES])
