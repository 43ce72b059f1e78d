"""Declared schemas of the trip and fare tables and the trip key."""

from pyspark.sql import types as T

#: The four fields that identify a trip.  Uniqueness is never enforced.
TRIP_KEY = ["medallion", "hack_license", "vendor_id", "pickup_datetime"]

#: The part of the trip key that names a driver and cab.
DRIVER_KEY = ["medallion", "hack_license", "vendor_id"]

#: Source-line columns carried by every loaded row: the file a line came
#: from and its 1-based data line number.  Rows equal in both are copies.
LINE_ID = ["src_file", "line_no"]

MONEY = T.DecimalType(10, 2)

TRIP_DATA_FIELDS = [
    T.StructField("medallion", T.StringType()),
    T.StructField("hack_license", T.StringType()),
    T.StructField("vendor_id", T.StringType()),
    T.StructField("rate_code", T.IntegerType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_time_in_secs", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
]

TRIP_FARE_FIELDS = [
    T.StructField("medallion", T.StringType()),
    T.StructField("hack_license", T.StringType()),
    T.StructField("vendor_id", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("fare_amount", MONEY),
    T.StructField("surcharge", MONEY),
    T.StructField("mta_tax", MONEY),
    T.StructField("tip_amount", MONEY),
    T.StructField("tolls_amount", MONEY),
    T.StructField("total_amount", MONEY),
]

LINE_ID_FIELDS = [
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
]

#: The 14 columns of a trip file, in file order.
TRIP_DATA = T.StructType(TRIP_DATA_FIELDS)
#: The 11 columns of a fare file, in file order.
TRIP_FARE = T.StructType(TRIP_FARE_FIELDS)
#: Loaded trip lines: file columns plus the source line.
TRIP_DATA_LINES = T.StructType(TRIP_DATA_FIELDS + LINE_ID_FIELDS)
#: Loaded fare lines: file columns plus the source line.
TRIP_FARE_LINES = T.StructType(TRIP_FARE_FIELDS + LINE_ID_FIELDS)
#: Raw lines as received.
RAW_LINES = T.StructType(LINE_ID_FIELDS + [T.StructField("line", T.StringType())])
#: Partial frequency tables from workers.
FREQ_PARTS = T.StructType([
    T.StructField("worker", T.StringType()),
    T.StructField("value", MONEY),
    T.StructField("freq", T.LongType()),
])

TABLE_SCHEMAS = {
    "trip_data": TRIP_DATA_LINES,
    "trip_fare": TRIP_FARE_LINES,
    "fare_lines": RAW_LINES,
    "term_lines": RAW_LINES,
    "freq_parts": FREQ_PARTS,
}


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise if a column of ``declared`` is missing or has another type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))
