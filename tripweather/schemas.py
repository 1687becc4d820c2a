"""Column names and declared schemas of the inputs and stored tables."""

from pyspark.sql import types as T

# The nine daily weather measures, in the positional order of the weather
# archive response.
MEASURES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "daylight_duration",
    "sunshine_duration",
    "precipitation_sum",
    "precipitation_hours",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
]

CITY_LOCATION = "L000-00000"

# One monthly trip file as published, with the file it came from.
TRIP_RECORD_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.LongType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("Airport_fee", T.DoubleType()),
])

TRIP_RECORD_COLUMNS = [f.name for f in TRIP_RECORD_SCHEMA.fields]

# The trip store: one row per trip, partitioned by the month of its file.
TRIP_STORE_SCHEMA = T.StructType([
    T.StructField("pickup_ts", T.TimestampNTZType()),
    T.StructField("pickup_date", T.DateType()),
    T.StructField("pickup_zone", T.IntegerType()),
    T.StructField("dropoff_zone", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("source_month", T.StringType()),
])

TRIP_STORE_COLUMNS = ["source_month", "pickup_ts", "pickup_date", "pickup_zone",
                      "dropoff_zone", "trip_distance", "total_amount"]

_FLOATS = [T.StructField(m, T.FloatType()) for m in MEASURES]
_FLOAT_ARRAYS = [T.StructField(m, T.ArrayType(T.FloatType())) for m in MEASURES]
_TEXTS = [T.StructField(m, T.StringType()) for m in MEASURES]

WEATHER_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("location_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("time_start", T.LongType()),
    T.StructField("time_end", T.LongType()),
    T.StructField("interval_seconds", T.LongType()),
    T.StructField("utc_offset_seconds", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    *_FLOAT_ARRAYS,
])

WEATHER_TEXT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("location_id", T.StringType()),
    T.StructField("date", T.StringType()),
    *_TEXTS,
])

WEATHER_STORE_SCHEMA = T.StructType([
    T.StructField("location_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
    *_FLOATS,
])

# Daily trip counts beside the weather, kept by month.
TRIP_WEATHER_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("trip_count", T.LongType()),
    *_FLOATS,
    T.StructField("month", T.StringType()),
])

WEATHER_HOURLY_SCHEMA = T.StructType([
    T.StructField("location_id", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("utc_offset_seconds", T.IntegerType()),
    T.StructField("temperature_2m", T.FloatType()),
    T.StructField("precipitation", T.FloatType()),
])

TRIP_LOAD_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("source_month", T.StringType()),
])

TRIP_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("date", T.StringType()),
    T.StructField("puid", T.StringType()),
    T.StructField("doid", T.StringType()),
    T.StructField("max_distance", T.StringType()),
])

CATALOG_TABLE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("table_schema", T.StringType()),
    T.StructField("table_type", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "trip_records": TRIP_RECORD_SCHEMA,
    "weather_payloads": WEATHER_PAYLOAD_SCHEMA,
    "weather_text": WEATHER_TEXT_SCHEMA,
    "weather_store": WEATHER_STORE_SCHEMA,
    "trip_requests": TRIP_REQUEST_SCHEMA,
    "catalog_tables": CATALOG_TABLE_SCHEMA,
    "weather_hourly": WEATHER_HOURLY_SCHEMA,
    "trip_loads": TRIP_LOAD_SCHEMA,
}
