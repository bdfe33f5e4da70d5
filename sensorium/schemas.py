"""Field names of the messages, and the schema of the stored dimension.

Field names and order are part of the message formats: the event topic carries
five reading fields, the result topic four summary fields.
"""

from pyspark.sql import types as T

# The five fields of one reading on the event topic, in published order.
EVENT_FIELDS = ("device_id", "type_id", "event_time", "temperature", "humidity")

# The four fields of one published window result, in published order.
RESULT_FIELDS = ("window_time", "type_name", "avg_temperature", "median_humidity")

DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type_name", T.StringType()),
    ]
)

# Constraints of the stored device-type dimension.
TYPE_NAME_MAX_CHARS = 100

SUMMARY_COLUMNS = (
    "window_start",
    "type_id",
    "window_time",
    "type_name",
    "avg_temperature",
    "median_humidity",
)
