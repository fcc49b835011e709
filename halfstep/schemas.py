"""Fixed schemas of the message logs, the decoded records and the saved state.

Nothing is inferred: every reader binds data to one of these schemas.
"""

from pyspark.sql import types as T

# A landed message: arrival position, queue receive time and the raw body.
LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

READING_COLUMNS = ["seq", "id", "timestamp", "value"]
SENSOR_COLUMNS = ["seq", "id", "name", "enabled", "unit"]
OUTPUT_COLUMNS = ["seq", "id", "timestamp", "value", "unit", "name"]
REJECT_COLUMNS = ["log", "seq", "payload", "reason"]

OUTPUT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("name", T.StringType()),
])

# One row per sensor id of a saved state: configuration side and average side.
STATE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("has_sensor", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("unit", T.StringType()),
    T.StructField("sensor_seq", T.LongType()),
    T.StructField("has_average", T.BooleanType()),
    T.StructField("average", T.DoubleType()),
    T.StructField("average_seq", T.LongType()),
])
STATE_COLUMNS = [f.name for f in STATE_SCHEMA.fields]

# Event kinds of the merged, seq-ordered event table.
KIND_READING = "reading"
KIND_SENSOR = "sensor"
# A snapshot's saved average, placed at the snapshot's source mark.
KIND_SEED_AVERAGE = "seed_average"

# Table names inside a tables folder.
READING_LOG = "reading_messages"
SENSOR_LOG = "sensor_messages"
SAVED_SENSORS = "saved_sensors"
SAVED_AVERAGES = "saved_averages"
MANIFEST = "snapshot_manifest"
RETIRED = "retired_sensors"

FORMAT_VERSION = 1

# Both logs classified once: typed fields, a reject reason, the payload of rejects.
STAGED_SCHEMA = T.StructType([
    T.StructField("log", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("unit", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload", T.StringType()),
])
