"""Fixed schemas of the feeds, topic messages and archives.

Field lists are the wire formats of the two topics and of the archive
files; their order is part of the format (the archive CSV is positional).
"""

from pyspark.sql import types as T

# Fields of one quake message on topic `earthquakes`, in wire order.
QUAKE_MESSAGE_FIELDS = [
    ("id", T.StringType()), ("place", T.StringType()), ("magnitude", T.DoubleType()),
    ("magType", T.StringType()), ("time", T.LongType()), ("time_str", T.StringType()),
    ("longitude", T.DoubleType()), ("latitude", T.DoubleType()), ("depth", T.DoubleType()),
    ("tsunami", T.StringType()), ("sig", T.DoubleType()), ("type", T.StringType()),
    ("status", T.StringType()), ("gap", T.DoubleType()), ("rms", T.DoubleType()),
]

# Fields of one fire message on topic `wildfires`, in wire order.
FIRE_MESSAGE_FIELDS = [
    ("latitude", T.DoubleType()), ("longitude", T.DoubleType()), ("brightness", T.DoubleType()),
    ("scan", T.DoubleType()), ("track", T.DoubleType()), ("acq_date", T.StringType()),
    ("acq_time", T.StringType()), ("satellite", T.StringType()), ("confidence", T.StringType()),
    ("version", T.StringType()), ("type", T.StringType()), ("daynight", T.StringType()),
    ("location", T.StringType()),
]


def struct_of(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


QUAKE_MESSAGE = struct_of(QUAKE_MESSAGE_FIELDS)
FIRE_MESSAGE = struct_of(FIRE_MESSAGE_FIELDS)
QUAKE_MESSAGE_NAMES = [n for n, _ in QUAKE_MESSAGE_FIELDS]
FIRE_MESSAGE_NAMES = [n for n, _ in FIRE_MESSAGE_FIELDS]

# Archive files: the message fields followed by the event time.
QUAKE_ARCHIVE_FIELDS = QUAKE_MESSAGE_FIELDS + [("event_time", T.TimestampType())]
FIRE_ARCHIVE_FIELDS = FIRE_MESSAGE_FIELDS + [("event_time", T.TimestampType())]

QUAKE_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
    T.StructField("properties", T.StructType([
        T.StructField("place", T.StringType()), T.StructField("mag", T.DoubleType()),
        T.StructField("magType", T.StringType()), T.StructField("time", T.LongType()),
        T.StructField("updated", T.LongType()), T.StructField("tsunami", T.IntegerType()),
        T.StructField("sig", T.DoubleType()), T.StructField("net", T.StringType()),
        T.StructField("type", T.StringType()), T.StructField("status", T.StringType()),
        T.StructField("gap", T.DoubleType()), T.StructField("rms", T.DoubleType()),
    ])),
])

# One fetch of the recent-earthquakes GeoJSON feed.
QUAKE_POLL = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("features", T.ArrayType(QUAKE_FEATURE)),
])

# A GeoJSON document as the feed serves it.
QUAKE_FEED_DOCUMENT = T.StructType([T.StructField("features", T.ArrayType(QUAKE_FEATURE))])

# Broker records in the source row layout of a topic reader.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Columns of a fire detection CSV row as the feed delivers it.
FIRE_FEED_ROW = T.StructType([
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("bright_ti4", T.DoubleType()), T.StructField("brightness", T.DoubleType()),
    T.StructField("scan", T.DoubleType()), T.StructField("track", T.DoubleType()),
    T.StructField("acq_date", T.StringType()), T.StructField("acq_time", T.IntegerType()),
    T.StructField("satellite", T.StringType()), T.StructField("instrument", T.StringType()),
    T.StructField("confidence", T.StringType()), T.StructField("version", T.StringType()),
    T.StructField("bright_ti5", T.DoubleType()), T.StructField("bright_t31", T.DoubleType()),
    T.StructField("frp", T.DoubleType()), T.StructField("daynight", T.StringType()),
    T.StructField("type", T.IntegerType()),
])

# Stored fire feed rows: the fetch and row position, then the feed's columns.
FIRE_DETECTION = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("row_no", T.IntegerType())]
                              + FIRE_FEED_ROW.fields)
