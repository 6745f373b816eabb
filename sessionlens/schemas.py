"""Column names and schemas shared by every module."""

from pyspark.sql import types as T

# The 15 fields of a W3C extended access-log data line, in log order.
LOG_FIELDS = [
    "date", "time", "s_ip", "cs_method", "cs_uri_stem", "cs_uri_query", "s_port",
    "cs_username", "c_ip", "cs_user_agent", "cs_referer", "sc_status",
    "sc_substatus", "sc_win32_status", "time_taken",
]

# Spark types of the log fields once parsed.
LOG_FIELD_TYPES = {
    "date": T.DateType(),
    "time": T.StringType(),
    "s_ip": T.StringType(),
    "cs_method": T.StringType(),
    "cs_uri_stem": T.StringType(),
    "cs_uri_query": T.StringType(),
    "s_port": T.IntegerType(),
    "cs_username": T.StringType(),
    "c_ip": T.StringType(),
    "cs_user_agent": T.StringType(),
    "cs_referer": T.StringType(),
    "sc_status": T.IntegerType(),
    "sc_substatus": T.IntegerType(),
    "sc_win32_status": T.LongType(),
    "time_taken": T.LongType(),
}

INTEGER_LOG_FIELDS = ["s_port", "sc_status", "sc_substatus", "sc_win32_status", "time_taken"]

REQUEST_COLUMNS = ["source_file", "line_no"] + LOG_FIELDS

# The six session features, in the fixed order both trainers read them.
FEATURES = [
    "clicks", "avg_time_taken", "total_time_taken", "unique_pages",
    "avg_time_per_page", "session_time",
]

# The five features that vote in the box-plot rule; unique_pages never votes.
VOTING_FEATURES = [
    "clicks", "avg_time_taken", "total_time_taken", "avg_time_per_page", "session_time",
]

SESSION_KEYS = ["source_file", "user_ip", "session_seq"]

# Session features as written by the session job, with their types.
SESSION_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("user_ip", T.StringType()),
    T.StructField("session_seq", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("avg_time_taken", T.DoubleType()),
    T.StructField("total_time_taken", T.LongType()),
    T.StructField("unique_pages", T.LongType()),
    T.StructField("avg_time_per_page", T.DoubleType()),
    T.StructField("session_time", T.LongType()),
])

FEATURE_TYPES = {
    "clicks": T.LongType(),
    "avg_time_taken": T.DoubleType(),
    "total_time_taken": T.LongType(),
    "unique_pages": T.LongType(),
    "avg_time_per_page": T.DoubleType(),
    "session_time": T.LongType(),
}

# Training layout: six features then the label.
TRAINING_SCHEMA = T.StructType(
    [T.StructField(f, FEATURE_TYPES[f]) for f in FEATURES]
    + [T.StructField("anomaly", T.IntegerType())]
)

# Default idle gap that closes a session, in seconds. A gap of exactly this
# many seconds stays inside the session.
SESSION_GAP_SECONDS = 1500

# Box-plot whisker factor and the votes that make a session anomalous.
WHISKER_K = 1.5
MIN_VOTES = 4
