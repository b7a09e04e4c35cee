"""Declared schemas of the input tables and of the records the jobs produce.

Inputs are read with these schemas rather than inferred ones, so a file with a
missing or retyped column fails at the scan instead of deep inside a job.
"""

from pyspark.sql import types as T

PERSON_NAMES = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("first", T.StringType(), True),
        T.StructField("last", T.StringType(), True),
    ]
)

PERSON_GENDERS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("gender", T.StringType(), True),
    ]
)

EMPLOYMENT = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("jobTitle", T.StringType(), True),
    ]
)

# A person's profile: name, the required gender and an optional job title.
PROFILE = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("first", T.StringType(), True),
        T.StructField("last", T.StringType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("jobTitle", T.StringType(), True),
    ]
)

# Raw lines of a labelled message file: ``label,text``.
SMS_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

# Lines received from socket relays.
STREAM_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("host", T.StringType(), False),
        T.StructField("sent_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

RELAY_MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType(), False),
        T.StructField("host", T.StringType(), False),
        T.StructField("sent_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

LABELLED_TEXT = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("label", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
    ]
)

# One word and how often it occurs.
WORD_FREQUENCY = T.StructType(
    [
        T.StructField("word", T.StringType(), True),
        T.StructField("frequency", T.LongType(), False),
    ]
)
