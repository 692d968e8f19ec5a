"""Column names, types and fixed vocabularies of the task data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 11 business columns of a task, in table order.
TASK_COLUMNS = [
    "task_uid", "identifier", "command", "start_time", "frequency",
    "frequency_interval", "notify_operator", "is_notify_on_failure",
    "is_enabled", "is_deleted", "notify_level",
]
PERIOD_COLUMNS = ["sys_start_time", "sys_end_time"]
TASK_TABLE_COLUMNS = TASK_COLUMNS + PERIOD_COLUMNS

TASK_TYPES = {
    "task_uid": T.StringType(), "identifier": T.StringType(), "command": T.StringType(),
    "start_time": T.StringType(), "frequency": T.StringType(),
    "frequency_interval": T.IntegerType(), "notify_operator": T.StringType(),
    "is_notify_on_failure": T.BooleanType(), "is_enabled": T.BooleanType(),
    "is_deleted": T.BooleanType(), "notify_level": T.StringType(),
    "sys_start_time": T.TimestampNTZType(), "sys_end_time": T.TimestampNTZType(),
}

# Text columns compared ignoring case by the task diff.
TASK_TEXT_COLUMNS = ["task_uid", "identifier", "command", "start_time", "frequency",
                     "notify_operator", "notify_level"]

# Document property name of each task column, as the task folder spells them.
DOCUMENT_PROPERTIES = {
    "task_uid": "TaskUid",
    "identifier": "Identifier",
    "command": "TSQLCommand",
    "start_time": "StartTime",
    "frequency": "Frequency",
    "frequency_interval": "FrequencyInterval",
    "notify_operator": "NotifyOnFailureOperator",
    "is_notify_on_failure": "IsNotifyOnFailure",
    "is_enabled": "IsEnabled",
    "is_deleted": "IsDeleted",
    "notify_level": "NotifyLevelEventlog",
}

# Property names used when writing documents (this exact spelling, two of them
# differing in case from DOCUMENT_PROPERTIES; readers match names case-blind).
WRITTEN_PROPERTIES = {
    "task_uid": "TaskUid",
    "identifier": "Identifier",
    "command": "TSQLCommand",
    "start_time": "StartTime",
    "frequency": "Frequency",
    "frequency_interval": "FrequencyInterval",
    "notify_operator": "NotifyOnFailureOperator",
    "is_notify_on_failure": "IsNotifyOnfailure",
    "is_enabled": "IsEnabled",
    "is_deleted": "IsDeleted",
    "notify_level": "NotifyLevelEventLog",
}

# Schedule frequencies and event-log notification levels, canonical spelling.
FREQUENCIES = ["Day", "Hour", "Minute", "Second"]
NOTIFY_LEVELS = ["Never", "OnSuccess", "OnFailure", "Always"]

# Open-ended period end of a current row.
END_OF_TIME = "9999-12-31 23:59:59"

EXECUTION_COLUMNS = ["execution_id", "task_uid", "start_date_time", "end_date_time",
                     "is_error", "result_message", "month_of_year"]

EXECUTION_SCHEMA = T.StructType([
    T.StructField("execution_id", T.LongType()),
    T.StructField("task_uid", T.StringType()),
    T.StructField("start_date_time", T.TimestampNTZType()),
    T.StructField("end_date_time", T.TimestampNTZType()),
    T.StructField("is_error", T.BooleanType()),
    T.StructField("result_message", T.StringType()),
    T.StructField("month_of_year", T.IntegerType()),
])

JOB_COLUMNS = ["job_id", "job_name", "description", "date_modified", "replica"]

TASK_SCHEMA = T.StructType([T.StructField(c, TASK_TYPES[c]) for c in TASK_TABLE_COLUMNS])
