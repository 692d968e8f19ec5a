"""Parameters of one scheduler installation, used as the jobs' defaults."""

from __future__ import annotations

# This installation's instance id; jobs and session tags of other instances are ignored.
INSTANCE_ID = "3f6c2a9e-81d4-4b7a-9c15-7e0d2b6a4f18"
# Database whose tasks the installation schedules; deployed job names start with it.
DATABASE = "opsdb"
# The instant the task snapshot and execution log were taken.
SNAPSHOT_AT = "2024-02-01 00:00:00"
# Availability-group replicas, each holding its own job catalog.
REPLICAS = ["replica-a", "replica-b", "replica-c"]
# Folder of the task documents, as listed in the document table.
TASK_FOLDER = "/srv/scheduler/tasks/"
# Open runs older than this are reported as hung.
HUNG_AFTER_HOURS = 6
# Instants and ranges of the version-history audits.
HISTORY_AS_OF = "2024-02-04 12:00:00"
HISTORY_RANGE = ("2024-02-03 00:00:00", "2024-02-05 00:00:00")
CHANGES_BETWEEN = ("2024-02-02 00:00:00", "2024-02-06 00:00:00")
