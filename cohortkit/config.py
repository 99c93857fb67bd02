"""Run parameters shared by the jobs.

Every job takes its batch date, hour and clocks as arguments; these are only
the defaults used when a job is started without them.
"""

# Batch (load) date a job processes when none is given.
DEFAULT_BATCH_DATE = "2025-06-30"
# Batch hour of the hourly tag jobs when none is given.
DEFAULT_BATCH_HOUR = "00"
