"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

Plans that wrap a job perform a dry run: the actual job runs against a scratch store seeded from the
data directory, with a sender that only records messages, and the plan returns the job's output.
The data directory is never modified.
"""

from datetime import date

from casewire.jobs.delivery import BatchConfig

# The run date that plans use when none is provided.
DEFAULT_RUN_DATE = date(2021, 3, 5)
# Use large batches: the recording sender handles thousands of messages in the time of a real send.
DRY_RUN_BATCHING = BatchConfig(chunk_messages=5000)
