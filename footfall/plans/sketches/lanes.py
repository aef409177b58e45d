"""Salting for two-stage sketch aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 1024


def merge_salt() -> Column:
    """Return a salt key that distributes the sketch merges of a few groups across many tasks.

    Each scan task emits one sketch per group. With a million tasks, merging a group's sketches in
    a single reducer would take longer than the scan. All rows in a partition share the same salt,
    so salting does not increase the number of sketches shuffled.
    """
    return F.pmod(F.spark_partition_id(), _NUM_SALT_BUCKETS).alias("lane")
