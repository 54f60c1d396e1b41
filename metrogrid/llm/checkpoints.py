"""Cutting lineage with files that outlive executors, and joins with sets of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogrid.session import checkpoint_root

# An id takes some 30 bytes in a broadcast.
MAX_BROADCAST_IDS = 1_000_000


def saved(df: DataFrame) -> DataFrame:
    """`df`, computed now and stored below the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def id_set(ids: DataFrame) -> DataFrame:
    """The distinct rows of `ids`, a column of numbers: to be broadcast when they
    are few, else left to a shuffle join."""
    ids = saved(ids.distinct())
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
