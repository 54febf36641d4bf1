"""Sessions: runs of a visitor's events without a long pause.

Events are first added up per visitor and time slot as long as the pause. All events of a
slot belong together, so only slots have to be put in order, and a visitor with a large
share of all events costs one row per slot and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, visitor: str, at: str, pause_seconds: int, **sums: Column) -> DataFrame:
    """One row per session: ``visitor``, ``started_at``, ``ended_at`` and each of ``sums`` added up.

    A pause of more than ``pause_seconds`` ends a session. ``sums`` are number columns of
    ``events``; nulls are left out of their sums. Events without a time form a session of
    their own.
    """
    slot = F.floor(F.unix_micros(at) / (pause_seconds * 1_000_000))
    slots = events.groupBy(visitor, slot.alias("_slot")).agg(
        F.min(at).alias("started_at"), F.max(at).alias("ended_at"), *(F.sum(value).alias(name) for name, value in sums.items())
    )
    order = Window.partitionBy(visitor).orderBy("_slot")
    gap = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    begins = F.when(gap <= pause_seconds * 1_000_000, 0).otherwise(1)
    counted = slots.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(order))
    return (
        counted.groupBy(visitor, "_session")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *(F.sum(name).alias(name) for name in sums))
        .drop("_session")
    )
