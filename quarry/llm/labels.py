"""Labelled documents, split into rows to learn from and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(parts: int, part: int) -> Column:
    """Whether ``crc32`` of the document id as text leaves remainder ``part`` of ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))
