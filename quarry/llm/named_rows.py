"""The rows of a large table that a list of ids names, without a shuffle of all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.lineage import written

#: Bits of the filter for each id, and in all (32 MB), which bounds what is broadcast.
BITS_PER_ID, MOST_BITS = 16, 1 << 28
#: Spark's bitmaps hold so many bits each.
BITMAP_BITS = 1 << 15


def likely_rows(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in the only column of ``ids``, a stored table, and a few others.

    A bitmap of hashed ids goes to all tasks and drops nearly all other rows where they
    are read. With more ids than the bitmap has room for, more rows pass it.
    """
    bits = BITMAP_BITS
    while bits < min(MOST_BITS, ids.count() * BITS_PER_ID):
        bits *= 2
    place = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    bit = F.bitmap_bit_position(place)
    bitmaps = ids.toDF(key).groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bitmap"))
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1
    return rows.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(place) == F.col("_bucket")) & is_set).select(rows.columns)


def named_rows(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in the only column of ``ids``; no other row is shuffled but few."""
    ids = written(ids.toDF(key).distinct())
    return likely_rows(rows, key, ids).join(ids, key, "left_semi")
