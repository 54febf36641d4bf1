"""Session settings the jobs are designed for.

The jobs never change session settings themselves. ``tuned_builder`` returns
a builder with the settings they rely on at scale, for callers who create
their own session:

- adaptive execution, so joins switch to broadcast only when the runtime size
  of a side is measured small, shuffle partitions coalesce, and a skewed join
  key (one movie or one tag holding a large share of rows) is split across
  tasks;
- shuffle partitions sized from the input so each holds roughly
  ``target_partition_bytes``;
- a UTC session time zone, because timestamps are stored and compared in UTC;
- no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MiB = 1024 * 1024


def shuffle_partitions(input_bytes: int, cores: int, target_partition_bytes: int = 256 * MiB) -> int:
    """Shuffle partitions for an input of ``input_bytes``: at least two per core."""
    return max(2 * cores, -(-input_bytes // target_partition_bytes))


def tuned_builder(
    app_name: str = "quarry",
    *,
    input_bytes: int = 0,
    cores: int = 8,
    target_partition_bytes: int = 256 * MiB,
) -> SparkSession.Builder:
    """A session builder with the settings described in the module docstring."""
    partitions = shuffle_partitions(input_bytes, cores, target_partition_bytes)
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_partition_bytes // 2))
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.files.maxPartitionBytes", str(target_partition_bytes // 2))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
