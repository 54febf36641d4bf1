"""How much a job moves between tasks."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from threading import Event, Thread

from pyspark.sql import SparkSession


def exchanged_mb(spark: SparkSession, job: Callable[[], object]) -> float:
    """MB of shuffle files that ``job`` writes, with no table small enough to be sent whole to every task.

    Spark may remove such files while the job goes on, so they are looked at all the time.
    """
    folders = list(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())
    sizes, over = {}, Event()

    def look() -> None:
        for folder in folders:
            for path in Path(folder).glob("*/shuffle_*.data"):
                try:
                    sizes[path.name] = os.stat(path).st_size
                except FileNotFoundError:
                    pass

    def watch() -> None:
        while not over.wait(0.05):
            look()

    look()
    before, limit = set(sizes), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    watcher = Thread(target=watch)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    watcher.start()
    try:
        job()
    finally:
        over.set()
        watcher.join()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    return sum(size for name, size in sizes.items() if name not in before) / 1e6
