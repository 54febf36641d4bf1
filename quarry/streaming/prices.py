"""Daily prices per symbol, kept up to date from the stream of landed ticker responses.

Each batch of the stream adds what it knows about a day: the first and last price, the
lowest, the highest and the number of records. All of these can be combined in any order,
so a late response corrects its own day and nothing else. The ids of counted responses are
stored with them, in the same segment. A response that is delivered again, or a batch
that is repeated after a restart, therefore adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.segments import Segments
from quarry.sources.tables import table_path
from quarry.streaming.feeds import decode_responses, landed_stream, progress_folder, versioned_folder

_TICK = "struct<close_time:timestamp,response_id:long,element:int,last_price:double>"
DAYS = f"symbol string, day date, first {_TICK}, last {_TICK}, high double, low double, records long"


def daily_parts(responses: DataFrame) -> DataFrame:
    """What some responses, each given once, say about the prices of each symbol and UTC day."""
    ticks = decode_responses(responses).where("symbol is not null and last_price is not null and close_time is not null")
    tick = F.struct("close_time", "response_id", "element", "last_price")
    day = F.date_from_unix_date(F.floor(F.unix_micros("close_time") / 86_400_000_000).cast("int"))
    return ticks.groupBy("symbol", day.alias("day")).agg(
        F.min(tick).alias("first"),
        F.max(tick).alias("last"),
        F.max("last_price").alias("high"),
        F.min("last_price").alias("low"),
        F.count("*").alias("records"),
    )


def add_responses(days: Segments, responses: DataFrame) -> None:
    """Store what new responses add to ``days``; those counted before are left out."""
    counted = days.read("responses", "response_id long")
    new = responses.dropDuplicates(["response_id"]).join(counted, "response_id", "left_anti")
    folder = days.new_folder()
    daily_parts(new).write.parquet(f"{folder}/days")
    new.select("response_id").write.parquet(f"{folder}/responses")


def daily_prices(days: Segments) -> DataFrame:
    """Opening, highest, lowest and closing price of each symbol and day."""
    whole = (
        days.read("days", DAYS)
        .groupBy("symbol", "day")
        .agg(
            F.min("first").alias("first"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max("last").alias("last"),
            F.sum("records").alias("records"),
        )
    )
    return whole.select("symbol", "day", F.col("first.last_price").alias("open"), "high", "low", F.col("last.last_price").alias("close"), "records")


def update_daily_prices(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Read all landed responses that are new since the last run and return the daily prices so far.

    Prices and progress stay in one folder for each ``tables_dir``, or in ``run_folder``.
    """
    responses = table_path(tables_dir, "feed_responses")
    folder = versioned_folder(spark, run_folder, responses) if run_folder else progress_folder(spark, tables_dir, "daily_prices")
    days = Segments(spark, f"{folder}/days", last="responses")
    query = (
        landed_stream(spark, responses)
        .writeStream.foreachBatch(lambda batch, _: add_responses(days, batch))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return daily_prices(days)
