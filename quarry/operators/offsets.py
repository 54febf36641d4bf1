"""How far each item's ratings lie above the average once strict and generous users are allowed for.

Every user and every item has an offset. Together they minimise the squared error of
``mean + user offset + item offset`` over all ratings, plus ``PENALTY`` times all squared
offsets, which draws users and items with few ratings to the average. Items' offsets
follow from those of the users, so only the latter are solved for, by conjugate gradients.

The ratings are packed once into blocks of whole items, a few bytes per rating. A step
exchanges these blocks, sends each one number per user in it and gets one back, instead of
exchanging a row per rating. Only a few totals reach the Spark driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import run_dir

PENALTY = 5.0
#: The solution is found once no user's offset would move by more than this.
PRECISION = 1e-10
#: Pairs of a user and an item in a block, on average: under 1 GB while it is packed.
BLOCK_PAIRS = 12_000_000


def _pack(block: pa.Table, mean: float) -> pa.Table:
    """One row for a block: its users and items, and for each pair, by item, the user's place and the number of ratings.

    ``given`` is what the block adds to each user's side of the equations.
    """
    names = {c: pc.unique(block[c]) for c in ("user", "item")}
    names = {c: v.take(pc.sort_indices(v)) for c, v in names.items()}
    at, row = (pc.index_in(block[c], value_set=names[c]).to_numpy() for c in ("user", "item"))
    order = np.lexsort((at, row))
    at, row, n, total = at[order], row[order], block["n"].to_numpy()[order], block["total"].to_numpy()[order]
    above = total - n * mean
    offset = np.bincount(row, above) / (np.bincount(row, n) + PENALTY)
    columns = {
        "users": names["user"],
        "rated": np.bincount(at, n),
        "given": np.bincount(at, above - n * offset[row]),
        "items": names["item"],
        "totals": np.bincount(row, total),
    }
    packed = {"sizes": np.bincount(row), "places": at, "counts": n}
    lists = {c: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for c, v in columns.items()}
    binary = {c: pa.array([v.astype(np.int32).tobytes()], pa.binary()) for c, v in packed.items()}
    return pa.table({"block": block["block"].slice(0, 1).combine_chunks(), **lists, **binary})


def _item_sums(block: pa.Table, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of a packed block: each pair's item, user and number of ratings; each item's ratings and the sum of its users' ``values``."""
    sizes, places, counts = (np.frombuffer(block[c][0].as_buffer(), np.int32) for c in ("sizes", "places", "counts"))
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return rows, places, counts, np.bincount(rows, counts), np.bincount(rows, counts * values[places])


def _through_items(block: pa.Table, sent: pa.Table) -> pa.Table:
    """For each user in a block, what its items' offsets add up to if they follow from the users' values."""
    sent = sent.sort_by("user")
    rows, places, counts, rated, sums = _item_sums(block, sent["value"].to_numpy())
    return pa.table({"user": sent["user"], "shared": np.bincount(places, counts * (sums / (rated + PENALTY))[rows])})


def _items(block: pa.Table, sent: pa.Table, mean: float) -> pa.Table:
    """The result rows of a block's items, given the users' offsets."""
    *_, rated, sums = _item_sums(block, sent.sort_by("user")["value"].to_numpy())
    totals = block["totals"].combine_chunks().flatten().to_numpy()
    fair = mean + (totals - rated * mean - sums) / (rated + PENALTY)
    return pa.table({"item": block["items"].combine_chunks().flatten(), "ratings": rated.astype(np.int64), "mean": totals / rated, "fair": fair})


def item_offsets(ratings: DataFrame, user: str, item: str, rating: str, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """One row per item: ``item``, its number of ``ratings``, their ``mean`` and the ``fair`` rating.

    ``ratings`` holds no nulls; repeated ratings each count. The fair rating is the mean of
    all ratings plus the item's offset.
    """
    spark, folder = ratings.sparkSession, run_dir(ratings.sparkSession, "offsets")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    pairs = ratings.groupBy(F.col(user).alias("user"), F.col(item).alias("item"))
    pairs = stored(pairs.agg(F.count("*").cast("int").alias("n"), F.sum(F.col(rating).cast("double")).alias("total")), "pairs")
    found, mean = pairs.agg(F.count("*"), F.sum("total") / F.sum("n")).first()
    mean = mean or 0.0
    number = max(spark.sparkContext.defaultParallelism, -(-found // block_pairs))
    of_user, of_item = (pairs.schema[c].dataType.simpleString() for c in ("user", "item"))
    schema = f"block int, users array<{of_user}>, rated array<double>, given array<double>, items array<{of_item}>, totals array<double>"
    blocks = pairs.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(number)).cast("int")).groupBy("block")
    blocks = stored(blocks.applyInArrow(lambda block: _pack(block, mean), f"{schema}, sizes binary, places binary, counts binary"), "blocks")

    def sent(state: DataFrame, value: str):
        """``value`` of every user, for each block with ratings by that user."""
        return state.select(F.explode("blocks").alias("block"), "user", F.col(value).alias("value")).groupBy("block")

    users = blocks.select("block", F.explode(F.arrays_zip("users", "rated", "given")).alias("of")).groupBy(F.col("of.users").alias("user"))
    users = users.agg((F.sum("of.rated") + PENALTY).alias("weight"), F.sum("of.given").alias("rest"), F.collect_list("block").alias("blocks"))
    packed = blocks.select("block", "sizes", "places", "counts").groupBy("block")
    state = stored(users.select("user", "weight", "blocks", F.lit(0.0).alias("offset"), "rest", (F.col("rest") / F.col("weight")).alias("step")), "start")
    size = None
    for number in range(1, 1000):
        left = state.agg(F.sum(F.col("rest") * F.col("rest") / F.col("weight")), F.max(F.abs(F.col("rest") / F.col("weight")))).first()
        if not left[1] or left[1] < PRECISION:
            whole = blocks.select("block", "items", "totals", "sizes", "places", "counts").groupBy("block").cogroup(sent(state, "offset"))
            result = f"item {of_item}, ratings long, mean double, fair double"
            return whole.applyInArrow(lambda block, values: _items(block, values, mean), result).withColumnRenamed("item", item)
        if size is not None:
            state = state.withColumn("step", F.col("rest") / F.col("weight") + F.col("step") * (left[0] / size))
        size = left[0]
        shared = packed.cogroup(sent(state, "step")).applyInArrow(_through_items, f"user {of_user}, shared double")
        effect = F.col("weight") * F.col("step") - F.col("shared")
        tried = state.join(shared.groupBy("user").agg(F.sum("shared").alias("shared")), "user").withColumn("effect", effect).drop("shared")
        tried = stored(tried, f"tried-{number}")
        length = size / tried.agg(F.sum(F.col("step") * F.col("effect"))).first()[0]
        state = tried.select(
            "user",
            "weight",
            "blocks",
            (F.col("offset") + F.col("step") * length).alias("offset"),
            (F.col("rest") - F.col("effect") * length).alias("rest"),
            "step",
        )
    raise ArithmeticError("the offsets did not settle")
