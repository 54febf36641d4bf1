"""Daily prices and the feed load against plain models. All responses are made up."""

from __future__ import annotations

import base64
import datetime
import json
import random
import time
import urllib.request

from quarry.streaming import prices

RNG = random.Random(9)
RESPONSES = "response_id long, endpoint_id long, fetched_at timestamp, landed_at timestamp, http_status int, body string"
START = 1_700_000_000_000


def made_up_responses(first, n):
    rows = []
    for i in range(first, first + n):
        ticks = [
            {
                "symbol": RNG.choice(["AB", "ab", None]),
                "lastPrice": RNG.choice([str(RNG.randrange(1, 99) / 4), None]),
                "closeTime": START + RNG.randrange(3) * 40_000_000 + RNG.randrange(2),
            }
            for _ in range(RNG.randrange(4))
        ]
        body = RNG.choice([json.dumps(ticks)] * 8 + [None, "[{", json.dumps({"error": "busy"})])
        when = datetime.datetime(2024, 1, 1)
        rows.append((i, 1, when, when, 200, body))
    return rows


def plain_prices(responses):
    days = {}
    for response in {r[0]: r for r in responses}.values():
        try:
            ticks = json.loads(response[5] or "[]")
        except ValueError:
            continue
        for at, tick in enumerate(ticks if isinstance(ticks, list) else [ticks]):
            if tick.get("symbol") and tick.get("lastPrice"):
                day = datetime.datetime.fromtimestamp(tick["closeTime"] / 1000, datetime.timezone.utc).date()
                days.setdefault((tick["symbol"], day), []).append((tick["closeTime"], response[0], at, float(tick["lastPrice"])))
    result = {}
    for key, ticks in days.items():
        own = [price for *_, price in sorted(ticks)]
        result[key] = (own[0], max(own), min(own), own[-1], len(own))
    return result


def test_late_and_repeated_responses(spark, scratch):
    first, late = made_up_responses(20, 30), made_up_responses(0, 20)
    landed = f"{scratch}/feed_responses.parquet"
    given = []
    for rows in (first + first[:5], late + first[3:9], []):
        spark.createDataFrame(rows, RESPONSES).write.mode("append").parquet(landed)
        given += rows
        found = prices.update_daily_prices(spark, scratch, f"{scratch}/run").collect()
        assert {(r.symbol, r.day): tuple(r)[2:] for r in found} == plain_prices(given)


def test_repeated_batch_adds_nothing(spark, scratch):
    days = prices.Segments(spark, f"{scratch}/days", last="responses")
    rows = made_up_responses(0, 30)
    for _ in range(2):
        prices.add_responses(days, spark.createDataFrame(rows, RESPONSES))
        assert {(r.symbol, r.day): tuple(r)[2:] for r in prices.daily_prices(days).collect()} == plain_prices(rows)
