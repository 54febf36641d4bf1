"""Very long words, records and tags, and odd markup, headers and feed bodies. All texts are made up."""

from datetime import datetime

from pyspark.sql import functions as F

from quarry.functions import html
from quarry.functions import text as T
from quarry.sources.files import typed

MANY = 50_000


def value(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t"))).first()[0]


def test_long_word(spark):
    assert value(spark, ",".join(["1"] * MANY), lambda t: F.size(T.words(t))) == 1


def test_tags(spark):
    assert value(spark, "x<i " + 'a="1" ' * MANY + ">y", html.strip_html) == "xy"
    assert value(spark, "<p title=don't>it&apos;s</p>", html.strip_html) == "\nit's\n"
    assert value(spark, "1<a-card>2", html.strip_html) == "1\n2"


def test_bad_date_stops(spark):
    frame = spark.createDataFrame([("soon",)], "seen string")
    try:
        typed(frame, {"seen": "date"}).collect()
    except Exception as error:
        assert "not a date" in str(error)
    else:
        raise AssertionError("a value that is no time must stop the load")
