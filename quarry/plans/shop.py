"""Web-shop order jobs: filters, saved counts and buckets over ``shop_orders``.

An order carries ``geoip`` (a struct), ``products`` (an array of line
structs: product_id, product_name, manufacturer, category, price, quantity)
and ``manufacturer`` (the lines' manufacturers as a text array). Predicates on
lines use higher-order array functions row by row, so orders are never
exploded unless a job counts lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.operators import facets, filters
from quarry.sources.tables import read_table


def _orders(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    df = read_table(spark, tables_dir, "shop_orders")
    return df.select(*cols) if cols else df


def city_orders_with_cheap_item(
    spark: SparkSession, tables_dir: str, city: str = "Birmingham", max_price: float = 100
) -> DataFrame:
    """One row: orders from ``city`` (exact) with any product priced at most ``max_price``.

    It counts orders with a customer id, not distinct customers.
    """
    df = _orders(spark, tables_dir, "customer_id", "geoip", "products")
    hits = df.where(
        filters.term(F.col("geoip.city_name"), city)
        & filters.object_path("products", "price", lambda p: p <= F.lit(max_price))
    )
    return hits.agg(facets.value_count("customer_id").alias("customer_count"))


def orders_name_pattern(spark: SparkSession, tables_dir: str, pattern: str = ".*(bb|cc).*") -> DataFrame:
    """One row: orders whose customer name has a word matching ``pattern`` whole."""
    df = _orders(spark, tables_dir, "order_id", "customer_full_name")
    hits = df.where(T.word_matches_regex(T.words("customer_full_name"), pattern))
    return hits.agg(facets.value_count("order_id").alias("order_count"))


def orders_one_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: orders whose manufacturer list holds at most one distinct value."""
    df = _orders(spark, tables_dir, "order_id", "manufacturer")
    hits = df.where(filters.single_valued("manufacturer"))
    return hits.agg(facets.value_count("order_id").alias("order_count"))


def field_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of non-null value counts, every element of arrays counted."""
    df = _orders(spark, tables_dir, "customer_id", "geoip", "manufacturer", "products")
    prices = F.transform(F.coalesce(F.col("products"), F.array()), lambda p: p["price"])
    return df.agg(
        facets.value_count("customer_id").alias("customer_id_values"),
        facets.value_count(F.col("geoip.city_name")).alias("city_values"),
        facets.value_count_array("manufacturer").alias("manufacturer_values"),
        facets.value_count_array(prices).alias("price_values"),
    )


def countries_by_avg_order_value(
    spark: SparkSession, tables_dir: str, low: float = 220, high: float = 240
) -> DataFrame:
    """Countries whose mean order value lies in the inclusive range."""
    df = _orders(spark, tables_dir, "geoip", "total_price").select(
        F.col("geoip.country_iso_code").alias("country_iso_code"), "total_price"
    )
    buckets = facets.bucket_metrics(
        df,
        "country_iso_code",
        [F.count(F.lit(1)).alias("orders"), F.avg("total_price").alias("avg_total_price")],
    )
    return facets.bucket_filter(buckets, "avg_total_price", low, high).select(
        "country_iso_code", "orders", "avg_total_price"
    )


def top_line_categories(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The most frequent product categories counted over order lines."""
    df = _orders(spark, tables_dir, "order_id", "products")
    return facets.nested_terms(df, "products", "category", n, parent_key="order_id").select(
        "rank", "category", "line_count", "orders"
    )


def _category_is(p, category: str):
    return p["category"] == F.lit(category)


def _manufacturer_is(p, manufacturer: str):
    return p["manufacturer"] == F.lit(manufacturer)


def orders_with_category_and_maker_anywhere(
    spark: SparkSession,
    tables_dir: str,
    category: str = "Women's Shoes",
    manufacturer: str = "Okra Labs",
) -> DataFrame:
    """Orders where some line has the category and some line, maybe another, the maker."""
    df = _orders(spark, tables_dir, "order_id", "customer_id", "products")
    return df.where(
        filters.object_path("products", "category", lambda v: v == F.lit(category))
        & filters.object_path("products", "manufacturer", lambda v: v == F.lit(manufacturer))
    ).select("order_id", "customer_id")


def orders_with_category_and_maker_on_one_line(
    spark: SparkSession,
    tables_dir: str,
    category: str = "Women's Shoes",
    manufacturer: str = "Okra Labs",
) -> DataFrame:
    """Orders having one line with both the category and the maker, once each."""
    df = _orders(spark, tables_dir, "order_id", "customer_id", "products")

    def both(p):
        return _category_is(p, category) & _manufacturer_is(p, manufacturer)

    return df.where(filters.nested("products", both)).select(
        "order_id",
        "customer_id",
        filters.count_elements("products", both).cast("int").alias("matching_lines"),
    )


def customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per customer: orders, spending, first and last order, and the manufacturers they buy from.

    ``top_manufacturer`` made most of the lines the customer ordered, the first in code-point
    order at a tie. Lines without a manufacturer are skipped.

    An order counts once for itself (a null maker) and once per line, so one pass gives both
    and a customer with very many orders is summed up before any shuffle.
    """
    df = _orders(spark, tables_dir, "customer_id", "order_date", "total_price", "products")
    makers = F.filter(F.coalesce("products.manufacturer", F.array().cast("array<string>")), lambda m: m.isNotNull())
    itself = F.array(F.lit(None).cast("string"))
    counted = df.withColumn("maker", F.explode(F.concat(itself, makers))).groupBy("customer_id", "maker")
    parts = counted.agg(
        F.count("*").alias("n"),
        F.sum(F.when(F.col("maker").isNull(), F.col("total_price"))).alias("spent"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
    )
    commonest = F.min(F.when(F.col("maker").isNotNull(), F.struct(-F.col("n"), "maker")))
    return parts.groupBy("customer_id").agg(
        F.sum(F.when(F.col("maker").isNull(), F.col("n"))).alias("orders"),
        F.sum("spent").alias("total_spent"),
        F.min("first").alias("first_order_at"),
        F.max("last").alias("last_order_at"),
        F.count("maker").alias("manufacturers"),
        commonest.getField("maker").alias("top_manufacturer"),
    )


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the customers won in a month order again in later months, and what they spend.

    ``cohort`` is the UTC month of a customer's first order, ``months_after`` counts calendar
    months from it. Months without an order of the cohort have no row. Orders without a date
    are left out.
    """
    df = _orders(spark, tables_dir, "customer_id", "order_date", "total_price").where("order_date is not null")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("order_date") / 86400).cast("int"))
    months = df.groupBy("customer_id", F.trunc(day, "month").alias("month")).agg(F.sum("total_price").alias("spent"))
    dated = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    after = F.months_between("month", "cohort").cast("int").alias("months_after")
    active = dated.groupBy("cohort", after).agg(F.count("*").alias("active"), F.sum("spent").alias("spent"))
    won = F.max(F.when(F.col("months_after") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("customers", won).select(
        "cohort", "months_after", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"), "spent"
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names) for the
# jobs above with their default parameters; the tests compare the two.

CITY_ORDERS_WITH_CHEAP_ITEM_SQL = """
SELECT count(customer_id) AS customer_count FROM shop_orders
WHERE geoip.city_name = 'Birmingham' AND len(list_filter(products, lambda p: p.price <= 100)) > 0
"""

ORDERS_NAME_PATTERN_SQL = f"""
SELECT count(order_id) AS order_count FROM shop_orders
WHERE len(list_filter({T.duckdb_words('customer_full_name')}, lambda x: regexp_full_match(x, '.*(bb|cc).*'))) > 0
"""

ORDERS_ONE_MANUFACTURER_SQL = """
SELECT count(order_id) AS order_count FROM shop_orders
WHERE len(list_distinct(list_filter(coalesce(manufacturer, []), lambda m: m IS NOT NULL))) <= 1
"""

FIELD_VALUE_COUNTS_SQL = """
SELECT count(customer_id) AS customer_id_values,
       count(geoip.city_name) AS city_values,
       coalesce(sum(len(list_filter(coalesce(manufacturer, []), lambda m: m IS NOT NULL))), 0)::BIGINT AS manufacturer_values,
       coalesce(sum(len(list_filter(coalesce(products, []), lambda p: p.price IS NOT NULL))), 0)::BIGINT AS price_values
FROM shop_orders
"""

COUNTRIES_BY_AVG_ORDER_VALUE_SQL = """
SELECT geoip.country_iso_code AS country_iso_code, count(*) AS orders, avg(total_price) AS avg_total_price
FROM shop_orders WHERE geoip.country_iso_code IS NOT NULL
GROUP BY 1 HAVING avg(total_price) BETWEEN 220 AND 240
"""

TOP_LINE_CATEGORIES_SQL = """
WITH lines AS (SELECT order_id, unnest(products).category AS category FROM shop_orders),
c AS (SELECT category, count(*) AS line_count, count(DISTINCT order_id) AS orders
      FROM lines WHERE category IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, category) AS INTEGER) AS rank, category, line_count, orders
FROM c ORDER BY line_count DESC, category LIMIT 10
"""

ORDERS_WITH_CATEGORY_AND_MAKER_ANYWHERE_SQL = """
SELECT order_id, customer_id FROM shop_orders
WHERE len(list_filter(products, lambda p: p.category = 'Women''s Shoes')) > 0
  AND len(list_filter(products, lambda p: p.manufacturer = 'Okra Labs')) > 0
"""

ORDERS_WITH_CATEGORY_AND_MAKER_ON_ONE_LINE_SQL = """
SELECT order_id, customer_id,
       CAST(len(list_filter(products, lambda p: p.category = 'Women''s Shoes' AND p.manufacturer = 'Okra Labs')) AS INTEGER) AS matching_lines
FROM shop_orders
WHERE len(list_filter(products, lambda p: p.category = 'Women''s Shoes' AND p.manufacturer = 'Okra Labs')) > 0
"""

CUSTOMER_PROFILES_SQL = """
WITH lines AS (SELECT customer_id, unnest(products).manufacturer AS maker FROM shop_orders
), makers AS (SELECT customer_id, maker, count(*) AS n FROM lines WHERE maker IS NOT NULL GROUP BY ALL
), bought AS (SELECT customer_id, count(*) AS makers, min((-n, maker)) AS top FROM makers GROUP BY 1
), spent AS (
  SELECT customer_id, count(*) AS orders, sum(total_price) AS total_spent, min(order_date) AS first_order_at, max(order_date) AS last_order_at
  FROM shop_orders GROUP BY 1
)
SELECT s.*, coalesce(makers, 0) AS manufacturers, top[2] AS top_manufacturer
FROM spent s LEFT JOIN bought b ON s.customer_id IS NOT DISTINCT FROM b.customer_id
"""

CUSTOMER_RETENTION_SQL = """
WITH orders AS (
  SELECT customer_id, total_price, date_trunc('month', order_date AT TIME ZONE 'UTC')::DATE AS month FROM shop_orders WHERE order_date IS NOT NULL
), cohorts AS (SELECT customer_id, min(month) AS cohort FROM orders GROUP BY 1
), sizes AS (SELECT cohort, count(*) AS customers FROM cohorts GROUP BY 1)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_after, any_value(customers) AS customers,
       count(DISTINCT o.customer_id) AS active, count(DISTINCT o.customer_id) / any_value(customers) AS retention, sum(total_price) AS spent
FROM orders o JOIN cohorts USING (customer_id) JOIN sizes USING (cohort) GROUP BY 1, 2
"""
