"""Sales put right and put in order: misspelt cities, and how prices move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import text
from linewise.operators.materialize import materialize
from linewise.operators.near_names import meant_names
from linewise.plans import sales as plans


def city_corrections(sales: DataFrame, ratio: int = 10) -> DataFrame:
    """Misspelt city names: ``city, correct_city, distance, sales, total``.

    A name is misspelt if a city at least ``ratio`` times as frequent differs in at
    most two characters.  Composed and decomposed letters are the same.
    """
    cities = sales.groupBy(text.nfc(F.col("city")).alias("city")).agg(
        F.count(F.lit(1)).alias("sales"), plans.total().alias("total")
    )
    cities = materialize(cities, "cities")
    meant = meant_names(cities.select(F.col("city").alias("name"), F.col("sales").alias("n")), ratio)
    return cities.join(meant.withColumnRenamed("name", "city"), "city").select(
        "city", F.col("meant").alias("correct_city"), "distance", "sales", "total"
    )


def with_correct_cities(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """``sales`` with the names of ``city_corrections`` replaced."""
    correct = corrections.select(F.col("city").alias("_written"), "correct_city")
    written = text.nfc(F.col("city"))
    joined = sales.withColumn("city", written).join(correct, F.col("city") == F.col("_written"), "left")
    return joined.withColumn("city", F.coalesce("correct_city", "city")).select(*sales.columns)


def price_changes(sales: DataFrame) -> DataFrame:
    """Every dated sale beside the one before it of the same product and city.

    Within a day, sales go by file and line.  A product's sales are ordered day by
    day, and each day's first sale takes its predecessor from the last sales of the
    days, so a product that sells all the time is spread over as many tasks as days.
    """
    key = ["city", "product", "day"]
    rows = materialize(plans.dated(sales).select("file_name", "line_no", *key, "price"), "dated-sales")
    place = F.struct("file_name", "line_no")
    lasts = rows.groupBy(*key).agg(F.max_by("price", place).alias("last_price"))
    days = Window.partitionBy("city", "product").orderBy("day")
    lasts = lasts.select(*key, F.lag("day").over(days).alias("last_day"), F.lag("last_price").over(days).alias("last_price"))
    within = Window.partitionBy(*key).orderBy("file_name", "line_no")
    rows = rows.withColumn("_first", F.row_number().over(within) == 1).withColumn("_before", F.lag("price").over(within))
    return rows.join(lasts, key).select(
        "file_name",
        "line_no",
        "day",
        "city",
        "product",
        "price",
        F.when(F.col("_first"), F.col("last_day")).otherwise(F.col("day")).alias("previous_day"),
        F.when(F.col("_first"), F.col("last_price")).otherwise(F.col("_before")).alias("previous_price"),
    ).withColumn("change", F.col("price") - F.col("previous_price"))
