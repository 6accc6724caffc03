"""Runnable sales queries and jobs over a folder of raw tables.

Queries take ``(spark, tables_dir)``, where ``tables_dir`` holds
``sales_lines.parquet``, and return lazy DataFrames.  The whole sales job
(``run_city_report``) and the export and quarantine steps take explicit
input and output locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions import salesline
from linewise.plans import sales, sales_history
from linewise.sources import sinks, storage, tables, textfiles


def _sales(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return sales.parse_sales(tables.sales_lines(spark, tables_dir), keep)


def _read_lines(spark: SparkSession, input_path: str) -> DataFrame:
    return tables.read_path(spark, input_path, "sales_lines")


def ingest_sales(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the typed sales table of the raw lines at ``input_path``."""
    sinks.write_table(sales.parse_sales(_read_lines(spark, input_path)), output_path)


def sales_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sales table of the lines that parse, written and read back."""
    out = storage.fresh_path(spark, "sales")
    ingest_sales(spark, tables.table_path(tables_dir, "sales_lines"), out)
    return spark.read.parquet(out)


def quarantine_sales(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write every line that does not parse, with its reason."""
    sinks.write_table(sales.bad_lines(_read_lines(spark, input_path)), output_path)


def sales_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not parse, with the reason, written and read back."""
    out = storage.fresh_path(spark, "sales-quarantine")
    quarantine_sales(spark, tables.table_path(tables_dir, "sales_lines"), out)
    return spark.read.parquet(out)


def run_city_report(spark: SparkSession, input_path: str, output_path: str) -> None:
    """The whole sales job: validate every line, quarantine the bad ones under
    ``<output>/quarantine``, and write the city and city-year totals, sorted by
    key, under ``<output>/totals``.  Lines are validated once; the result is
    kept (memory, spilling to disk) for both outputs."""
    checked = sales.check_lines(_read_lines(spark, input_path)).persist()
    try:
        sinks.write_table(sales.bad_sales(checked), f"{output_path}/quarantine")
        sinks.write_table(sales.city_report(sales.good_sales(checked)), f"{output_path}/totals")
    finally:
        checked.unpersist()


def sales_city_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole sales job's city and city-year totals, read back."""
    out = storage.fresh_path(spark, "sales-report")
    run_city_report(spark, tables.table_path(tables_dir, "sales_lines"), out)
    return spark.read.parquet(f"{out}/totals").orderBy(F.asc("city"), F.asc_nulls_first("year"))


def run_strict_city_totals(spark: SparkSession, input_path: str, output_path: str) -> None:
    """City totals that fail, writing nothing, if any line does not parse."""
    strict = sales.require_all_good(_read_lines(spark, input_path))
    sinks.write_table(sales.by_city(strict), output_path)


def sales_fail_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City totals under the strict rule: evaluating it raises on bad data."""
    return sales.by_city(sales.require_all_good(tables.sales_lines(spark, tables_dir)))


def run_strict_report(spark: SparkSession, folder: str, output_path: str) -> DataFrame:
    """City and city-year totals of every sales file below ``folder``, sorted by key.
    Any line that does not parse stops the job before it writes anything."""
    strict = sales.require_all_good(textfiles.read_lines(spark, folder), ())
    sinks.write_table(sales.city_report(strict).drop("lines"), output_path)
    return spark.read.parquet(output_path).orderBy(F.asc("city"), F.asc_nulls_first("year"))


def export_city_totals(spark: SparkSession, input_path: str, output_path: str, template: str = "%s: %s") -> None:
    """Render the city totals with ``template`` and write them as text lines.

    ``template`` gets the city and the total as texts.  Totals are rounded to
    cents half away from zero from their exact decimal value; only one that a
    decimal can't hold is rounded from its floating-point value.
    """
    totals = sales.parse_sales(_read_lines(spark, input_path)).groupBy("city").agg(*sales.part_sums())
    exact = F.round(F.col("_exact"), 2).cast("string")
    inexact = F.format_string("%.2f", salesline.joined(F.col("_exact"), F.col("_rest")))
    cents = totals.select("city", F.when(F.col("_rest") == 0, exact).otherwise(inexact).alias("total")).orderBy("city")
    textfiles.write_lines(textfiles.render_lines(cents, template, "city", "total"), output_path)


def report_lines_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City totals rendered as 'city: total' lines, written as text and read back."""
    out = storage.fresh_path(spark, "city-lines")
    export_city_totals(spark, tables.table_path(tables_dir, "sales_lines"), out)
    # Lines are "<city>: <total>" and a total holds no ':', so the city is
    # everything before the last ': '; rows come back ordered by it.
    lines = textfiles.read_lines(spark, out)
    return lines.orderBy(F.regexp_extract("value", "\\A(.*): [^:]*\\z", 1)).select("value")


def upsert_sales_lines(spark: SparkSession, current_path: str | None, arriving: DataFrame, output_path: str) -> None:
    """Merge arriving lines into the line table at ``current_path`` (none yet
    when None) and write the merged table to ``output_path``."""
    current = (
        spark.read.parquet(current_path)
        if current_path
        else spark.createDataFrame([], "file_name STRING, line_no INT, loaded_at TIMESTAMP, value STRING")
    )
    sinks.write_table(sales.merge_deliveries(current, arriving), output_path)


def sales_latest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines from the latest delivery of each file, upserted into an
    empty line table, written and read back."""
    out = storage.fresh_path(spark, "sales-latest")
    upsert_sales_lines(spark, None, tables.sales_lines(spark, tables_dir), out)
    return spark.read.parquet(out)


def sales_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: lines, bad lines and their share, written and read back."""
    out = storage.fresh_path(spark, "sales-file-quality")
    sinks.write_table(sales.file_quality(tables.sales_lines(spark, tables_dir)), out)
    return spark.read.parquet(out)


def sales_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total per city, ordered by city."""
    return sales.by_city(_sales(spark, tables_dir))


def sales_by_city_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total per city and year, ordered by city and year."""
    return sales.by_city_year(_sales(spark, tables_dir))


def sales_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every good sale with its year (text before the date's first '-')."""
    return _sales(spark, tables_dir, ("file_name", "line_no")).select(
        "file_name", "line_no", "city", "price", "year"
    )


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-year totals with their position in (city, year) order."""
    return sales.sorted_by_key(sales.by_city_year(_sales(spark, tables_dir)))


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count and exact total per product."""
    return sales.by_product(_sales(spark, tables_dir))


def sales_monthly_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count and total per city and calendar month."""
    return sales.monthly_by_city(_sales(spark, tables_dir))


def sales_city_year_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per city and year, per city, and overall."""
    return sales.city_year_rollup(_sales(spark, tables_dir))


def sales_city_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's total and percentage of the grand total."""
    return sales.city_share(_sales(spark, tables_dir))


def sales_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and calendar year: total, previous year's total and growth."""
    return sales.yoy_growth(_sales(spark, tables_dir))


def sales_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and sale day: the day's total and the cumulative total."""
    return sales.running_total(_sales(spark, tables_dir))


def top_cities_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three cities with the highest totals per year, ranked."""
    return sales.top_cities_per_year(_sales(spark, tables_dir), 3)


def sales_by_city_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and totals per unified city spelling."""
    return sales.by_city_normalized(_sales(spark, tables_dir))


def sales_price_stats_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count, minimum, maximum and mean price per city."""
    return sales.price_stats_by_city(_sales(spark, tables_dir))


def approx_city_price_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count and approximate median price per city."""
    return sales.approx_city_price_median(_sales(spark, tables_dir))


def sales_forecast_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's total per city from a linear trend."""
    return sales.forecast_by_city(_sales(spark, tables_dir))


def sales_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count and total per city and ISO weekday."""
    return sales.weekday_profile(_sales(spark, tables_dir))


def sales_product_mix_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, year and product: total and share of the city's year."""
    return sales.product_mix_by_city(_sales(spark, tables_dir))


def city_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales priced far outside their city's usual range."""
    return sales.price_outliers(_sales(spark, tables_dir, sales.LINE_KEY))


def correct_city_names(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write all good sales with corrected city names under ``<output>/sales``, and
    what was corrected under ``<output>/corrections``."""
    good = sales.parse_sales(_read_lines(spark, input_path))
    sinks.write_table(sales_history.city_corrections(good), f"{output_path}/corrections")
    corrections = spark.read.parquet(f"{output_path}/corrections")
    sinks.write_table(sales_history.with_correct_cities(good, corrections), f"{output_path}/sales")


def sales_city_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelt city names with the city that was meant; the corrected sales are written too."""
    out = storage.fresh_path(spark, "corrected-sales")
    correct_city_names(spark, tables.table_path(tables_dir, "sales_lines"), out)
    return spark.read.parquet(f"{out}/corrections")


def sales_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale beside the last earlier one of the same product in the same city."""
    latest = sales.latest_delivery(tables.sales_lines(spark, tables_dir))
    return sales_history.price_changes(sales.parse_sales(latest, ("file_name", "line_no")))
