"""Sales totals from raw space-separated sales lines, as DataFrame functions.

``parse_sales`` validates every line once and yields the typed sales table;
``bad_lines`` yields the rest with a reason, so the two always partition the
input.  Totals are summed exactly in decimal and returned as DOUBLE, which
makes them independent of how the data happens to be partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import salesline, text
from linewise.operators.dedup import first_per_key
from linewise.operators.ordering import with_positions
from linewise.operators.topk import top_k_per_group

LINE_KEY = ("file_name", "line_no", "loaded_at")


def _checked(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    fields = salesline.fields(F.col("value"))
    return lines.select(*keep, fields.alias("_fields")).select(
        *keep, "_fields", salesline.price_text(F.col("_fields")).alias("_price")
    )


def check_lines(lines: DataFrame, keep: Sequence[str] = LINE_KEY + ("value",)) -> DataFrame:
    """``keep`` columns plus each line's fields and price text ('' when the
    line does not parse): the validation shared by ``good_sales`` and
    ``bad_sales``, so a job needing both can compute it once."""
    return _checked(lines, keep)


def good_sales(checked: DataFrame, keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Typed sales from the output of ``check_lines``."""
    f = F.col("_fields")
    return checked.where(F.col("_price") != F.lit("")).select(
        *keep,
        F.get(f, 0).alias("sale_date"),
        F.get(f, 1).alias("city"),
        F.get(f, 2).alias("product"),
        salesline.price(F.col("_price")).alias("price"),
        salesline.sale_year(F.get(f, 0)).alias("year"),
    )


def bad_sales(checked: DataFrame, keep: Sequence[str] = LINE_KEY + ("value",)) -> DataFrame:
    """Lines that do not parse, with ``reason``, from ``check_lines``."""
    reason = salesline.bad_reason(F.col("_fields"), F.col("_price"))
    return checked.select(*keep, reason.alias("reason")).where(F.col("reason").isNotNull())


def parse_sales(lines: DataFrame, keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Good lines as ``keep`` columns plus sale_date, city, product, price
    (DOUBLE) and year (text before the date's first '-')."""
    checked = _checked(lines, keep).where(F.col("_price") != F.lit(""))
    f = F.col("_fields")
    return checked.select(
        *keep,
        F.get(f, 0).alias("sale_date"),
        F.get(f, 1).alias("city"),
        F.get(f, 2).alias("product"),
        salesline.price(F.col("_price")).alias("price"),
        salesline.sale_year(F.get(f, 0)).alias("year"),
    )


def bad_lines(lines: DataFrame, keep: Sequence[str] = LINE_KEY + ("value",)) -> DataFrame:
    """Lines that do not parse, unchanged, with ``reason``: 'too_few_fields'
    or 'bad_price'."""
    checked = _checked(lines, keep)
    reason = salesline.bad_reason(F.col("_fields"), F.col("_price"))
    return checked.select(*keep, reason.alias("reason")).where(F.col("reason").isNotNull())


def require_all_good(lines: DataFrame, keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """The typed sales table of ``lines``, failing the query on the first line
    that does not parse.

    The check sits in a filter so that it runs whatever is asked of the
    result, a plain ``count()`` included (a check in a projection would be
    pruned away when its column is not used).
    """
    checked = _checked(lines, (*keep, "value"))
    guard = F.when(
        F.col("_price") == F.lit(""),
        F.raise_error(F.concat(F.lit("unparsable sales line: "), F.col("value"))),
    ).otherwise(F.lit(True))
    f = F.col("_fields")
    return checked.where(guard).select(
        *keep,
        F.get(f, 0).alias("sale_date"),
        F.get(f, 1).alias("city"),
        F.get(f, 2).alias("product"),
        salesline.price(F.col("_price")).alias("price"),
        salesline.sale_year(F.get(f, 0)).alias("year"),
    )


def total(amount: str = "price") -> Column:
    return salesline.exact_sum(F.col(amount))


def part_sums() -> list[Column]:
    """Sums of both parts of the price, to be added up further."""
    price = F.col("price")
    return [
        F.sum(salesline.decimal_part(price)).alias("_exact"),
        F.sum(salesline.rest_part(price)).alias("_rest"),
    ]


def total_of_parts(window: Window | None = None) -> Column:
    """Total of rows that hold ``part_sums``, over a window or a group."""
    sums = F.sum("_exact"), F.sum("_rest")
    return salesline.joined(*(s if window is None else s.over(window) for s in sums))


def by_city(sales: DataFrame) -> DataFrame:
    """Total price per city (exact text), ordered by city."""
    return sales.groupBy("city").agg(total().alias("total")).orderBy("city")


def by_city_year(sales: DataFrame) -> DataFrame:
    """Total price per city and year, ordered by city then year."""
    return sales.groupBy("city", "year").agg(total().alias("total")).orderBy("city", "year")


def sorted_by_key(city_year_totals: DataFrame) -> DataFrame:
    """City-year totals with their 1-based ``position`` in (city, year) order,
    both compared as UTF-8 bytes (case-sensitive)."""
    order = [F.asc("city"), F.asc("year")]
    return (
        with_positions(city_year_totals, order)
        .select("position", "city", "year", "total")
        .orderBy("position")
    )


def _city_year_partials(sales: DataFrame) -> DataFrame:
    """Exact decimal totals and line counts per (city, year): the small table
    the roll-ups are built from, so raw rows are aggregated only once."""
    return sales.groupBy("city", "year").agg(*part_sums(), F.count(F.lit(1)).alias("_n"))


def city_report(sales: DataFrame) -> DataFrame:
    """Per city: the all-years total (year NULL) and each city-year total, with
    the number of lines in each, ordered by city then year (NULL first)."""
    return (
        _city_year_partials(sales)
        .rollup("city", "year")
        .agg(
            total_of_parts().alias("total"),
            F.sum("_n").cast("bigint").alias("lines"),
            F.grouping("city").alias("_g"),
        )
        .where(F.col("_g") == F.lit(0))
        .drop("_g")
        .orderBy(F.asc("city"), F.asc_nulls_first("year"))
    )


def by_product(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product").agg(F.count(F.lit(1)).alias("sales"), total().alias("total"))


def dated(sales: DataFrame) -> DataFrame:
    """Sales whose date is a real calendar date written yyyy-MM-dd (``day``)."""
    return sales.withColumn("day", salesline.calendar_date(F.col("sale_date"))).where(
        F.col("day").isNotNull()
    )


def monthly_by_city(sales: DataFrame) -> DataFrame:
    return (
        dated(sales)
        .groupBy("city", F.trunc("day", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("sales"), total().alias("total"))
    )


def city_year_rollup(sales: DataFrame) -> DataFrame:
    """Totals per (city, year), per city and overall, labelled by ``level``."""
    rolled = (
        _city_year_partials(sales)
        .rollup("city", "year")
        .agg(
            F.sum("_n").cast("bigint").alias("sales"),
            total_of_parts().alias("total"),
            F.grouping_id("city", "year").alias("_gid"),
        )
    )
    level = (
        F.when(F.col("_gid") == F.lit(0), F.lit("city_year"))
        .when(F.col("_gid") == F.lit(1), F.lit("city"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "city", "year", "sales", "total")


def city_share(sales: DataFrame) -> DataFrame:
    """Each city's total and its percentage of the grand total.

    The grand total is a window over the per-city result, which has one row
    per city, never over raw sales.
    """
    per_city = sales.groupBy("city").agg(*part_sums())
    own = salesline.joined(F.col("_exact"), F.col("_rest"))
    return per_city.select(
        "city",
        own.alias("total"),
        F.try_divide(own * F.lit(100.0), total_of_parts(Window.partitionBy())).alias("share_pct"),
    )


def yoy_growth(sales: DataFrame) -> DataFrame:
    """Per city and calendar year: total, previous year's total and growth %."""
    per_year = dated(sales).groupBy("city", F.year("day").alias("year")).agg(total().alias("total"))
    prev = per_year.select(
        "city", (F.col("year") + F.lit(1)).alias("year"), F.col("total").alias("prev_total")
    )
    joined = per_year.join(prev, ["city", "year"], "left")
    growth = F.when(
        F.col("prev_total") != F.lit(0.0),
        (F.col("total") - F.col("prev_total")) * F.lit(100.0) / F.col("prev_total"),
    )
    return joined.select("city", "year", "total", "prev_total", growth.alias("growth_pct"))


def running_total(sales: DataFrame) -> DataFrame:
    """Per city and sale day: the day's total and the cumulative total.

    The running sum is a window over the per-(city, day) totals, at most one
    row per city and calendar day, so even the busiest city's partition stays
    small.
    """
    per_day = (
        dated(sales)
        .groupBy("city", "day")
        .agg(*part_sums())
    )
    w = Window.partitionBy("city").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "city",
        "day",
        salesline.joined(F.col("_exact"), F.col("_rest")).alias("day_total"),
        total_of_parts(w).alias("running_total"),
    )


def top_cities_per_year(sales: DataFrame, k: int = 3) -> DataFrame:
    per = sales.groupBy("year", "city").agg(total().alias("total"))
    return top_k_per_group(per, ["year"], [F.desc("total"), F.asc("city")], k).select(
        "year", "rank", "city", "total"
    )


def city_key(city: Column) -> Column:
    """City name in NFC, trimmed of Unicode white space and lower-cased."""
    ws = text.WHITE_SPACE_CLASS
    return F.lower(F.regexp_replace(text.nfc(city), f"\\A{ws}+|{ws}+\\z", ""))


def by_city_normalized(sales: DataFrame) -> DataFrame:
    return sales.groupBy(city_key(F.col("city")).alias("city_key")).agg(
        F.count(F.lit(1)).alias("sales"), total().alias("total")
    )


def price_stats_by_city(sales: DataFrame) -> DataFrame:
    return sales.groupBy("city").agg(
        F.count(F.lit(1)).alias("sales"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (total() / F.count(F.lit(1))).alias("mean_price"),
    )


def file_quality(lines: DataFrame) -> DataFrame:
    """Per delivery (file_name, loaded_at): lines, bad_lines, bad_pct,
    max_line_no."""
    checked = _checked(lines, ("file_name", "loaded_at", "line_no"))
    return checked.groupBy("file_name", "loaded_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_price") == F.lit("")).alias("bad_lines"),
        F.max("line_no").alias("max_line_no"),
    ).select(
        "file_name",
        "loaded_at",
        "lines",
        "bad_lines",
        F.try_divide(F.col("bad_lines") * F.lit(100.0), F.col("lines")).alias("bad_pct"),
        "max_line_no",
    )


def latest_delivery(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no) from the latest delivery of its file;
    ties on ``loaded_at`` keep the smallest line text."""
    return first_per_key(
        lines.select("file_name", "line_no", "loaded_at", "value"),
        ["file_name", "line_no"],
        [F.desc("loaded_at"), F.asc("value")],
    )


def merge_deliveries(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Upsert arriving sales lines into the line table keyed by file and line:
    a later delivery replaces a line, an earlier or equal one does not.
    Merging the same lines again, or in another order, gives the same table."""
    columns = ["file_name", "line_no", "loaded_at", "value"]
    return latest_delivery(current.select(*columns).unionByName(arriving.select(*columns)))


def approx_city_price_median(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city: exact number of sales and an approximate median price (rank
    error at most sales / ``accuracy``)."""
    return sales.groupBy("city").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
    )


def forecast_by_city(sales: DataFrame) -> DataFrame:
    """Sales total of each city in the month after the table's latest one, from
    a least-squares line through all months of the table.

    A month without sales counts as 0.  Such months add nothing to the sums of
    y and xy, so the monthly totals need not be filled up; the sums of x and xx
    follow from the number of months, the same for all cities.  x counts months
    back from the latest one, which keeps the sums small.
    """
    index = F.year("month") * F.lit(12) + F.month("month")
    monthly = dated(sales).groupBy("city", F.trunc("day", "month").alias("month")).agg(total().alias("y"))
    monthly = monthly.withColumn("_index", index)
    # One row per city and month; the span is a single row.
    span = monthly.agg(
        F.max("month").alias("latest"), F.max("_index").alias("last"), (F.max("_index") - F.min("_index") + 1).alias("n")
    )
    fit = (
        monthly.crossJoin(F.broadcast(span))
        .groupBy("city", "latest", "n")
        .agg(F.sum("y").alias("sy"), F.sum((F.col("_index") - F.col("last")) * F.col("y")).alias("sxy"))
    )
    n = F.col("n").cast("double")
    sx, sxx = -n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    slope = F.coalesce(F.try_divide(n * F.col("sxy") - sx * F.col("sy"), n * sxx - sx * sx), F.lit(0.0))
    return fit.select(
        "city",
        F.add_months("latest", 1).alias("month"),
        ((F.col("sy") - slope * sx) / n + slope).alias("forecast_total"),
        slope.alias("trend_per_month"),
        F.col("n").cast("bigint").alias("months_used"),
    )


def weekday_profile(sales: DataFrame) -> DataFrame:
    """Per city and ISO weekday (1 Monday .. 7 Sunday) of real calendar sale
    dates: number of sales and exact total."""
    weekday = ((F.dayofweek("day") + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")
    return (
        dated(sales)
        .groupBy("city", weekday.alias("weekday"))
        .agg(F.count(F.lit(1)).alias("sales"), total().alias("total"))
    )


def product_mix_by_city(sales: DataFrame) -> DataFrame:
    """Per city, year and product: exact total and its share (percent) of the
    city's total that year.  The share's denominator is a window over the
    (city, year, product) totals of one city and year -- at most one row per
    product."""
    per = sales.groupBy("city", "year", "product").agg(
        *part_sums(), F.count(F.lit(1)).alias("sales")
    )
    own = salesline.joined(F.col("_exact"), F.col("_rest"))
    city_year = total_of_parts(Window.partitionBy("city", "year"))
    return per.select(
        "city",
        "year",
        "product",
        "sales",
        own.alias("total"),
        F.try_divide(own * F.lit(100.0), city_year).alias("share_pct"),
    )


def price_outliers(sales: DataFrame) -> DataFrame:
    """Sales outside their city's usual range, with the range as ``low, high``.

    The range reaches from the quartiles of the city's positive prices by 1.5
    times their distance, on a logarithmic scale.  Prices of 0 or less are
    always outside.  Equal prices are counted first, so the quartiles need
    memory for the distinct prices of a city only.
    """
    prices = sales.where("price > 0").groupBy("city", "price").agg(F.count(F.lit(1)).alias("n"))
    quartiles = prices.groupBy("city").agg(F.percentile("price", [0.25, 0.75], F.col("n")).alias("q"))
    q1, q3 = F.get("q", F.lit(0)), F.get("q", F.lit(1))
    ranges = quartiles.select(
        "city", (q1 * F.pow(q1 / q3, F.lit(1.5))).alias("low"), (q3 * F.pow(q3 / q1, F.lit(1.5))).alias("high")
    )
    outside = (F.col("price") <= 0) | (F.col("price") < F.col("low")) | (F.col("price") > F.col("high"))
    columns = [*LINE_KEY, "sale_date", "city", "product", "price", "low", "high"]
    return sales.join(ranges, "city", "left").where(outside).select(*columns)
