"""What clients do over a visit and whether they come back.

A visit is a client session as in ``weblog.client_sessions``.  Requests are
first reduced inside 10-minute buckets of a client, which no session boundary
can cross, so a very busy client is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import logline, timebuckets
from linewise.operators import sessions as sess
from linewise.operators.materialize import materialize
from linewise.operators.topk import top_k_per_group
from linewise.plans import weblog

PRODUCT_PREFIX = "/products/"
BUCKET = ["ip", "_bucket"]
SESSION = ["ip", "session_start"]


def _seen(requests: DataFrame, what: Column, *more: Column) -> DataFrame:
    """First and last time per client, bucket and ``what`` (NULL: nothing of
    interest), with the ``session_start`` that the bucket belongs to.  Only
    requests that did not fail can be of interest."""
    timed = weblog.timed_requests(requests).withColumn("_bucket", sess.bucket_of("request_time", weblog.SESSION_BUCKET_SECONDS))
    seen = F.when(~logline.is_error(F.col("status")), what).alias("what")
    times = materialize(
        timed.groupBy(*BUCKET, seen, *more).agg(F.min("request_time").alias("start"), F.max("request_time").alias("end")), "visits"
    )
    buckets = times.groupBy(*BUCKET).agg(F.min("start").alias("start"), F.max("end").alias("end"))
    sessions = sess.stitch(buckets, "ip", weblog.SESSION_GAP_SECONDS).select(*BUCKET, "session_start")
    return times.where(F.col("what").isNotNull()).join(sessions, BUCKET).select(*SESSION, "what", "start", "end")


def checkout_funnel(requests: DataFrame) -> DataFrame:
    """Per UTC day on which a session starts and for each step (1 a product, 2 the
    cart, 3 the checkout): the sessions that reach it, and their percentage of
    those that see a product.  Steps count only in this order."""
    path = logline.resource_path(F.col("resource"))
    step = F.when(path.startswith(PRODUCT_PREFIX), 1).when(path == "/cart", 2).when(path == "/checkout", 3)
    # Every second at which the cart was seen has its own row.
    cart_time = F.when(path == "/cart", F.col("request_time")).alias("_cart_time")
    seen = materialize(_seen(requests, step, cart_time), "steps")
    reached = seen.groupBy(*SESSION).agg(
        F.min(F.when(F.col("what") == 1, F.col("start"))).alias("product"),
        F.max(F.when(F.col("what") == 3, F.col("end"))).alias("checkout"),
    ).where(F.col("product").isNotNull())
    carts = seen.where("what = 2").select(*SESSION, F.col("start").alias("cart"))
    # A cart between the first product and the last checkout completes the order.
    deepest = (
        reached.join(carts, SESSION, "left")
        .groupBy(*SESSION)
        .agg(F.max(F.when(F.expr("cart between product and checkout"), 3).when(F.expr("cart >= product"), 2).otherwise(1)).alias("deepest"))
    )
    daily = deepest.groupBy(timebuckets.utc_day(F.col("session_start")).alias("day")).agg(
        F.count("*").alias("started"), *(F.count_if(F.col("deepest") >= k).alias(f"step{k}") for k in (1, 2, 3))
    )
    steps = F.array(*(F.struct(F.lit(k).alias("step"), F.col(f"step{k}").alias("sessions")) for k in (1, 2, 3)))
    return daily.select("day", "started", F.inline(steps)).select(
        "day", "step", "sessions", (100.0 * F.col("sessions") / F.col("started")).alias("pct")
    )


def related_products(requests: DataFrame, k: int = 5) -> DataFrame:
    """For each product page the ``k`` pages most strongly tied to it: sessions
    that view both, divided by sessions that view either.

    The pairs of a session are limited by the number of product pages, however
    many requests it has, and are counted before they are shuffled.
    """
    path = logline.resource_path(F.col("resource"))
    page = F.when(path.startswith(PRODUCT_PREFIX) & (path != PRODUCT_PREFIX), path)
    views = materialize(_seen(requests, page).select(*SESSION, F.col("what").alias("page")).distinct(), "views")
    viewed = views.groupBy("page").agg(F.count("*").alias("n"))
    other = views.withColumnRenamed("page", "other")
    pairs = views.join(other, SESSION).where("page < other").groupBy("page", "other").agg(F.count("*").alias("sessions"))
    pairs = pairs.join(viewed, "page").join(viewed.select(F.col("page").alias("other"), F.col("n").alias("n_other")), "other")
    pairs = pairs.withColumn("score", F.col("sessions") / (F.col("n") + F.col("n_other") - F.col("sessions")))
    both = F.array(
        F.struct(F.col("page"), F.col("other").alias("related_page")), F.struct(F.col("other").alias("page"), F.col("page").alias("related_page"))
    )
    sides = pairs.select(F.inline(both), "sessions", "score")
    best = top_k_per_group(sides, ["page"], [F.desc("score"), F.asc("related_page")], k)
    return best.select("page", "rank", "related_page", "sessions", "score")


def client_retention(requests: DataFrame) -> DataFrame:
    """Clients by the week of their first request (from Monday, UTC), and how many
    of them are active in each later week."""
    day = timebuckets.utc_day(F.col("request_time"))
    weeks = weblog.timed_requests(requests).select("ip", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("ip"))
    active = weeks.select(first.alias("cohort_week"), (F.datediff("week", first) / 7).cast("int").alias("weeks_later"))
    counts = active.groupBy("cohort_week", "weeks_later").agg(F.count("*").alias("clients"))
    # Everyone is active in the first week.
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("clients"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("pct", 100.0 * F.col("clients") / everyone)
