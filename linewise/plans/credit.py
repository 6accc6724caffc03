"""What each referring page contributes to the checkouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import logline
from linewise.operators import blocks
from linewise.operators import sessions as sess
from linewise.operators.materialize import materialize
from linewise.operators.ordering import with_positions
from linewise.plans import weblog

START, BOUGHT, LEFT = "start", "bought", "left"


def visit_steps(lines: DataFrame) -> DataFrame:
    """The referrers of each session up to its first checkout: ``ip``, ``session_start``,
    ``_bucket``, ``request_time``, ``referrer``, whether the session ``bought``, and the
    ``next`` referrer within the bucket."""
    requests = weblog.timed_requests(weblog.parse_requests(lines, ("value",)))
    source = logline.referrer(F.col("value"))
    is_checkout = (logline.resource_path(F.col("resource")) == "/checkout") & ~logline.is_error(F.col("status"))
    # Repeats within a second change no path but for steps from a page to itself.
    seconds = materialize(
        requests.withColumn("referrer", F.when(logline.is_web_referrer(source), logline.resource_path(source)))
        .withColumn("_bucket", sess.bucket_of("request_time", weblog.SESSION_BUCKET_SECONDS))
        .groupBy("ip", "_bucket", "request_time", "referrer")
        .agg(F.bool_or(is_checkout).alias("checkout")),
        "referrer-seconds",
    )
    parts = seconds.groupBy("ip", "_bucket").agg(
        F.min("request_time").alias("start"),
        F.max("request_time").alias("end"),
        F.min(F.when(F.col("checkout"), F.col("request_time"))).alias("paid"),
    )
    visit = Window.partitionBy("ip", "session_start")
    visits = sess.stitch(parts, "ip", weblog.SESSION_GAP_SECONDS).select(
        "ip", "_bucket", "session_start", F.min("paid").over(visit).alias("paid")
    )
    following = Window.partitionBy("ip", "_bucket").orderBy("request_time", "referrer")
    return (
        seconds.where("referrer IS NOT NULL")
        .join(visits, ["ip", "_bucket"])
        .where("paid IS NULL OR request_time <= paid")
        .select(
            "ip", "session_start", "_bucket", "request_time", "referrer",
            F.col("paid").isNotNull().alias("bought"), F.lead("referrer").over(following).alias("next"),
        )
    )


def moves(steps: DataFrame) -> DataFrame:
    """How often visits go from one state to another: ``src, dst, n``."""
    place = F.struct("request_time", "referrer")
    visit = ["ip", "session_start", "bought"]
    ends = steps.groupBy(*visit, "_bucket").agg(F.min(place)["referrer"].alias("first"), F.max(place)["referrer"].alias("last"))
    order = Window.partitionBy(*visit).orderBy("_bucket")
    into = F.struct(F.lag("last", 1, START).over(order).alias("src"), F.col("first").alias("dst"))
    out = F.struct(F.col("last").alias("src"), F.when(F.col("bought"), BOUGHT).otherwise(LEFT).alias("dst"))
    is_last = F.lead("first").over(order).isNull()
    between = ends.select(into.alias("into"), F.when(is_last, out).alias("out"))
    between = between.select(F.explode(F.array_compact(F.array("into", "out"))).alias("move")).select("move.*")
    within = steps.where("next IS NOT NULL").select(F.col("referrer").alias("src"), F.col("next").alias("dst"))
    return within.union(between).where("src <> dst").groupBy("src", "dst").agg(F.count("*").alias("n"))


def referrer_checkout_credit(lines: DataFrame) -> DataFrame:
    """Each referring page's share of the checkouts, from what would be lost without it.

    Visits are taken as a Markov chain over their referrers that ends with a checkout
    or without one.  A page's removal effect is the part of all checkouts that is lost
    if every visit ends where it would come to the page: the chance to come there, times
    the chance to buy from there on.  Both follow from the expected visits between all
    pages, so the chain is solved once and not for each page.  Steps from a page to
    itself change neither and are left out.

    The work grows with the third power of the number of referring pages, in blocks
    that are spread over the tasks; the number of visits only matters for the counts.
    """
    steps = materialize(visit_steps(lines), "visit-steps")
    counts = materialize(moves(steps), "visit-moves")
    sessions = steps.select("ip", "session_start", "referrer").distinct().groupBy("referrer").agg(F.count("*").alias("sessions"))
    bought = counts.where(F.col("dst") == BOUGHT).agg(F.sum("n")).first()[0]
    if not bought:
        return sessions.select("referrer", "sessions", F.lit(0.0).alias("removal_effect"), F.lit(0.0).alias("credit"))

    pages = materialize(with_positions(sessions, [F.asc("referrer")], "state"), "referrer-states")
    states = pages.select(F.col("referrer").alias("name"), F.col("state").cast("bigint").alias("state"))
    states = states.union(lines.sparkSession.createDataFrame([(START, 0)], "name STRING, state BIGINT"))
    totals = counts.groupBy("src").agg(F.sum("n").alias("total"))
    chances = counts.join(totals, "src").join(states.select(F.col("name").alias("src"), F.col("state").alias("row")), "src")
    chances = chances.select("row", "dst", (F.col("n") / F.col("total")).alias("value"))
    chain = blocks.from_entries(
        chances.join(states.select(F.col("name").alias("dst"), F.col("state").alias("col")), "dst").select("row", "col", "value")
    )
    visits = blocks.to_entries(blocks.expected_visits(chain))

    at_once = chances.where(F.col("dst") == BOUGHT).select(F.col("row").alias("col"), F.col("value").alias("buys"))
    # Every state counts as visited once by a chain that starts there.
    itself = states.select(F.col("state").alias("row"), F.col("state").alias("col"), F.lit(1.0).alias("value"))
    from_page = visits.union(itself).join(at_once, "col", "left").groupBy("row").agg(
        F.coalesce(F.sum(F.col("value") * F.col("buys")), F.lit(0.0)).alias("buys"),
        F.sum(F.when(F.col("row") == F.col("col"), F.col("value"))).alias("returns"),
    )
    from_page = materialize(from_page, "chances-to-buy")
    overall = from_page.where("row = 0").first()["buys"]
    reached = visits.where("row = 0").select(F.col("col").alias("state"), F.col("value").alias("reached"))
    effects = pages.join(from_page.withColumnRenamed("row", "state"), "state").join(reached, "state").select(
        "referrer", "sessions", (F.col("reached") / F.col("returns") * F.col("buys") / overall).alias("removal_effect")
    )
    effects = materialize(effects, "removal-effects")
    all_effects = effects.agg(F.sum("removal_effect")).first()[0]
    return effects.withColumn("credit", bought * F.col("removal_effect") / all_effects)
