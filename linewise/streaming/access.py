"""Structured Streaming jobs over arriving access-log lines.

Sources are folders where collectors land Parquet files of raw lines with
the ``access_lines`` schema; every job reads them with that fixed schema and
keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off.  Parsing reuses the batch
expressions of ``linewise.plans.weblog`` unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linewise.operators.dedup import first_per_key
from linewise.plans import bans, weblog
from linewise.sources import tables
from linewise.streaming import sinks

WATERMARK = "10 minutes"
REQUEST_COLUMNS = (
    "file_name STRING, line_no BIGINT, received_at TIMESTAMP, ip STRING, date_time STRING, "
    "method STRING, resource STRING, status INT, response_size BIGINT"
)
LINE_COLUMNS = "server STRING, file_name STRING, line_no BIGINT, received_at TIMESTAMP, value STRING"


def read_lines(spark: SparkSession, source_dir: str, **options: str | int) -> DataFrame:
    """Stream of raw access-log rows landing as Parquet files in ``source_dir``.
    ``options`` go to Spark's file source (``maxFilesPerTrigger``, for example)."""
    return spark.readStream.schema(tables.ACCESS_LINES_SCHEMA).options(**options).parquet(source_dir)


def _start(df: DataFrame, checkpoint: str, foreach_batch=None, output_mode: str = "append", path=None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    return writer.format("parquet").option("path", path).start()


# --- ingestion ---------------------------------------------------------------------


def start_ingest(spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str, checkpoint: str):
    """Parse arriving lines into the typed request table and quarantine the
    lines outside the grammar.  Both sinks are Spark's file sink, which
    commits each micro-batch exactly once against its checkpoint."""
    lines = read_lines(spark, source_dir)
    typed = _start(weblog.parse_requests(lines), f"{checkpoint}/typed", path=table_path)
    rejected = _start(weblog.rejected_lines(lines), f"{checkpoint}/quarantine", path=quarantine_path)
    return [typed, rejected]


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(REQUEST_COLUMNS).parquet(table_path)


# --- windowed counts with a watermark ----------------------------------------------


def status_per_minute(lines: DataFrame) -> DataFrame:
    """Requests per (event-time minute, status); rows later than the 10-minute
    watermark are dropped by Spark."""
    timed = weblog.timed_requests(weblog.parse_requests(lines, ()))
    return (
        timed.withWatermark("request_time", WATERMARK)
        .groupBy(F.window("request_time", "1 minute"), "status")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("window.start").alias("minute"), "status", "requests")
    )


def start_status_per_minute(spark: SparkSession, source_dir: str, output: str, checkpoint: str) -> StreamingQuery:
    return _start(
        status_per_minute(read_lines(spark, source_dir)), checkpoint, sinks.versioned_upsert(output), "update"
    )


def read_status_per_minute(spark: SparkSession, output: str) -> DataFrame:
    return sinks.latest_versions(
        spark, output, ["minute", "status"], "minute TIMESTAMP, status INT, requests BIGINT"
    )


def error_rate_window(lines: DataFrame) -> DataFrame:
    """Requests and errors per (server, five-minute event-time window)."""
    timed = weblog.timed_requests(weblog.parse_requests(lines, ("server",)))
    return (
        timed.withWatermark("request_time", WATERMARK)
        .groupBy("server", F.window("request_time", "5 minutes"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= F.lit(400)).alias("errors"))
        .select("server", F.col("window.start").alias("window_start"), "requests", "errors")
    )


def start_error_rate_window(spark: SparkSession, source_dir: str, output: str, checkpoint: str) -> StreamingQuery:
    return _start(
        error_rate_window(read_lines(spark, source_dir)), checkpoint, sinks.versioned_upsert(output), "update"
    )


def read_error_rate_window(spark: SparkSession, output: str) -> DataFrame:
    counts = sinks.latest_versions(
        spark, output, ["server", "window_start"],
        "server STRING, window_start TIMESTAMP, requests BIGINT, errors BIGINT",
    )
    return counts.withColumn(
        "error_pct", F.try_divide(F.col("errors") * F.lit(100.0), F.col("requests"))
    )


# --- every row counts: per-batch partial counts -------------------------------------


def _window_ip_partials(output: str):
    write = sinks.append_batches(output)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        timed = weblog.timed_requests(weblog.parse_requests(batch, ()))
        partial = timed.groupBy(
            F.window("request_time", "10 minutes").start.alias("window_start"), "ip"
        ).agg(F.count(F.lit(1)).alias("requests"))
        write(partial, batch_id)

    return per_batch


def start_top_ips_window(spark: SparkSession, source_dir: str, output: str, checkpoint: str) -> StreamingQuery:
    """Per-batch partial counts per (ten-minute window, ip), however late the
    rows are.  No window is ever closed, so instead of an ever-growing state
    store each batch appends its partial counts once; rankings are formed
    when read."""
    return _start(read_lines(spark, source_dir), checkpoint, _window_ip_partials(output))


def read_top_ips_window(spark: SparkSession, output: str, k: int = 3) -> DataFrame:
    from linewise.operators.topk import top_k_per_group

    partials = sinks.all_batches(spark, output, "window_start TIMESTAMP, ip STRING, requests BIGINT")
    counts = partials.groupBy("window_start", "ip").agg(F.sum("requests").cast("bigint").alias("requests"))
    return top_k_per_group(counts, ["window_start"], [F.desc("requests"), F.asc("ip")], k).select(
        "window_start", "rank", "ip", "requests"
    )


# --- re-sent line removal ----------------------------------------------------------

DEDUP_HORIZON_SECONDS = 7 * 24 * 3600
# Lines that one task sorts: some 100 MB of usual log lines.
LINES_PER_TASK = 400_000
_MICROS = 1_000_000
_KEY = ["file_name", "line_no"]


def _kept_before(spark: SparkSession, output: str, batch_id: int, since_micros: int) -> DataFrame | None:
    """Keys and times of the rows kept by earlier batches at or after
    ``since_micros``; the time filter reaches the Parquet scan, so only the
    recent part of the kept table is read."""
    try:
        kept = spark.read.schema(f"{LINE_COLUMNS}, {sinks.BATCH_COLUMN} BIGINT").parquet(output)
    except AnalysisException:
        return None
    return (
        kept.where(
            (F.col(sinks.BATCH_COLUMN) < F.lit(batch_id))
            & (F.col("received_at") >= F.timestamp_micros(F.lit(since_micros)))
        )
        .dropna(subset=_KEY)
        .select(*_KEY, F.unix_micros("received_at").alias("_at"), F.lit(True).alias("_stored"))
    )


def _first_sends(rows: DataFrame, lo: int, hi: int, horizon: int, tasks: int) -> DataFrame:
    """The rows to keep of those not ``_stored``, whose times ``_at`` run from ``lo`` to ``hi``.

    All rows of a key meet in one of ``tasks`` partitions, sorted once; every
    later step uses that order.
    """
    by_key = Window.partitionBy(*_KEY)
    # A stored row comes before new ones of its time, which it rules out.
    rows = first_per_key(
        rows.repartition(tasks, *_KEY), [*_KEY, "_at"], [F.desc("_stored"), F.asc("value"), F.asc("server")]
    )
    at, last = F.col("_at"), F.col("_last")
    has_key = F.col("file_name").isNotNull() & F.col("line_no").isNotNull()
    rows = rows.withColumn("_last", F.max(F.when(F.col("_stored"), at)).over(by_key)).withColumn("_keep", F.lit(False))
    # Within one round a key keeps at most one row, which is exact while
    # the rows of the round span no more than the horizon.
    for start in range(lo, hi + 1, horizon + 1):
        free = (
            ~F.col("_stored")
            & at.between(F.lit(start), F.lit(start + horizon))
            & (last.isNull() | (at - last > F.lit(horizon)))
        )
        rows = rows.withColumn("_first", F.min(F.when(free, at)).over(by_key)).withColumns({
            "_keep": F.col("_keep") | (at == F.col("_first")),
            "_last": F.when(has_key, F.coalesce("_first", "_last")),
        })
    return rows.where("_keep")


def _keep_first_sends(output: str, horizon_seconds: int):
    horizon = horizon_seconds * _MICROS

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_at", F.unix_micros("received_at")).withColumn("_stored", F.lit(False))
        lo, hi, count = rows.agg(F.min("_at"), F.max("_at"), F.count(F.lit(1))).first()
        if lo is None:
            sinks.versioned_upsert(output)(batch.limit(0), batch_id)
            return
        stored = _kept_before(batch.sparkSession, output, batch_id, lo - horizon)
        if stored is not None:
            count += stored.count()
            rows = rows.unionByName(stored, allowMissingColumns=True)
        kept = _first_sends(rows, lo, hi, horizon, count // LINES_PER_TASK + 1)
        sinks.versioned_upsert(output)(kept.select("server", "file_name", "line_no", "received_at", "value"), batch_id)

    return per_batch


def start_dedup_lines(
    spark: SparkSession, source_dir: str, output: str, checkpoint: str, horizon_seconds: int = DEDUP_HORIZON_SECONDS
) -> StreamingQuery:
    """Drop a line when the same (file_name, line_no) was kept at most
    ``horizon_seconds`` earlier by ``received_at``; of rows with the same key
    and time only the smallest line text is kept.

    The stream is read in arrival order.  Every micro-batch sorts its rows
    together with the times kept for their keys over the horizon (earlier
    batches' output is the state, so a restart loses nothing) and keeps the
    first row per key past them; batches spanning more than the horizon are
    gone through in horizon-long rounds.  The number of tasks follows that of
    the rows, so the memory of one does not grow with the batch.  Each batch's
    output is written once under its id.
    """
    return _start(read_lines(spark, source_dir), checkpoint, _keep_first_sends(output, horizon_seconds))


def read_dedup_lines(spark: SparkSession, output: str) -> DataFrame:
    return sinks.all_batches(spark, output, LINE_COLUMNS)


# --- sessions -----------------------------------------------------------------------

SESSION_PART_COLUMNS = (
    "ip STRING, _bucket BIGINT, resource STRING, start TIMESTAMP, end TIMESTAMP, requests BIGINT, errors BIGINT"
)


def start_sessions(spark: SparkSession, source_dir: str, store: str, checkpoint: str) -> StreamingQuery:
    """Collects what client sessions are made of, however late lines arrive.

    Every micro-batch appends its counts per client, 10-minute bucket and
    resource to ``store`` and reads nothing back, so its work does not grow
    with the history.  Sessions are formed when read, where a late request
    falls into place like any other.
    """
    write = sinks.append_batches(store)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write(weblog.session_parts(weblog.parse_requests(batch, ())), batch_id)

    return _start(read_lines(spark, source_dir), checkpoint, per_batch)


def read_sessions(spark: SparkSession, store: str, gap_seconds: int = weblog.SESSION_GAP_SECONDS) -> DataFrame:
    """The sessions of all lines that have arrived."""
    return weblog.sessions_of_parts(sinks.all_batches(spark, store, SESSION_PART_COLUMNS), gap_seconds)


# --- bans of clients that guess passwords ---------------------------------------------


def start_login_bans(spark: SparkSession, source_dir: str, store: str, announced: str, checkpoint: str) -> list[StreamingQuery]:
    """Announces bans as they begin, and collects what all bans are made of.

    Announcements go to ``announced`` with the first batch that shows the ban.  For the
    full account, every micro-batch appends its counts per client and second to
    ``store``, however late its lines are, and reads nothing back.
    """
    write = sinks.append_batches(store)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write(bans.counts_per_second(weblog.parse_requests(batch, ())), batch_id)

    lines = read_lines(spark, source_dir)
    begun = bans.announce_bans(weblog.parse_requests(lines, ()), WATERMARK)
    return [_start(lines, f"{checkpoint}/counts", per_batch), _start(begun, f"{checkpoint}/announced", path=announced)]


def read_login_bans(spark: SparkSession, store: str) -> DataFrame:
    """The bans of all lines that have arrived, with what each of them keeps out."""
    return bans.login_bans(sinks.all_batches(spark, store, bans.COUNT_COLUMNS))
