"""The collectors' intake log: dedupe, decode, stamp, route and quality checks.

Each posted log is one ``app_logs`` row; a redelivered log repeats the whole
row under the same ``log_offset``.  A body is parsed once into a VARIANT and
classified:

* ``bad_json``  -- not a JSON object (cut off, or another JSON value);
* ``no_device`` -- an object whose ``mid`` is missing, null, not a string or empty;
* ``launch``    -- any other log whose text contains ``startup`` (the collector's
  routing rule, so an event mentioning it is a launch too);
* ``event``     -- the rest.

A log's time is the collector's receive time (``received_at``), never a
client ``ts`` inside the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions import json_fields as J
from shoppulse.functions.logtime import MS_PER_DAY, day_text, epoch_ms, hour_text

STARTUP_MARK = "startup"
BAD_JSON, NO_DEVICE, LAUNCH, EVENT = "bad_json", "no_device", "launch", "event"

# JSON keys of a launch body and the column each becomes.
LAUNCH_FIELDS = [("uid", "uid"), ("appId", "app_id"), ("area", "area"), ("os", "os"),
                 ("channel", "channel"), ("logType", "log_type"), ("version", "version")]
# JSON keys of an event body and the column each becomes.
EVENT_FIELDS = [("uid", "uid"), ("appId", "app_id"), ("area", "area"), ("os", "os"),
                ("logType", "log_type"), ("eventId", "event_id"), ("pageId", "page_id"),
                ("nextPageId", "next_page_id"), ("itemId", "item_id")]


def unique_logs(app_logs: DataFrame) -> DataFrame:
    """One row per ``log_offset``; redelivered copies are identical, so any copy will do."""
    return app_logs.dropDuplicates(["log_offset"])


def mentions_startup(body: Column | str = "body") -> Column:
    body = F.col(body) if isinstance(body, str) else body
    return body.contains(STARTUP_MARK)


def with_log_time(logs: DataFrame) -> DataFrame:
    """Add ``ts`` (epoch ms of ``received_at``), ``log_date`` and ``log_hour`` (UTC)."""
    ts = epoch_ms("received_at")
    return (logs.withColumn("ts", ts)
                .withColumn("log_date", day_text(F.col("ts")))
                .withColumn("log_hour", hour_text(F.col("ts"))))


def classify(logs: DataFrame) -> DataFrame:
    """Parse each body once and add ``doc`` (VARIANT) and ``kind``."""
    parsed = J.with_parsed(logs, F.col("body"), "doc")
    d = F.col("doc")
    obj = J.is_object(F.col("body"), d)
    device = F.coalesce(J.field_is_string(d, "mid"), F.lit(False)) & (J.field_text(d, "mid") != F.lit(""))
    kind = (F.when(~obj, F.lit(BAD_JSON))
             .when(~device, F.lit(NO_DEVICE))
             .when(mentions_startup(), F.lit(LAUNCH))
             .otherwise(F.lit(EVENT)))
    return parsed.withColumn("kind", kind)


def typed_logs(classified: DataFrame, fields: list[tuple[str, str]], extra: tuple = ()) -> DataFrame:
    """Typed columns of classified logs (``mid`` and ``fields`` read from ``doc``),
    plus any ``extra`` columns or expressions."""
    d = F.col("doc")
    cols = [F.col("log_offset"), J.field_text(d, "mid").alias("mid")]
    cols += [J.field_text(d, key).alias(name) for key, name in fields]
    cols += [F.col("ts"), F.col("log_date"), F.col("log_hour"), *extra]
    return classified.select(*cols)


def decode_launches(app_logs: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed launches: log_offset, mid, uid, app_id, area, os, channel, log_type, version, ts, log_date, log_hour.

    The cheap text test runs before the dedupe so that only candidate launches
    are shuffled.
    """
    logs = app_logs.where(mentions_startup())
    if dedupe:
        logs = unique_logs(logs)
    c = classify(with_log_time(logs))
    return typed_logs(c.where(F.col("kind") == LAUNCH), LAUNCH_FIELDS)


def decode_events(app_logs: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed events; page and item numbers become their decimal text."""
    logs = app_logs.where(~mentions_startup())
    if dedupe:
        logs = unique_logs(logs)
    c = classify(with_log_time(logs))
    return typed_logs(c.where(F.col("kind") == EVENT), EVENT_FIELDS)


def rejects(app_logs: DataFrame, dedupe: bool = True) -> DataFrame:
    """Logs that are neither a decodable launch nor event: log_offset, reason, body.

    Copies are identical, so logs are classified where they are read and only
    the (few) rejects are shuffled to drop redelivered copies.
    """
    c = classify(app_logs)
    out = (c.where(F.col("kind").isin(BAD_JSON, NO_DEVICE))
            .select("log_offset", F.col("kind").alias("reason"), "body"))
    return unique_logs(out) if dedupe else out


def stamped_value(doc: Column, ts: Column) -> Column:
    """The body object with ``ts`` set to the receive time, every other key kept."""
    kept = F.map_filter(J.as_object_map(doc), lambda k, v: k != F.lit("ts"))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("ts"), ts.cast("variant"))))


def stamp(app_logs: DataFrame, dedupe: bool = True) -> DataFrame:
    """JSON-object logs with their collector stamp: log_offset, topic, log_date, value.

    ``topic`` is ``startup`` when the text contains it anywhere, else ``event``.
    """
    logs = unique_logs(app_logs) if dedupe else app_logs
    c = classify(with_log_time(logs)).where(F.col("kind") != BAD_JSON)
    return c.select(
        "log_offset",
        F.when(mentions_startup(), F.lit("startup")).otherwise(F.lit("event")).alias("topic"),
        "log_date",
        stamped_value(F.col("doc"), F.col("ts")).alias("value"),
    )


def route(app_logs: DataFrame, by_field: bool = False, dedupe: bool = True) -> DataFrame:
    """Topic of each JSON-object log: ``startup`` or ``event``.

    By default the whole text is searched for ``startup``, as the collector
    does; ``by_field=True`` uses the declared ``logType`` instead.
    """
    c = classify(app_logs).where(F.col("kind") != BAD_JSON)
    if by_field:
        is_launch = F.coalesce(J.field_text(F.col("doc"), "logType") == F.lit("startup"), F.lit(False))
    else:
        is_launch = mentions_startup()
    topic = F.when(is_launch, F.lit("startup")).otherwise(F.lit("event"))
    out = c.select("log_offset", topic.alias("topic"))
    # Copies are identical: dropping them after the projection shuffles only
    # (offset, topic) pairs instead of whole bodies.
    return unique_logs(out) if dedupe else out


def quality_by_day(app_logs: DataFrame) -> DataFrame:
    """Daily intake quality: rows, logs, copies, bad_json, no_device, launches, events.

    Logs are classified where they are read; one shuffle of narrow
    (offset, day, kind) rows then counts the copies of each log, and the
    per-day rollup afterwards is tiny.
    """
    c = classify(with_log_time(app_logs)).select("log_offset", "log_date", "kind")
    per_log = (c.groupBy("log_offset")
                .agg(F.count(F.lit(1)).alias("copies_seen"),
                     F.first("log_date").alias("log_date"),
                     F.first("kind").alias("kind")))
    k = F.col("kind")
    return (per_log.groupBy("log_date")
             .agg(F.sum("copies_seen").alias("rows"),
                  F.count(F.lit(1)).alias("logs"),
                  F.count(F.when(k == BAD_JSON, 1)).alias("bad_json"),
                  F.count(F.when(k == NO_DEVICE, 1)).alias("no_device"),
                  F.count(F.when(k == LAUNCH, 1)).alias("launches"),
                  F.count(F.when(k == EVENT, 1)).alias("events"))
             .select("log_date", "rows", "logs", (F.col("rows") - F.col("logs")).alias("copies"),
                     "bad_json", "no_device", "launches", "events"))


def launch_lateness(app_logs: DataFrame, buckets: int = 4096,
                    late_ms: int = 3_600_000, close_grace_ms: int = 7_200_000) -> DataFrame:
    """Per day, how far launches trail the stream's progress when they arrive.

    A launch's lag is the greatest ``ts`` of any log at or before its
    ``log_offset`` minus its own ``ts``.  That is a running maximum in arrival
    order; instead of one global sort it is computed in parallel: logs fall
    into ``buckets`` equal ranges of ``log_offset``, each range's maximum is
    prefix-maxed over at most ``buckets`` rows (a bounded table that is
    broadcast), and the running maximum within a range is a window over that
    range only.
    """
    logs = classify(with_log_time(unique_logs(app_logs).select("log_offset", "received_at", "body")))
    logs = logs.select("log_offset", "ts", "log_date", (F.col("kind") == LAUNCH).alias("is_launch"))
    bounds = logs.agg(F.min("log_offset").alias("lo"), F.max("log_offset").alias("hi"))
    bucket = ((F.col("log_offset") - F.col("lo")) * F.lit(buckets)) / (F.col("hi") - F.col("lo") + F.lit(1))
    placed = (logs.crossJoin(F.broadcast(bounds))
                  .withColumn("bucket", F.floor(bucket).cast("int"))
                  .drop("lo", "hi"))
    bucket_max = placed.groupBy("bucket").agg(F.max("ts").alias("bucket_max"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = bucket_max.select("bucket", F.max("bucket_max").over(before).alias("before_max"))
    upto = Window.partitionBy("bucket").orderBy("log_offset").rowsBetween(Window.unboundedPreceding, 0)
    lagged = (placed.withColumn("run_max", F.max("ts").over(upto))
                    .where("is_launch")
                    .join(F.broadcast(prefix), "bucket")
                    .withColumn("lag", F.greatest(F.col("run_max"), F.coalesce("before_max", "run_max")) - F.col("ts")))
    to_midnight = (F.floor(F.col("ts") / F.lit(MS_PER_DAY)) + 1) * F.lit(MS_PER_DAY) - F.col("ts")
    return (lagged.groupBy("log_date")
                  .agg(F.count(F.lit(1)).alias("launches"),
                       F.count(F.when(F.col("lag") > F.lit(late_ms), 1)).alias("lagging_1h"),
                       F.count(F.when(F.col("lag") > to_midnight + F.lit(close_grace_ms), 1)).alias("after_day_close"),
                       F.max("lag").alias("max_lag_ms")))
