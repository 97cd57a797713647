"""What was last known on a timeline: visits of a device, and the launch behind an order.

A busy device or a shared account may hold a large part of all rows, so no task
sorts a whole timeline.  It is cut into hours, each sorted on its own; what an
hour takes over from earlier ones comes from one summary row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.logtime import MS_PER_HOUR, day_text

#: A visit ends when a device is silent for longer than this.
LONGEST_PAUSE_MS = 1_800_000

SESSION_DDL = ("first_offset bigint, mid string, start_ts bigint, duration_ms bigint, launched boolean, channel string, "
               "accounts bigint, events bigint, pages array<string>, session_date string")
SESSION_COLUMNS = ["first_offset", "mid", "session_date", "start_ts", "duration_ms", "launched", "channel",
                   "accounts", "events", "pages"]


def last_known(rows: DataFrame, key: str, order: list[str], value: Column, name: str, before: bool = False) -> DataFrame:
    """Add ``name``: the greatest non-null ``value`` up to each row of its ``key``, or only ``before`` it.

    ``order`` starts with the row's time in milliseconds; values must grow with it.
    """
    hours = rows.withColumn("_value", value).withColumn("_hour", F.floor(F.col(order[0]) / MS_PER_HOUR))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    taken_over = (hours.groupBy(key, "_hour").agg(F.max("_value").alias("_value"))
                  .select(key, "_hour", F.max("_value").over(earlier).alias("_before")))
    within = Window.partitionBy(key, "_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    found = hours.withColumn("_within", F.max("_value").over(within)).join(taken_over, [key, "_hour"])
    return found.select(*[found[c] for c in rows.columns], F.coalesce("_within", "_before").alias(name))


def timeline(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Launches and events of all devices with the fields that sessions need."""
    common = ["log_offset", "mid", "uid", "ts"]
    return (launches.select(*common, F.lit(True).alias("launched"), "channel", F.lit(None).cast("string").alias("page_id"))
            .unionByName(events.select(*common, F.lit(False).alias("launched"), F.lit(None).cast("string").alias("channel"), "page_id")))


def sessions(logs: DataFrame) -> DataFrame:
    """One row per visit: a launch, or an event after a long pause, and all that follows it on the device."""
    order = ["ts", "log_offset"]
    logs = last_known(logs, "mid", order, F.struct("ts"), "previous", before=True)
    starts = F.col("launched") | F.col("previous").isNull() | (F.col("ts") - F.col("previous.ts") > LONGEST_PAUSE_MS)
    logs = last_known(logs, "mid", order, F.when(starts, F.struct(*order)), "start")
    page = F.when(F.col("page_id").isNotNull(), F.struct(*order, "page_id"))
    first = F.col("log_offset") == F.col("start.log_offset")
    visits = logs.groupBy("mid", "start").agg(
        (F.max("ts") - F.first("start.ts")).alias("duration_ms"), F.max(first & F.col("launched")).alias("launched"),
        F.max(F.when(first, F.col("channel"))).alias("channel"),
        F.size(F.collect_set(F.when(F.col("uid") != "", F.col("uid")))).cast("long").alias("accounts"),
        F.count_if(~F.col("launched")).alias("events"),
        F.transform(F.array_sort(F.collect_list(page)), lambda x: x["page_id"]).alias("pages"))
    return visits.select(F.col("start.log_offset").alias("first_offset"), "mid", day_text(F.col("start.ts")).alias("session_date"),
                         F.col("start.ts").alias("start_ts"), *SESSION_COLUMNS[4:])


def write_sessions(visits: DataFrame, path: str) -> None:
    """Store visits in a folder per day on which they start."""
    visits.hint("rebalance", "session_date").write.partitionBy("session_date").parquet(path)


def read_sessions(spark, path: str) -> DataFrame:
    return spark.read.schema(SESSION_DDL).parquet(path).select(*SESSION_COLUMNS)


def order_time(text: Column) -> Column:
    """Epoch milliseconds of a complete UTC time text; null for anything else."""
    complete = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(complete, F.unix_millis(F.concat(text, F.lit("Z")).try_cast("timestamp")))


def attribute_orders(orders: DataFrame, launches: DataFrame) -> DataFrame:
    """Each order with the latest launch of its account up to the time of the order.

    Orders without a complete time, an account or an earlier launch keep nulls.
    """
    fields = ["ts", "log_offset", "mid", "channel", "version", "area"]
    own = ["id", "user_id", "create_date", "total_amount", "order_ts"]
    orders = orders.withColumn("order_ts", order_time(F.col("create_time"))).select(*own)
    placed = orders.select(F.col("user_id").alias("account"), F.col("order_ts").alias("at"), F.struct(*own).alias("order"))
    known = F.coalesce((F.col("account") != "") & F.col("at").isNotNull(), F.lit(False))
    opened = launches.where("uid <> ''").select(F.col("uid").alias("account"), F.col("ts").alias("at"), F.struct(*fields).alias("opened"))
    # At the same time, launches come before orders.
    both = opened.unionByName(placed.where(known), allowMissingColumns=True).withColumn("is_order", F.col("order").isNotNull())
    found = last_known(both, "account", ["at", "is_order"], F.col("opened"), "launch").where("is_order")
    return (found.select("order", "launch").unionByName(placed.where(~known).select("order"), allowMissingColumns=True)
            .select("order.*", *[F.col(f"launch.{c}").alias(c) for c in fields[1:]], F.col("launch.ts").alias("launch_ts")))
