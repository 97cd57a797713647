"""Coupon-abuse alerts over sliding windows of device events.

Windows are ``[start, start + length)`` with ``start`` a multiple of the
slide (5 minutes sliding by 6 seconds: every event lies in 50 windows).  Per
device and window the summary holds the distinct accounts and items of coupon
events, the event types of all its events in time order, and whether a veto
event (a product click) occurred.  A window alerts when it has at least three
coupon accounts and no veto.

Instead of copying every event into its 50 windows, events are first reduced
to *panes* (one slide of one device); the key (device, pane) spreads even a
device that sends a large share of all traffic over many tasks, and the
aggregation is combined map-side.  A window's contents change only where a
pane enters or leaves it, so windows are evaluated at those breakpoints only,
with a range frame over (device, one-hour block); each block holds a bounded
number of panes, however busy the device.  Intervals of window starts with
equal contents are expanded into individual windows only for the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_MS = 300_000
SLIDE_MS = 6_000
COUPON_EVENT = "coupon"
VETO_EVENT = "clickItem"
# A misspelled veto event name: no real event carries it, so with it nothing vetoes.
LITERAL_VETO_EVENT = "chickItem"
MIN_ACCOUNTS = 3


def _panes_per_window(window_ms: int, slide_ms: int) -> int:
    if window_ms % slide_ms:
        raise ValueError("window length must be a multiple of the slide")
    return window_ms // slide_ms


def pane_summaries(events: DataFrame, veto_event: str = VETO_EVENT,
                   slide_ms: int = SLIDE_MS) -> DataFrame:
    """Per (mid, pane): coupon account and item sets, event entries and a veto flag.

    ``evs`` is a set of (ts, log_offset, event_id), so redelivered copies of a
    log collapse here without a separate dedupe shuffle.
    """
    eid = F.col("event_id")
    is_coupon = F.coalesce(eid == F.lit(COUPON_EVENT), F.lit(False))
    has_account = F.col("uid").isNotNull() & (F.col("uid") != F.lit(""))
    is_veto = F.coalesce(eid == F.lit(veto_event), F.lit(False))
    return (events
            .withColumn("pane", F.floor(F.col("ts") / F.lit(slide_ms)).cast("long"))
            .groupBy("mid", "pane")
            .agg(F.collect_set(F.when(is_coupon & has_account, F.col("uid"))).alias("uids"),
                 F.collect_set(F.when(is_coupon, F.col("item_id"))).alias("items"),
                 F.collect_set(F.when(eid.isNotNull(), F.struct("ts", "log_offset", "event_id"))).alias("evs"),
                 F.max(is_veto.cast("int")).alias("veto")))


# Windows are evaluated per device in blocks of this many panes (one hour at a
# six-second slide).  A block holds at most its own panes plus the first
# panes of the next block, so no window partition grows with the data.
BLOCK_PANES = 600


def window_states(panes: DataFrame, n: int, block: int = BLOCK_PANES) -> DataFrame:
    """Intervals of window starts with identical contents, with those contents.

    Window ``k`` (in panes) covers panes ``k .. k+n-1``.  Its contents change
    only where a pane enters (``k = p-n+1``) or leaves (``k = p+1``), so they
    are computed at those breakpoints only, with a range frame of ``n`` panes
    over (device, block).  Each pane is also copied into the previous block
    when a window starting there can reach it.  Returns mid, k_start, k_end
    (exclusive), uids, item_ids, evs, veto, panes_in.
    """
    # A window must fit in its own block plus the next one's first panes.
    block = max(block, n)
    own = F.floor(F.col("pane") / F.lit(block)).cast("long")
    reaches_back = F.pmod(F.col("pane"), F.lit(block)) < F.lit(n - 1)
    blocks = F.when(reaches_back, F.array(own, own - 1)).otherwise(F.array(own))

    def places(blk: Column) -> Column:
        lo = blk * F.lit(block)
        starts = F.filter(F.array(F.col("pane") - F.lit(n - 1), F.col("pane") + 1, lo),
                          lambda k: (k >= lo) & (k < lo + F.lit(block)))
        place = lambda pos, is_start: F.struct(blk.alias("blk"), pos.alias("pos"), F.lit(is_start).alias("is_start"))
        return F.concat(F.array(place(F.col("pane"), False)),
                        F.transform(F.array_distinct(starts), lambda k: place(k, True)))

    # One row holds the pane's contents, the others mark window starts.
    placed = panes.withColumn("at", F.explode(F.flatten(F.transform(blocks, places))))
    rows = placed.select("mid", "at.*", *[F.when(~F.col("at.is_start"), F.col(c)).alias(c)
                                          for c in ("uids", "items", "evs", "veto")])
    order = Window.partitionBy("mid", "blk").orderBy("pos")
    frame = order.rangeBetween(0, n - 1)
    merged = rows.select(
        "mid", "blk", "pos", "is_start",
        *[F.collect_list(c).over(frame).alias(c) for c in ("uids", "items", "evs")],
        F.coalesce(F.max("veto").over(frame), F.lit(0)).alias("veto"),
        F.count("veto").over(frame).alias("panes_in")).where("is_start")
    # Several panes can mark one start; all but its last row span no windows.
    spans = merged.withColumn("k_end", F.coalesce(F.lead("pos").over(order), (F.col("blk") + 1) * F.lit(block)))
    return spans.where("k_end > pos").select(
        "mid", F.col("pos").alias("k_start"), "k_end",
        F.sort_array(F.array_distinct(F.flatten("uids"))).alias("uids"),
        F.sort_array(F.array_distinct(F.flatten("items"))).alias("item_ids"),
        F.sort_array(F.flatten("evs")).alias("evs"), "veto", "panes_in")


def _expand(states: DataFrame, n: int, slide_ms: int) -> DataFrame:
    """One row per window start of each interval."""
    k = F.explode(F.sequence(F.col("k_start"), F.col("k_end") - 1))
    per = states.select("*", k.alias("k"))
    return per.select(
        "mid",
        F.timestamp_millis(F.col("k") * F.lit(slide_ms)).alias("window_start"),
        F.timestamp_millis((F.col("k") + F.lit(n)) * F.lit(slide_ms)).alias("window_end"),
        "uids", "item_ids",
        F.transform("evs", lambda e: e["event_id"]).alias("events"),
        (F.col("veto") > 0).alias("clicked"))


def device_window_summary(events: DataFrame, veto_event: str = VETO_EVENT,
                          window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                          block: int = BLOCK_PANES) -> DataFrame:
    """Every (device, window) holding an event, with its summary and ``clicked`` flag."""
    n = _panes_per_window(window_ms, slide_ms)
    states = window_states(pane_summaries(events, veto_event, slide_ms), n, block)
    return _expand(states.where(F.col("panes_in") > 0), n, slide_ms)


def alert_windows(events: DataFrame, veto_event: str | None = VETO_EVENT,
                  min_accounts: int = MIN_ACCOUNTS,
                  window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                  block: int = BLOCK_PANES) -> DataFrame:
    """Alerting windows: mid, window_start, window_end, uids, item_ids, events.

    ``veto_event=None`` (or an event that never occurs) disables the veto.
    Only intervals that alert are expanded into their windows.
    """
    n = _panes_per_window(window_ms, slide_ms)
    states = window_states(pane_summaries(events, veto_event or "", slide_ms), n, block)
    alerting = states.where((F.size("uids") >= F.lit(min_accounts)) & (F.col("veto") == 0))
    return _expand(alerting, n, slide_ms).drop("clicked")


def alerting_accounts(events: DataFrame, veto_event: str = VETO_EVENT, min_accounts: int = MIN_ACCOUNTS,
                      window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """mid, uid: the different accounts of each device's alerting windows.

    Taken from the intervals of equal windows, without making the windows.
    """
    panes = pane_summaries(events, veto_event, slide_ms).withColumn("evs", F.array().cast("array<struct<ts:long,log_offset:long,event_id:string>>"))
    states = window_states(panes, _panes_per_window(window_ms, slide_ms))
    alerting = states.where((F.size("uids") >= min_accounts) & (F.col("veto") == 0))
    return alerting.select("mid", F.explode("uids").alias("uid")).distinct()


def flag_abuse(summary: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Alerting rows of a window summary: enough coupon accounts and no veto."""
    return (summary.where((F.size("uids") >= F.lit(min_accounts)) & ~F.col("clicked"))
                   .select("mid", "window_start", "window_end", "uids", "item_ids", "events"))


def with_alert_ids(alerts: DataFrame) -> DataFrame:
    """Add ``ts`` (window end, epoch ms) and ``id`` = ``mid:minute of the window end``."""
    ts = F.unix_millis("window_end")
    return (alerts.withColumn("ts", ts)
                  .withColumn("id", F.concat_ws(":", F.col("mid"), F.floor(F.col("ts") / F.lit(60_000)).cast("string"))))


def alerts_per_minute(alerts: DataFrame) -> DataFrame:
    """At most one alert per device and minute: the window with the latest end wins.

    id, mid, uids, item_ids, events, ts.
    """
    keyed = with_alert_ids(alerts)
    won = keyed.groupBy("id").agg(
        F.max_by(F.struct("mid", "uids", "item_ids", "events", "ts"), F.col("ts")).alias("a"))
    return won.select("id", "a.mid", "a.uids", "a.item_ids", "a.events", "a.ts")


def alert_documents(alerts: DataFrame) -> DataFrame:
    """One document per alerting window, without an id: mid, uids, item_ids, events, ts."""
    return with_alert_ids(alerts).select("mid", "uids", "item_ids", "events", "ts")


def alert_devices_by_day(alerts: DataFrame) -> DataFrame:
    """Per UTC day of the window end: devices with an alerting window, the
    windows, and the distinct accounts that claimed coupons in them.

    Accounts are counted from (day, account) pairs reduced map-side, so a
    farm device with many accounts does not gather into one task.
    """
    day = F.date_from_unix_date(F.floor(F.unix_millis("window_end") / F.lit(86_400_000)).cast("int")).cast("string")
    dated = alerts.withColumn("alert_date", day)
    per_day = dated.groupBy("alert_date").agg(F.count_distinct("mid").alias("devices"),
                                              F.count(F.lit(1)).alias("windows"))
    accounts = (dated.select("alert_date", F.explode("uids").alias("uid"))
                     .groupBy("alert_date").agg(F.count_distinct("uid").alias("accounts")))
    return per_day.join(accounts, "alert_date", "left").select(
        "alert_date", "devices", "windows", F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"))
