"""Tables of several files, archives written more than once, strict JSON and compacted stores."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from shoppulse.functions import json_fields, numbers
from shoppulse.plans import activity, jobs, orders
from shoppulse.session import fresh_job_dir
from shoppulse.streaming.activity_jobs import FirstLaunchJob
from shoppulse.streaming.intake_jobs import CollectorJob, archive_by_day, read_archive
from shoppulse.streaming.sources import changes_of_topic, logs_of_topic
from tests.test_streaming import same


def test_streams_read_tables_of_several_files(spark, sf0001, tmp_path):
    for name in ("app_logs", "change_log", "user_info", "sku_info", "category_tree", "provinces"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    data = str(tmp_path)
    same(jobs.store_first_launches(spark, data), activity.first_launches(spark, sf0001))
    same(jobs.stream_revenue_hourly(spark, data), orders.revenue_hourly_all_days(spark, sf0001))
    same(jobs.stream_sale_details(spark, data), jobs.stream_sale_details(spark, sf0001))


def test_two_runs_on_a_day_keep_all_lines(spark):
    path = f"{fresh_job_dir(spark, 'archive')}/lines"
    for line in ("a", "b"):
        archive_by_day(spark.createDataFrame([(line, "2026-05-04")], "line string, log_date string"), path)
    assert sorted(r["line"] for r in read_archive(spark, path).collect()) == ["a", "b"]


def test_copies_in_later_batches_are_archived_once(spark, sf0001):
    job = CollectorJob(spark, fresh_job_dir(spark, "collector"))
    rows = spark.read.parquet(f"{sf0001}/app_logs.parquet").limit(200)
    job.process(rows, 0)
    job.process(rows, 1)
    stamped = {r["value"] for r in job.table().collect()}
    lines = Counter(r["line"] for r in job.archive().collect())
    assert set(lines) == stamped and sum(lines.values()) == job.table().count()


def test_copies_in_later_batches_are_published_once(spark, sf0001):
    logs = spark.read.parquet(f"{sf0001}/app_logs.parquet")
    job = CollectorJob(spark, fresh_job_dir(spark, "collector"))
    for batch in (0, 1, 1):
        job.process(logs.where(f"pmod(log_offset, 3) <> {batch}"), batch)
    published = [r["log_offset"] for r in job.topics.read().select("log_offset").collect()]
    assert len(published) == len(set(published)) == job.table().count() > 0


def test_only_one_json_value_counts(spark):
    # Made-up bodies, some deliberately damaged.
    bodies = {'{"mid":"a"}': True, ' {"mid":"a"}\n': True, '{"mid":"a"} xyz': False, '{"mid":"a"}{"mid":"b"}': False,
              '{"mid":"a"},{"mid":"b"}': False, '{"mid":"a"}]': False, '{"mid":"a"': False, "": False, "[1]": False}
    df = json_fields.with_parsed(spark.createDataFrame([(b,) for b in bodies], "body string"), F.col("body"), "doc")
    got = {r["body"]: (r["ok"], r["mid"]) for r in df.select(
        "body", json_fields.is_object("body", F.col("doc")).alias("ok"), json_fields.field_text(F.col("doc"), "mid").alias("mid")).collect()}
    assert got == {b: (ok, "a" if ok else None) for b, ok in bodies.items()}


def test_money_does_not_end_in_a_line_break(spark):
    rows = spark.createDataFrame([("1.50",), ("1.50\n",)], "x string").select(numbers.money(F.col("x")).alias("m")).collect()
    assert [r["m"] is None for r in rows] == [False, True]


def test_a_job_goes_on_with_a_compacted_store(spark, sf0001):
    job = FirstLaunchJob(spark, fresh_job_dir(spark, "compact"))
    rows = spark.read.parquet(f"{sf0001}/app_logs.parquet")
    job.process(rows.where("pmod(xxhash64(log_offset), 2) = 1"), 0)
    target = f"{job.root}/compacted"
    job.firsts.compact(["mid", "log_date"], ["log_offset"], target, latest=False)
    job.firsts.path = target
    assert job.firsts.read(before_batch=1).count() > 0
    job.process(rows.where("pmod(xxhash64(log_offset), 2) = 0"), 1)
    same(job.table(), activity.first_launches(spark, sf0001))


RECORD = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_log_records_of_a_topic_feed_the_jobs(spark):
    # Made-up topic records: one device launches twice, on two partitions.
    def record(partition, offset, second):
        return (b"ingest-01", b'{"mid":"m1","logType":"startup"}', "logs", partition, offset,
                datetime(2026, 5, 4, 10, 0, second, tzinfo=timezone.utc), 1)

    logs = logs_of_topic(spark.createDataFrame([record(0, 900, 2), record(255, 5, 1), record(255, 6, 1)], RECORD))
    order = [r["body"] and (r["received_at"].second, r["log_offset"]) for r in logs.orderBy("log_offset").collect()]
    assert [s for s, _ in order] == [1, 1, 2] and len({n for _, n in order}) == 3
    job = FirstLaunchJob(spark, fresh_job_dir(spark, "topic"))
    job.process(logs, 0)
    assert [(r["mid"], r["log_date"]) for r in job.table().collect()] == [("m1", "2026-05-04")]
    with pytest.raises(Exception, match="256 partitions"):
        logs_of_topic(spark.createDataFrame([record(256, 1, 1)], RECORD)).collect()


def test_change_records_of_a_topic_keep_their_values(spark, sf0001):
    changes = spark.read.parquet(f"{sf0001}/change_log.parquet").limit(50)
    records = changes.select(F.to_json(F.struct(*changes.columns)).cast("binary").alias("value"))
    assert all(json.loads(bytes(r["value"])) for r in records.collect())
    same(changes_of_topic(records), changes)
