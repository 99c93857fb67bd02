"""Small operators and jobs on rows built in the test."""

import datetime as dt
import os

from pyspark.sql import functions as F
from cohortkit.functions.columns import account_id, lookback_filter, member_id, period_activity_filter
from cohortkit.operators.joins import dimension_left_join, popular_keys, spread_join
from cohortkit.operators.sets import bitmap_collect, bitmap_init
from cohortkit.operators.windows import latest_per_key, ordered_preview
from cohortkit.plans import audiences, label_index, recommend, tags
from cohortkit.sources.jdbc import JdbcTarget
from cohortkit.sources.sinks import read_partitioned
from cohortkit.sources.tables import date_range_scan, partition_scan, snapshot_scan


def test_id_and_date_filters(spark):
    df = spark.createDataFrame([(1, dt.date(2025, 6, 1), dt.date(2025, 6, 20)), (2, dt.date(2025, 5, 31), None),
                                (3, dt.date(2024, 1, 1), dt.date(2025, 6, 30))], "user_id long, d date, c date")
    got = df.select(member_id("user_id").alias("m"), account_id(member_id("user_id")).alias("u"),
                    lookback_filter("d", "2025-06-30", 0, 30).alias("recent"),
                    period_activity_filter("d", "c", "2025-06-01", "2025-06-30").alias("active")).collect()
    assert [(r.m, r.u, r.recent, r.active) for r in got] == [
        (200001, 1, True, True), (200002, 2, True, None), (200003, 3, False, True)]


def test_init_keys_and_lookups(spark):
    df = spark.createDataFrame([(130,), (None,)], "id_code long")
    rows = bitmap_init(df).collect()
    assert (rows[0].word, rows[0].bits) == (2, 1 << 2) and rows[1].word is None
    facts = spark.createDataFrame([(1, "a", "2025-06-30"), (1, "old", "2025-06-29")], "k long, v string, dt string")
    left = spark.createDataFrame([(1,), (2,)], "k long")
    joined = [tuple(r) for r in dimension_left_join(left, facts, ["k"], "2025-06-30").collect()]
    assert sorted(joined, key=repr) == [(1, "a"), (2, None)]


def test_latest_and_preview(spark):
    df = spark.createDataFrame([("g", 1, "x"), ("g", 3, "y"), ("h", 2, "z")], "k string, t int, v string")
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"], [F.col("t").desc()]).collect()) == [("g", 3, "y"), ("h", 2, "z")]
    assert [r.t for r in ordered_preview(df, ["t"], 2).collect()] == [1, 2]


def test_scans_and_bounds(spark, sf001):
    assert date_range_scan(spark, sf001, "spu_snapshots", "2025-06-29", "2025-06-30").select("dt").distinct().count() == 2
    assert snapshot_scan(spark, sf001, "spu_snapshots", "2025-06-30", lag_days=1).select("dt").distinct().collect()[0].dt == "2025-06-29"
    assert partition_scan(snapshot_scan(spark, sf001, "spu_snapshots", "2025-06-30"), {}).count() > 0


def test_score_map(spark, sf001):
    scores = recommend.combined_item_scores(spark, sf001)
    maps = {r.id_code: r.scores for r in recommend.score_map(scores).collect()}
    some = scores.first()
    assert maps[some.id_code][some.spu_id] == some.score


def test_table_writing_jobs(spark, sf001, tmp_path, monkeypatch):
    members = str(tmp_path / "members")
    audiences.run_audience_membership(spark, sf001, "2025-06-30", members)
    assert spark.read.parquet(members).count() == audiences.audience_membership(spark, sf001).count()
    tag_path = str(tmp_path / "tags")
    tags.run_persist_tag_batch(spark, sf001, "2025-06-30", "00", tag_path)
    stored = read_partitioned(spark, tag_path, ["dt", "update_strategy", "source"])
    assert {tuple(r) for r in stored.select("dt", "update_strategy", "source").distinct().collect()} == {("2025-06-30", "hour", "temp_tag")}
    calls = []
    monkeypatch.setattr(label_index, "jdbc_append", lambda df, target, table, batch_size, writers: calls.append((table, batch_size, writers, df.count())))
    # Made-up connection details for the test; nothing connects to them.
    target = JdbcTarget("jdbc:example://serving/profile")
    stored_index = label_index.persist_label_index(spark, sf001)
    label_index.run_exchange(stored_index, "user", {"update_strategy": "day"}, "20250701013000", target, "user_labels")
    assert calls == [("user_labels", 2_000_000, 40, stored_index.count())]
    assert os.path.isdir(members)


def test_popular_keys_are_spread(spark):
    # Two thirds of all rows share one key.
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 3 > 0, F.lit(0)).otherwise(F.col("id")).alias("k"), F.lit("d").alias("dt"))
    lookup = spark.range(0, 30_000, 3).select(F.col("id").alias("k"), F.lit("d").alias("dt"), (F.col("id") % 2).alias("x"))
    lookup = lookup.union(lookup.where("k = 0").withColumn("x", F.lit(7).cast("long")))
    popular = popular_keys(rows, ["k"])
    assert [tuple(r) for r in popular.collect()] == [(0, 43)]
    for name, value in (("spark.sql.autoBroadcastJoinThreshold", "-1"), ("spark.sql.adaptive.coalescePartitions.enabled", "false")):
        spark.conf.set(name, value)
    try:
        joined = spread_join(rows, lookup, ["dt", "k"], "id", popular)
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sorted(map(tuple, joined.select("id", "k", "x").collect())) == sorted(map(tuple, rows.join(lookup, ["dt", "k"]).select("id", "k", "x").collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) == 8 and max(tasks) < 0.3 * sum(tasks)
