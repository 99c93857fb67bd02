"""Approximate queries against exact counts, within their stated tolerances."""

import collections
import datetime
import functools

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortkit.plans import label_index, lookalike, profile, settlement

D = "2025-06-30"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_hitter_sellers(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = [r for r in pq.read_table(f"{tables}/settlement_ledger.parquet", columns=["id_code", "dt"]).to_pylist() if r["dt"] == D]
    n = len(rows)
    exact = collections.Counter(r["id_code"] for r in rows)
    got = {r.id_code: r.entries for r in settlement.approx_top_sellers(spark, tables).collect()}
    for seller, count in exact.items():
        if count >= 0.01 * n:
            assert seller in got
        if count < 0.005 * n:
            assert seller not in got
    for seller, est in got.items():
        assert abs(est - exact[seller]) <= 0.001 * n


def test_heavy_hitters_with_many_small_tasks(spark):
    from cohortkit.operators.sketches import heavy_hitters

    # Made-up ids: one key with a fifth of the rows, the rest spread thin, over many partitions.
    df = spark.range(0, 200000, numPartitions=40).selectExpr("CASE WHEN id % 5 = 0 THEN 7 ELSE id END AS k")
    got = {r.key: (r.estimate, r.rows) for r in heavy_hitters(df, "k", k=50).collect()}
    est, rows = got[7]
    assert rows == 200000 and 40000 - rows / 50 <= est <= 40000


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hll_label_counts(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exact = {(r.label_name, r.label_value): r.members for r in label_index.label_value_counts(spark, tables).collect()}
    approx = {(r.label_name, r.label_value): r.members for r in profile.approx_label_value_counts(spark, tables).collect()}
    assert set(approx) == set(exact)
    close = sum(1 for k, v in exact.items() if abs(approx[k] - v) <= (10 if v < 200 else 0.05 * v))
    assert close >= 0.99 * len(exact)
    assert min(approx.values()) >= 1


def test_lookalikes_are_profiled_non_members(spark, sf001):
    from cohortkit.plans.audiences import current_audience_sets
    from cohortkit.operators.sets import bitmap_explode

    seeds = {(r.group_id, r.id_code) for r in bitmap_explode(current_audience_sets(spark, sf001, D)).collect()}
    profiled = {r["id_code"] for r in pq.read_table(f"{sf001}/member_profile.parquet").to_pylist() if r["dt"] == D}
    rows = lookalike.lookalike_audience(spark, sf001).collect()
    assert rows
    for r in rows:
        assert (r.seed_group_id, r.id_code) not in seeds and r.id_code in profiled


def test_lookalikes_resemble_the_chosen_seed(spark, tmp_path):
    # Made-up members: ids under 100 live in Rome at level V5, the others in Oslo at V0. The seed is half of Rome.
    from cohortkit.plans.label_index import PROFILE_LABELS
    from plain_encoder import encoded

    labels = {c: F.lit(None).cast("string") for c in PROFILE_LABELS}
    labels |= {"user_city": F.when(F.col("id") < 100, "Rome").otherwise("Oslo"), "user_level": F.when(F.col("id") < 100, "V5").otherwise("V0")}
    spark.range(400).select(F.col("id").alias("id_code"), F.lit(D).alias("dt"), *[c.alias(n) for n, c in labels.items()]).write.parquet(
        str(tmp_path / "member_profile.parquet")
    )
    made = datetime.datetime(2025, 6, 1)
    rows = [(g, g, "rule", made, bytearray(encoded(ids)), D) for g, ids in (("1", range(50)), ("2", range(100, 300)))]
    schema = "group_id string, group_name string, group_source string, create_time timestamp_ntz, id_codes binary, dt string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "audience_sets.parquet"))
    found = lookalike.lookalike_audience(spark, str(tmp_path), seeds=["1"]).collect()
    assert sorted((r.seed_group_id, r.id_code) for r in found) == [("1", i) for i in range(50, 100)]
    found = lookalike.lookalike_audience(spark, str(tmp_path)).collect()
    assert sorted((r.seed_group_id, r.id_code) for r in found) == [("2", i) for i in range(300, 400)]


def test_sampled_jaccard_on_large_sets(spark):
    from cohortkit.operators.sets import bitmap_collect
    from cohortkit.plans.audiences import jaccard_from_samples, sample_members

    # Made-up audiences: a = [0, 60000), b = [45000, 105000), c = [100000, 300000), d = [0, 20).
    spans = {"a": (0, 60000), "b": (45000, 105000), "c": (100000, 300000), "d": (0, 20)}
    members = functools.reduce(
        lambda x, y: x.union(y), [spark.range(*span).select(F.lit(g).alias("g"), F.col("id").alias("id_code")) for g, span in spans.items()]
    )
    samples = sample_members(bitmap_collect(members, ["g"]), "g")
    assert max(r["count"] for r in samples.groupBy("g").count().collect()) < 4500
    got = {(r.group_a, r.group_b): r.jaccard for r in jaccard_from_samples(samples, "g").collect()}
    assert abs(got[("a", "b")] / (15000 / 105000) - 1) <= 0.2
    assert got.get(("b", "c"), 0) <= 5000 / 255000 + 0.05
    assert ("a", "c") not in got


def test_grouping_sets_index_matches_unpivot_on_profile(spark, sf001):
    from cohortkit.operators.labels import label_index_by_dims, label_index_by_grains
    from cohortkit.plans.label_index import PROFILE_LABELS
    from cohortkit.sources.tables import snapshot_scan

    profile = snapshot_scan(spark, sf001, "member_profile", D)
    a = label_index_by_dims(profile, "id_code", [], PROFILE_LABELS)
    b = label_index_by_grains(profile, "id_code", {"user": []}, PROFILE_LABELS)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(*a.columns).collect()))
