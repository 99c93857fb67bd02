"""Hand-built edge rows for tags, settlement, recommendations, periods, the dictionary and the sinks."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.windows import top_n_flag
from cohortkit.plans import dictionary, periods, recommend, settlement, tags
from cohortkit.sources.sinks import partition_overwrite, read_partitioned

D = "2025-06-30"


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_unused_coupon_cutoff_and_nulls(spark, tmp_path):
    rows = [
        (1, 200001, 7, 0, 0, "2025-06-30 00:00:00", D),  # expires exactly at the cut-off: kept
        (2, 200002, 7, 0, 0, "2025-06-29 23:59:59", D),  # expired
        (3, 200003, 7, None, 0, "2025-07-30 00:00:00", D),  # NULL status
        (4, 200004, 7, 0, 0, None, D),  # NULL expiry
        (5, 200005, 7, 0, 1, "2025-07-30 00:00:00", D),  # deleted
        (6, 200006, 7, 0, 0, "2025-07-30 00:00:00", "2025-06-29"),  # loaded a day early
        (7, 200001, 7, 0, 0, "2025-09-30 00:00:00", D),  # second copy of a kept member
    ]
    _write(spark, str(tmp_path), "coupon_holdings", rows,
           "id long, id_code long, coupon_id long, used_status int, is_delete int, coupon_end_time string, dt string")
    got = [tuple(r) for r in tags.tag_unused_coupon(spark, str(tmp_path)).collect()]
    assert got == [("unused_coupon", "7", 200001)]


def test_top_n_ties_break_by_id(spark):
    df = spark.createDataFrame([(3, 10.0), (1, 10.0), (2, 5.0), (4, None)], "id_code long, net double")
    got = {r.id_code: r.flag for r in top_n_flag(df, "id_code", "net", 1).collect()}
    assert got == {1: 1, 3: 0, 2: 0, 4: 0}
    plan = top_n_flag(df, "id_code", "net", 1)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "Window" not in plan


def test_settlement_edges(spark, tmp_path):
    money = decimal.Decimal
    ledger = [
        # id, seller, buyer, level, ratio, amount, status, return_id, created, updated, cancel, dt
        (1, 200001, 1, 5, 1, money("100.00"), 1, 0, "2025-01-01 10:00:00", None, None, D),  # own gross
        (2, 200001, None, 5, 1, money("50.00"), 2, 100007, "2025-02-01 10:00:00", "2025-02-05 00:00:00", None, D),  # team, cancelled and returned
        (3, 200001, 9, 5, 2, money("30.00"), 1, 100008, "2024-05-01 10:00:00", "2024-08-01 00:00:00", None, D),  # returned, ticket missing
        (4, 200001, 9, 5, 2, money("0.00"), 1, 0, "2025-01-01 10:00:00", None, None, D),  # zero amount
        (5, 200002, 9, 4, 1, money("70.00"), 1, 0, "2025-01-01 10:00:00", None, None, D),  # not settled level
        (6, 200003, 9, 5, 1, money("10.00"), 1, None, "2024-07-01 00:00:00", None, None, D),  # first day of the period
        (7, 200003, 9, 5, 1, money("10.00"), 1, None, "2024-06-30 23:59:59", None, None, D),  # day before the period
        (1, 200001, 1, 5, 1, money("100.00"), 1, 0, "2025-01-01 10:00:00", None, None, D),  # re-delivered copy
    ]
    _write(spark, str(tmp_path), "settlement_ledger", ledger,
           "id long, id_code long, from_user_id long, abm_level int, team_ratio_type int, money_out decimal(14,2), status int, "
           "return_id long, created_at string, updated_at string, cancel_order_time string, dt string")
    _write(spark, str(tmp_path), "return_tickets", [(7, "refund", "2025-02-03 00:00:00", D)],
           "id long, ticket_type string, create_time string, dt string")
    detail = {r.id: r for r in settlement.ledger_closing_detail(spark, str(tmp_path)).collect()}
    assert set(detail) == {1, 2, 3, 6, 7}
    assert detail[2].closed_date == dt.date(2025, 2, 3) and detail[2].reversal == money("50.00") and not detail[2].own
    assert detail[3].closed_date == dt.date(2024, 8, 1) and detail[3].reversal == money("-30.00")
    net = {r.id_code: r for r in settlement.seller_net_sales(spark, str(tmp_path)).collect()}
    assert net[200001].own_gross == money("100.00")
    assert net[200001].team_cancelled == money("50.00")
    assert net[200001].team_cancelled_earlier == money("-30.00")
    assert net[200001].net == money("80.00")
    assert net[200003].team_gross == money("10.00")


def _recommend_tables(spark, folder):
    snap = "spu_id long, spu_name string, brand_id long, cate_name_list string, spu_status int, is_allow_buy int, " \
           "is_deleted string, is_hot_goods int, support_buy_user_levels string, dt string"
    items = []
    for day in ("2025-06-29", D):
        items += [
            (10, "ten", 1, "c", 1, 1, "0", 1, "3", day),
            (11, "eleven", 1, "c", 1, 1, "0", 0, "3", day),
            (12, "twelve", 2, "c", 1, 1, "0", 0, "3", day),
            (13, "thirteen", 2, "z", 1, 1, "0", 0, "3", day),
            (14, "fourteen", 3, "z", 1, 1, "0", 0, "3", day),
        ]
    _write(spark, folder, "spu_snapshots", items, snap)
    _write(spark, folder, "member_preferences", [(200001, "category", "c", None, 5, D), (200001, "brand", None, 1, 2, D),
                                                 (200001, "category", "nothing", None, 1, D)],
           "id_code long, pref_type string, cate_name string, brand_id long, score int, dt string")
    _write(spark, folder, "member_profile", [(200001, 1, 3, D), (200002, 2, 3, D)],
           "id_code long, user_id long, brand_provider_level int, dt string")
    trade = "id long, trade_kind string, user_id long, id_code long, spu_id long, p_spu_id long, count_coll int, p_goods_cnt int, " \
            "order_status int, is_valid_order int, is_zero_order int, add_cart_type int, order_paid_at string, order_closed_at string, " \
            "action_time string, dt string"
    trades = [
        (1, "single", 1, 200001, 11, None, 1, None, 1, 1, None, None, "2025-05-31 10:00:00", None, None, D),  # aged 30: recent
        (2, "bundle", 1, 200001, None, 14, None, 1, 2, 1, 0, None, "2024-06-30 10:00:00", None, None, D),  # aged 365: older
        (3, "bundle", 1, 200001, None, 13, None, 1, 2, 1, 0, None, "2024-06-29 10:00:00", None, None, D),  # aged 366: ignored
        (4, "cart", 1, 200001, 10, None, None, None, None, None, None, 1, None, None, "2025-06-20 08:00:00", D),  # cart aged 10
        (5, "cart", 1, 200001, 12, None, None, None, None, None, None, 1, None, None, "2025-06-19 08:00:00", D),  # cart aged 11
    ]
    _write(spark, folder, "spu_trades", trades, trade)


def test_recommendation_tiers_edges(spark, tmp_path):
    folder = str(tmp_path)
    _recommend_tables(spark, folder)
    got = sorted((r.spu_id, r.priority, r.score, r.rank_no) for r in recommend.recommend_items(spark, folder).collect())
    # 10: brand, category and cart -> P0; 11 bought 30 days ago -> removed; 12: category only, normal -> P4;
    # 14 bought 365 days ago, in neither set -> P6 with score 0.
    assert got == [(10, "P0", 7, 1), (12, "P4", 5, 1), (14, "P6", 0, 1)]


def test_period_bounds_of_month_ends():
    assert periods.period_bounds("2022-02-28")["prev_mtd"] == ("2022-01-01", "2022-01-31")
    assert periods.period_bounds("2022-02-28")["prev_qtd"] == ("2021-10-01", "2021-11-30")
    assert periods.period_bounds("2022-03-30")["prev_mtd"] == ("2022-02-01", "2022-02-28")
    assert periods.period_bounds("2022-03-30")["prev_qtd"] == ("2021-10-01", "2021-12-30")
    assert periods.period_bounds("2022-01-31")["prev_qtd"] == ("2021-10-01", "2021-10-31")


def test_second_dictionary_sync_adds_nothing(spark, sf001, tmp_path):
    first = dictionary.sync_value_dictionary(spark, sf001)
    known = spark.read.parquet(os.path.join(sf001, "value_dictionary.parquet")).select("param_id", "param_value")
    after = known.unionByName(first.select("param_id", "param_value"))
    sources = dictionary._sources(spark, sf001, D)
    assert dictionary.new_values(sources, after, 1).count() == 0
    assert first.count() > 0


def test_partition_overwrite_keeps_other_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    a = spark.createDataFrame([("2025-06-29", "P0", 1), ("2025-06-30", "P0", 2), ("2025-06-30", "P1", 3)], "dt string, priority string, v int")
    partition_overwrite(a, path, ["dt", "priority"])
    partition_overwrite(spark.createDataFrame([("2025-06-30", "P0", 9)], "dt string, priority string, v int"), path, ["dt", "priority"])
    got = sorted(tuple(r) for r in read_partitioned(spark, path, ["dt", "priority"]).select("dt", "priority", "v").collect())
    assert got == [("2025-06-29", "P0", 1), ("2025-06-30", "P0", 9), ("2025-06-30", "P1", 3)]
    # Replacing a whole date drops a tier the rerun no longer produces.
    partition_overwrite(spark.createDataFrame([("2025-06-30", "P0", 7)], "dt string, priority string, v int"), path,
                        ["dt", "priority"], replace_whole={"dt": "2025-06-30"})
    got = sorted(tuple(r) for r in read_partitioned(spark, path, ["dt", "priority"]).select("dt", "priority", "v").collect())
    assert got == [("2025-06-29", "P0", 1), ("2025-06-30", "P0", 7)]


def test_column_helpers(spark):
    from cohortkit.functions.columns import batch_date_columns, event_date, key_score_strings, parse_key_score, version_stamp, version_stamp_col

    assert version_stamp("20221222161939") == "2022-12-22-15"
    assert spark.range(1).select(version_stamp_col(F.lit("20221222161939"))).first()[0] == "2022-12-22-15"
    df = spark.createDataFrame([("a:b", 5), ("plain", None)], "k string, s long")
    back = df.select(parse_key_score(key_score_strings("k", "s")).alias("p")).collect()
    assert [(r.p.key, r.p.score) for r in back] == [("a:b", 5), ("plain", None)]
    exact = spark.sql("SELECT TIMESTAMP_NTZ '2025-06-01 10:00:00.25' AS t").select(event_date("t")).first()[0]
    assert exact == dt.date(2025, 6, 1)
    row = batch_date_columns(spark.createDataFrame([("2025-06-01 10:00:00",)], "created_at string"), D, "7").first()
    assert (row.event_date, row.age_days, row.period_start, row.run_hour) == (dt.date(2025, 6, 1), 29, dt.date(2024, 7, 1), "2025-06-30-07")


def test_import_bitmap_table_reads_both_layouts(spark):
    import base64

    from cohortkit.operators.sets import bitmap_explode
    from cohortkit.plans.interchange import import_bitmap_table
    from plain_encoder import encoded, payload_of

    ids = [1, 70000, 70001]
    rows = [("a", base64.b64encode(encoded(ids)).decode()), ("a", base64.b64encode(encoded([5])).decode())]
    got = bitmap_explode(import_bitmap_table(spark.createDataFrame(rows, "k string, t string"), ["k"], "t", is_base64=True)).collect()
    assert sorted(r.id_code for r in got) == [1, 5, 70000, 70001]
    raw = spark.createDataFrame([("b", bytearray(payload_of(ids)))], "k string, b binary")
    got = bitmap_explode(import_bitmap_table(raw, ["k"], "b", layout="roaring")).collect()
    assert sorted(r.id_code for r in got) == [1, 70000, 70001]


def test_persist_then_exchange_from_the_warehouse(spark, sf001, tmp_path):
    from cohortkit.plans import label_index as L

    path = str(tmp_path / "user_index")
    L.run_persist(spark, sf001, "member_profile", L.PROFILE_LABELS, D, "user", "day", path)
    L.run_persist(spark, sf001, "member_profile", L.PROFILE_LABELS, "2025-06-29", "user", "day", path)
    L.run_persist(spark, sf001, "member_profile", L.PROFILE_LABELS, D, "user", "day", path)
    spec = {"dt": "2025-07-01", "update_strategy": "day"}
    stored = L.read_stored_index(spark, path, spec)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2025-07-01" in plan
    served = {(r.label_name, r.label_value): r.id_codes for r in L.exchange_label_index(stored, "user", None, "20250701013000").collect()}
    direct = {(r.label_name, r.label_value): r.id_codes for r in L.publish_label_index(spark, sf001).collect()}
    assert served == direct
    assert L.read_stored_index(spark, path, {"dt": "2025-06-30"}).count() > 0


def test_seller_measures_rerun_replaces_only_its_batch(spark, sf001, tmp_path):
    path = str(tmp_path / "seller_net")
    settlement.run_seller_net_sales(spark, sf001, D, "00", path)
    settlement.run_seller_net_sales(spark, sf001, D, "01", path)
    settlement.run_seller_net_sales(spark, sf001, D, "00", path)
    saved = read_partitioned(spark, path, ["dt", "hour"])
    counts = {(r.dt, r.hour): r["count"] for r in saved.groupBy("dt", "hour").count().collect()}
    n = settlement.seller_net_sales(spark, sf001).count()
    assert counts == {(D, "00"): n, (D, "01"): n}


def test_recommendation_rerun_replaces_whole_date(spark, tmp_path):
    folder = str(tmp_path / "tables")
    _recommend_tables(spark, folder)
    out = str(tmp_path / "recs")
    stale = spark.createDataFrame([(1, 1, 1, "x", 1, 1, D, "P9"), (1, 1, 1, "x", 1, 1, "2025-06-01", "P0")],
                                  "id_code long, user_id long, spu_id long, spu_name string, rank_no int, score long, dt string, priority string")
    partition_overwrite(stale, out, ["dt", "priority"])
    recommend.run_recommendations(spark, folder, D, D, out)
    saved = read_partitioned(spark, out, ["dt", "priority"])
    got = sorted((r.dt, r.priority) for r in saved.select("dt", "priority").distinct().collect())
    assert got == [("2025-06-01", "P0"), (D, "P0"), (D, "P4"), (D, "P6")]


def test_period_comparison_mid_month_leaves_gaps_out(spark, tmp_path):
    money = decimal.Decimal
    rows = [
        (1, 200001, 5, money("10.00"), "2025-06-10 09:00:00", D),  # mtd and qtd
        (2, 200001, 5, money("5.00"), "2025-05-10 09:00:00", D),  # prev_mtd and qtd
        (3, 200002, 5, money("7.00"), "2025-03-20 09:00:00", D),  # in no period for as_of 2025-06-15
        (4, 200003, 5, money("2.00"), "2025-03-15 09:00:00", D),  # prev_qtd ends 2025-03-15
        (4, 200003, 5, money("2.00"), "2025-03-15 09:00:00", D),  # re-delivered copy
    ]
    _write(spark, str(tmp_path), "settlement_ledger", rows,
           "id long, id_code long, abm_level int, money_out decimal(14,2), created_at string, dt string")
    got = {r.id_code: (r.mtd, r.prev_mtd, r.qtd, r.prev_qtd) for r in periods.period_comparison(spark, str(tmp_path), as_of="2025-06-15").collect()}
    z = money("0.00")
    assert got == {200001: (money("10.00"), money("5.00"), money("15.00"), z), 200003: (z, z, z, money("2.00"))}


def test_backfill_gives_each_date_its_own_recommendations(spark, tmp_path):
    single = str(tmp_path / "single")
    _recommend_tables(spark, single)
    two = str(tmp_path / "two")
    for name in ("spu_snapshots", "member_preferences", "member_profile", "spu_trades"):
        df = spark.read.parquet(os.path.join(single, f"{name}.parquet"))
        earlier = df.withColumn("dt", F.date_format(F.date_sub(F.to_date("dt"), 1), "yyyy-MM-dd"))
        for col in ("order_paid_at", "order_closed_at", "action_time"):
            if col in df.columns:
                shifted = F.date_format(F.to_timestamp(col) - F.expr("INTERVAL 1 DAY"), "yyyy-MM-dd HH:mm:ss")
                earlier = earlier.withColumn(col, F.when(F.col(col).isNotNull(), shifted))
        df.unionByName(earlier).distinct().write.mode("overwrite").parquet(os.path.join(two, f"{name}.parquet"))
    got = recommend.recommend_backfill(spark, two, start="2025-06-29", end=D).collect()
    by_day = {}
    for r in got:
        by_day.setdefault(r.dt, set()).add((r.spu_id, r.priority, r.score, r.rank_no))
    want = {(r.spu_id, r.priority, r.score, r.rank_no) for r in recommend.recommend_items(spark, single).collect()}
    assert by_day == {"2025-06-29": want, D: want}


def test_catalog_tables_replace_only_their_partitions(spark):
    from cohortkit.sources.sinks import partition_overwrite, table_overwrite

    name = "stored_tags_of_the_test"
    rows = [(1, "2025-06-29", "a"), (2, "2025-06-30", "a"), (3, "2025-06-30", "b")]
    schema = "v int, dt string, source string"
    partition_overwrite(spark.createDataFrame(rows, schema), name, ["dt", "source"])
    partition_overwrite(spark.createDataFrame([(4, "2025-06-30", "a")], schema), name, ["dt", "source"])
    assert sorted(r.v for r in spark.table(name).collect()) == [1, 3, 4]
    partition_overwrite(spark.createDataFrame([(5, "2025-06-30", "a")], schema), name, ["dt", "source"], {"dt": "2025-06-30"})
    assert sorted(r.v for r in spark.table(name).collect()) == [1, 5]
    table_overwrite(spark.createDataFrame([(6,)], "v int"), "whole_table_of_the_test")
    assert [r.v for r in spark.table("whole_table_of_the_test").collect()] == [6]


def test_transcoding_keeps_rows_without_a_set(spark):
    from cohortkit.plans.interchange import transcode_bitmap_table

    df = spark.createDataFrame([("a", None)], "k string, sets string")
    assert [tuple(r) for r in transcode_bitmap_table(df, "sets").collect()] == [("a", None)]
