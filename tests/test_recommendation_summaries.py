"""Summaries of recommendations: the figures of the listed rows, without listing members by items."""

import os

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import recommend
from helpers import most_rows

D = "2025-06-30"
MEMBERS, ITEMS = 60, 400


@pytest.fixture(scope="module")
def tea_shop(spark, tmp_path_factory):
    """Every member prefers the one category of all items; some prefer a brand of four items, have one in the cart or bought one."""
    folder = str(tmp_path_factory.mktemp("tea"))
    n, day = F.col("id"), F.lit(D).alias("dt")
    text = F.lit(None).cast("string")

    def write(name, rows):
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))

    days = F.explode(F.array(F.lit("2025-06-29"), F.lit(D))).alias("dt")
    write("spu_snapshots", spark.range(ITEMS).select(
        n.alias("spu_id"), n.cast("string").alias("spu_name"), (n % 100).alias("brand_id"), F.lit("tea").alias("cate_name_list"),
        F.lit(1).alias("spu_status"), F.lit(1).alias("is_allow_buy"), F.lit("0").alias("is_deleted"),
        (n % 2).cast("int").alias("is_hot_goods"), F.lit("1,2").alias("support_buy_user_levels"), days,
    ))
    member = (n + 200000).alias("id_code")
    likes = spark.range(MEMBERS).select(member, F.lit("category").alias("pref_type"), F.lit("tea").alias("cate_name"),
                                        F.lit(None).cast("long").alias("brand_id"), (n % 3).cast("int").alias("score"), day)
    brands = spark.range(0, MEMBERS, 4).select(member, F.lit("brand"), text, n % 5, F.lit(2), day)
    write("member_preferences", likes.union(brands))
    write("member_profile", spark.range(MEMBERS).select(member, n.alias("user_id"), (n % 2 + 1).cast("int").alias("brand_provider_level"), day))
    kind = F.when(n % 3 == 0, "cart").otherwise("single")
    paid = F.when(n % 3 == 1, "2025-05-20 10:00:00").when(n % 3 == 2, "2025-06-10 10:00:00")
    write("spu_trades", spark.range(MEMBERS * 2).select(
        "id", kind.alias("trade_kind"), n.alias("user_id"), (n % MEMBERS + 200000).alias("id_code"), (n % 7).alias("spu_id"),
        F.lit(None).cast("long").alias("p_spu_id"), F.lit(1).alias("count_coll"), F.lit(None).cast("int").alias("p_goods_cnt"),
        F.lit(1).alias("order_status"), F.lit(1).alias("is_valid_order"), F.lit(0).alias("is_zero_order"), F.lit(1).alias("add_cart_type"),
        paid.alias("order_paid_at"), text.alias("order_closed_at"), F.lit("2025-06-28 08:00:00").alias("action_time"), day,
    ))
    return folder


def _tiers(rows, *by):
    return rows.groupBy(*by).agg(F.count(F.lit(1)), F.countDistinct("id_code"), F.countDistinct("spu_id"))


def _backtest(spark, folder):
    as_of = F.lit("2025-05-31").cast("date")
    rows = recommend.ranked_recommendations(spark, folder, D, D, as_of)
    bought = recommend.order_item_detail(spark, folder).where(F.col("paid_date") > as_of).select("id_code", "spu_id", F.lit(1).alias("hit")).distinct()
    hits = F.count("hit")
    return rows.join(bought, ["id_code", "spu_id"], "left").groupBy("priority").agg(
        F.count(F.lit(1)), hits, F.countDistinct("id_code"), F.countDistinct(F.when(F.col("hit") == 1, F.col("id_code"))),
        hits / F.count(F.lit(1)), F.avg(F.when(F.col("hit") == 1, F.col("rank_no"))),
    )


def _reach(spark, folder):
    return recommend.recommend_items(spark, folder).groupBy("spu_id", "priority").agg(
        F.countDistinct("id_code"), F.count_if(F.col("rank_no") == 1), F.sum("score")
    )


SUMMARIES = [
    (recommend.recommend_backtest, _backtest),
    (recommend.recommendation_backfill_counts, lambda spark, folder: _tiers(recommend.recommend_backfill(spark, folder), "dt", "priority")),
    (recommend.item_recommendation_reach, _reach),
    (recommend.recommendation_tier_counts, lambda spark, folder: _tiers(recommend.recommend_items(spark, folder), "priority")),
]


@pytest.mark.parametrize("summary,listed", SUMMARIES, ids=[s[0].__name__ for s in SUMMARIES])
def test_summary_of_a_popular_category(spark, tea_shop, summary, listed):
    result = summary(spark, tea_shop)
    got = sorted(tuple(r) for r in result.collect())
    assert got and got == sorted(tuple(r) for r in listed(spark, tea_shop).collect())
    assert most_rows(result) < MEMBERS * ITEMS / 4
