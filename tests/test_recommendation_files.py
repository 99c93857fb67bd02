"""What recommendations cost to make and to store: their rows are members times items."""

import os

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import recommend

D = "2025-06-30"
MEMBERS, ITEMS, CATEGORIES = 800, 12000, 8


@pytest.fixture(scope="module")
def department_store(spark, tmp_path_factory):
    """Each member prefers one of eight categories with 1500 items each; nobody has bought anything."""
    folder = str(tmp_path_factory.mktemp("store"))
    n, day = F.col("id"), F.lit(D).alias("dt")

    def write(name, rows):
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))

    category = F.concat(F.lit("c"), F.pmod(F.xxhash64(n), F.lit(CATEGORIES))).alias("cate_name")
    write("spu_snapshots", spark.range(ITEMS).select(
        n.alias("spu_id"), F.concat(F.lit("item "), n).alias("spu_name"), F.lit(None).cast("long").alias("brand_id"), category.alias("cate_name_list"),
        F.lit(1).alias("spu_status"), F.lit(1).alias("is_allow_buy"), F.lit("0").alias("is_deleted"), F.lit(0).alias("is_hot_goods"),
        F.lit("1").alias("support_buy_user_levels"), F.explode(F.array(F.lit("2025-06-29"), F.lit(D))).alias("dt"),
    ))
    member = (n + 200000).alias("id_code")
    write("member_preferences", spark.range(MEMBERS).select(
        member, F.lit("category").alias("pref_type"), category, F.lit(None).cast("long").alias("brand_id"), F.lit(3).alias("score"), day
    ))
    write("member_profile", spark.range(MEMBERS).select(member, n.alias("user_id"), F.lit(1).alias("brand_provider_level"), day))
    numbers = ["id", "user_id", "id_code", "spu_id", "p_spu_id"]
    flags = ["count_coll", "p_goods_cnt", "order_status", "is_valid_order", "is_zero_order", "add_cart_type"]
    texts = ["trade_kind", "order_paid_at", "order_closed_at", "action_time", "dt"]
    write("spu_trades", spark.createDataFrame([], ", ".join(
        [f"{x} long" for x in numbers] + [f"{x} int" for x in flags] + [f"{x} string" for x in texts]
    )))
    return folder


@pytest.mark.parametrize("query", [recommend.recommend_backfill, recommend.recommendation_tiers])
def test_files_stay_small(spark, department_store, tmp_path, query):
    """Members who like the same are stored next to each other, so that their items compress."""
    out = tmp_path / "out"
    query(spark, department_store).write.parquet(str(out))
    rows = spark.read.parquet(str(out)).count()
    assert rows > MEMBERS * ITEMS / CATEGORIES * 0.9
    assert sum(f.stat().st_size for f in out.glob("*.parquet")) < rows * 2.7


def test_no_null_lists_go_to_python(spark, department_store, monkeypatch):
    """Spark scans null lists again for each row that it sends, which took half of the time."""
    ranked = recommend.rank_members

    def checked(batches):
        def filled():
            for batch in batches:
                assert not any(batch[x].null_count for x in ("keys", "likes", "seen"))
                yield batch

        yield from ranked(filled())

    monkeypatch.setattr(recommend, "rank_members", checked)
    assert recommend.recommendation_tiers(spark, department_store).count() > 0
