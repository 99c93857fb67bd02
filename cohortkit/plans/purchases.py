"""Jobs on members' purchases: the product profile that label indexes are built from, and campaign results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_BATCH_DATE
from cohortkit.operators.sets import BITS, WORD, bitmap_cardinality, bitmap_collect
from cohortkit.plans.audiences import audience_rows, current_audience_sets, current_rows
from cohortkit.plans.recommend import ORDER_ITEM_DETAIL_SQL, YEAR_DAYS, order_items
from cohortkit.sources.sinks import partition_overwrite
from cohortkit.sources.tables import snapshot_scan

CYCLES = (30, 90, 180, 365)
#: More days than any purchase is old.
ANY_AGE = 1_000_000


def build_member_product_profile(spark: SparkSession, tables: str | None, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Per member, item and look-back cycle: latest purchase, number of purchases as a band, and repurchase flag.

    A longer cycle contains the shorter ones, so one aggregation per member and
    item counts them all. Items missing from the catalogue have no name or brand.
    """
    bought = order_items(snapshot_scan(spark, tables, "spu_trades", dt), YEAR_DAYS, YEAR_DAYS).where("spu_id is not null")
    counts = F.array(
        *[F.struct(F.lit(f"last_{n}d").alias("cycle"), F.count_if(F.col("age_days") <= n).alias("orders")) for n in CYCLES]
    )
    pairs = bought.groupBy("id_code", "spu_id").agg(
        F.date_format(F.max("paid_date"), "yyyy-MM-dd").alias("last_order_date_product"), counts.alias("counts")
    )
    orders = F.col("in_cycle.orders")
    band = F.when(orders == 1, "1").when(orders <= 3, "2-3").when(orders <= 9, "4-9").otherwise("10+")
    items = snapshot_scan(spark, tables, "spu_snapshots", dt).select("spu_id", F.col("spu_name").alias("product_name"), "brand_id").distinct()
    return (
        pairs.join(items, "spu_id", "left")
        .withColumn("in_cycle", F.explode(F.filter("counts", lambda c: c["orders"] > 0)))
        .select(
            "id_code", "spu_id", "product_name", "brand_id", "in_cycle.cycle", "last_order_date_product",
            band.alias("order_cnt_band"), (orders >= 2).cast("int").alias("is_repurchase"), F.lit(dt).alias("dt"),
        )
    )


def run_build_member_product_profile(spark: SparkSession, tables: str | None, dt: str, out: str) -> None:
    """Writes the profile to ``out``, a folder or catalog table, replacing only this date."""
    partition_overwrite(build_member_product_profile(spark, tables, dt), out, ["dt"])


def audience_purchase_conversion(spark: SparkSession, tables: str | None, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Share of each current audience that bought since the audience was made, beside profiled members outside it.

    A member counts as a buyer when the latest purchase is recent enough, so
    members are grouped into sets by the day of that purchase and compared with
    audiences 64 at a time.
    """
    latest = order_items(snapshot_scan(spark, tables, "spu_trades", dt), ANY_AGE, ANY_AGE).groupBy("id_code").agg(
        F.max("paid_date").alias("bought")
    )
    universe = snapshot_scan(spark, tables, "member_profile", dt).select("id_code", F.lit(True).alias("profiled")).distinct()
    facts = universe.join(latest, "id_code", "full").withColumn("profiled", F.coalesce("profiled", F.lit(False)))
    facts = bitmap_collect(facts, ["profiled", "bought"])
    # One entry per day, a list as long as the trades reach back.
    days = bitmap_cardinality(facts.where("profiled"), ["bought"]).agg(F.collect_list(F.struct("bought", "members"))).scalar()

    sets = current_audience_sets(spark, tables, dt)
    starts = current_rows(audience_rows(spark, tables, dt)).groupBy("group_id").agg(F.to_date(F.max("create_time")).alias("start_date"))
    sizes = bitmap_cardinality(sets, ["group_id"])
    shared = F.bit_count(F.col(BITS).bitwiseAND(F.col("those"))).cast("long")
    met = (
        sets.join(facts.withColumnRenamed(BITS, "those"), WORD)
        .groupBy("group_id", "profiled", "bought")
        .agg(F.sum(shared).alias("n"))
        .join(starts, "group_id")
    )
    since = F.col("bought") >= F.col("start_date")
    inside = met.groupBy("group_id").agg(
        F.sum(F.when(since, F.col("n")).otherwise(0)).alias("buyers"),
        F.sum(F.when(F.col("profiled"), F.col("n")).otherwise(0)).alias("inside"),
        F.sum(F.when(F.col("profiled") & since, F.col("n")).otherwise(0)).alias("inside_buyers"),
    )

    def total(entries):
        return F.aggregate(entries, F.lit(0).cast("long"), lambda n, day: n + day["members"])

    zero = F.lit(0).cast("long")
    outside_buyers = total(F.filter("days", lambda day: day["bought"] >= F.col("start_date"))) - F.coalesce("inside_buyers", zero)
    rates = (
        sizes.join(starts, "group_id").join(inside, "group_id", "left").withColumn("days", days)
        .select(
            "group_id", "start_date", "members", F.coalesce("buyers", zero).alias("buyers"),
            (total(F.col("days")) - F.coalesce("inside", zero)).alias("outside"), outside_buyers.alias("outside_buyers"),
        )
        .withColumn("rate", F.col("buyers") / F.col("members"))
        .withColumn("outside_rate", F.try_divide(F.col("outside_buyers").cast("double"), F.col("outside")))
    )
    return rates.withColumn("lift", F.try_divide("rate", "outside_rate"))


MEMBER_PRODUCT_PROFILE_SQL = f"""
WITH p AS ({ORDER_ITEM_DETAIL_SQL.replace("BETWEEN 0 AND 30", "BETWEEN 0 AND 365")}),
c AS (SELECT unnest([30, 90, 180, 365]) AS days),
g AS (
    SELECT id_code, spu_id, days, count(*) AS n, max(paid_date) AS latest
    FROM p JOIN c ON age_days <= days WHERE spu_id IS NOT NULL GROUP BY ALL
)
SELECT id_code, g.spu_id, spu_name, brand_id, 'last_' || days || 'd', strftime(latest, '%Y-%m-%d'),
       CASE WHEN n = 1 THEN '1' WHEN n <= 3 THEN '2-3' WHEN n <= 9 THEN '4-9' ELSE '10+' END,
       CAST(n >= 2 AS INTEGER), '2025-06-30'
FROM g LEFT JOIN (SELECT DISTINCT spu_id, spu_name, brand_id FROM spu_snapshots WHERE dt = '2025-06-30') s ON s.spu_id = g.spu_id
"""
