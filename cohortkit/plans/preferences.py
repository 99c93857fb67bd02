"""Members' preference scores from what they bought and put in the cart: the table that recommendations start from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_BATCH_DATE
from cohortkit.functions.columns import event_date
from cohortkit.operators.joins import popular_keys, spread_join
from cohortkit.plans.recommend import CART_DAYS, YEAR_DAYS, order_items
from cohortkit.sources.sinks import partition_overwrite
from cohortkit.sources.tables import read_table, snapshot_scan

DATES = ("2025-06-29", DEFAULT_BATCH_DATE)


def build_member_preferences(
    spark: SparkSession, tables: str | None, dates: Sequence[str] = DATES, dt: str = DEFAULT_BATCH_DATE
) -> DataFrame:
    """Category and brand scores of each member for each of ``dates``, from the trades loaded on ``dt``.

    Every purchase of the past year and every recent cart addition adds 1 to the
    item's brand and to each of its categories, as the catalogue of that date
    has them. Trades after a date play no part in its scores, and repeated
    deliveries of a trade count once.
    """
    as_of = F.to_date("dt")
    trades = snapshot_scan(spark, tables, "spu_trades", dt).where("id_code is not null")
    trades = trades.withColumn("dt", F.explode(F.array(*map(F.lit, dates))))
    bought = order_items(trades, YEAR_DAYS, YEAR_DAYS)
    in_cart = trades.where(
        (F.col("trade_kind") == "cart") & (F.col("add_cart_type") == 1)
        & F.datediff(as_of, event_date("action_time")).between(0, CART_DAYS)
    )
    keys = ["dt", "id_code", "spu_id"]
    evidence = bought.select(*keys, "id").union(in_cart.select(*keys, "id").distinct())
    counts = evidence.where("spu_id is not null").groupBy(*keys).agg(F.count(F.lit(1)).alias("trades"))

    category = F.filter(F.array_distinct(F.split("cate_name_list", ",", -1)), lambda c: F.trim(c) != "")
    none = F.lit(None)
    liked = F.concat(
        F.transform(F.coalesce(category, F.array().cast("array<string>")), lambda c: F.struct(
            F.lit("category").alias("pref_type"), c.alias("cate_name"), none.cast("long").alias("brand_id"))),
        F.filter(F.array(F.struct(
            F.lit("brand").alias("pref_type"), none.cast("string").alias("cate_name"), F.col("brand_id").cast("long").alias("brand_id"),
        )), lambda b: b["brand_id"].isNotNull()),
    )
    items = read_table(spark, tables, "spu_snapshots").where(F.col("dt").isin(*dates)).select("dt", "spu_id", liked.alias("liked")).distinct()
    item = ["dt", "spu_id"]
    joined = spread_join(counts, items, item, "id_code", popular_keys(counts, item))
    return (
        joined.select("dt", "id_code", "trades", F.inline("liked"))
        .groupBy("id_code", "pref_type", "cate_name", "brand_id", "dt")
        .agg(F.sum("trades").cast("int").alias("score"))
        .select("id_code", "pref_type", "cate_name", "brand_id", "score", "dt")
    )


def run_build_member_preferences(spark: SparkSession, tables: str | None, dates: Sequence[str], dt: str, out: str) -> None:
    """Writes the scores by ``dt``, replacing the processed dates only, also one that has no scores any more."""
    for date in dates:
        partition_overwrite(build_member_preferences(spark, tables, [date], dt), out, ["dt"], replace_whole={"dt": date})


# Reference SQL (DuckDB dialect) for the default dates, used by the tests.
MEMBER_PREFERENCES_SQL = """
WITH days AS (SELECT unnest(['2025-06-29', '2025-06-30']) AS day),
t AS (
    SELECT DISTINCT id, id_code, trade_kind, CASE WHEN trade_kind = 'bundle' THEN p_spu_id ELSE spu_id END AS item,
        CAST(try_strptime(CASE WHEN trade_kind = 'cart' THEN action_time ELSE order_paid_at END, '%Y-%m-%d %H:%M:%S') AS DATE) AS happened
    FROM spu_trades
    WHERE dt = '2025-06-30' AND id_code IS NOT NULL AND (
        (trade_kind = 'cart' AND add_cart_type = 1)
        OR (order_closed_at IS NULL AND is_valid_order = 1 AND order_status BETWEEN 1 AND 4 AND (
            (trade_kind = 'single' AND coalesce(p_spu_id, 0) = 0) OR (trade_kind = 'bundle' AND is_zero_order = 0))))
),
e AS (
    SELECT day, id, id_code, item FROM t, days
    WHERE CAST(day AS DATE) - happened BETWEEN 0 AND CASE WHEN trade_kind = 'cart' THEN 10 ELSE 365 END
),
k AS (
    SELECT dt, spu_id, 'brand' AS pref_type, NULL AS cate_name, brand_id FROM spu_snapshots WHERE brand_id IS NOT NULL
    UNION
    SELECT dt, spu_id, 'category', c, NULL
    FROM (SELECT dt, spu_id, unnest(string_split(cate_name_list, ',')) AS c FROM spu_snapshots) WHERE trim(c) <> ''
)
SELECT id_code, pref_type, cate_name, brand_id, CAST(count(*) AS INTEGER) AS score, day
FROM e JOIN k ON k.dt = e.day AND k.spu_id = e.item GROUP BY ALL
"""
