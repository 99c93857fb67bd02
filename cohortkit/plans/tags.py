"""Rule-based tags: coupons, lotteries, courses, packages, top sellers and product buyers.

Every tag is a set table keyed by ``(label_name, label_value)``: a filter on the
snapshot, a value column, and the member ids folded with ``bit_or``. Member
rows come from exploding those sets, so repeated input rows collapse before
the shuffle. The batch jobs union the eight labels, encode each set once and
publish them as label rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_BATCH_DATE, DEFAULT_BATCH_HOUR
from cohortkit.functions.columns import digits, hour_cutoff, member_id
from cohortkit.functions.setcodec import base64_text, encode_complements, encode_sets
from cohortkit.operators.labels import grain_projection
from cohortkit.operators.sets import BITS, WORD, bit_of, bitmap_collect, bitmap_explode, bitmap_merge, word_of
from cohortkit.operators.windows import top_n_flag
from cohortkit.plans.settlement import SELLER_NET_SALES_SQL as _NET_SQL
from cohortkit.plans.settlement import seller_net_sales_frame
from cohortkit.sources.jdbc import JdbcTarget, jdbc_append
from cohortkit.sources.sinks import partition_overwrite
from cohortkit.sources.tables import snapshot_scan

KEYS = ["label_name", "label_value"]
TOP_SELLER_LABEL = "top_10000_money_out_seller_p1y"
PRODUCT_LABEL = "is_unpurchased_product"


def rule_tag(df: DataFrame, name: str, predicate: Column, value: Column, id_col: Column) -> DataFrame:
    """Set table of one rule tag: members passing ``predicate`` grouped by ``value``."""
    rows = df.where(predicate).select(
        F.lit(name).alias("label_name"), value.cast("string").alias("label_value"), id_col.cast("long").alias("id_code")
    )
    return bitmap_collect(rows.where(F.col("label_value").isNotNull()), KEYS, "id_code")


def tag_members(sets: DataFrame) -> DataFrame:
    """``(label_name, label_value, id_code)`` rows of tag sets, one per member."""
    return bitmap_explode(sets, "id_code").select(*KEYS, "id_code")


# --- the eight labels as set tables ---------------------------------------------


def unused_coupon_sets(coupons: DataFrame, dt: str, hour: str) -> DataFrame:
    """``unused_coupon``: per coupon, holders of a live, unused copy expiring at or after the batch hour."""
    cutoff = F.lit(hour_cutoff(dt, hour)).cast("timestamp_ntz")
    expiry = F.try_to_timestamp(F.col("coupon_end_time"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    ok = (F.col("used_status") == 0) & (F.col("is_delete") == 0) & (expiry >= cutoff)
    return rule_tag(coupons, "unused_coupon", F.coalesce(ok, F.lit(False)), digits("coupon_id"), F.col("id_code"))


def qualified_not_draw_sets(lottery: DataFrame) -> DataFrame:
    """``qualified_not_draw``: per activity, members with an open, undeleted chance."""
    ok = (F.col("record_type") == "chance") & (F.col("status") == 0) & (F.col("deleted") == 0)
    return rule_tag(lottery, "qualified_not_draw", F.coalesce(ok, F.lit(False)), digits("activity_id"), member_id("user_id"))


def drawn_user_sets(lottery: DataFrame) -> DataFrame:
    """``drawed_user`` (name kept as published): per activity, members with an undeleted draw."""
    ok = (F.col("record_type") == "draw") & (F.col("deleted") == 0)
    return rule_tag(lottery, "drawed_user", F.coalesce(ok, F.lit(False)), digits("activity_id"), member_id("user_id"))


def completion_sets(study: DataFrame, item: str) -> DataFrame:
    """``<item>_is_completed`` / ``<item>_is_not_completed`` per course or package, in one scan."""
    flag = F.col(f"{item}_is_completed")
    name = F.when(flag == 1, F.lit(f"{item}_is_completed")).when(flag == 0, F.lit(f"{item}_is_not_completed"))
    rows = study.where(F.col(f"{item}_id").isNotNull()).select(
        name.alias("label_name"), digits(f"{item}_id").alias("label_value"), F.col("id_code")
    )
    return bitmap_collect(rows.where(F.col("label_name").isNotNull()), KEYS, "id_code")


def lottery_sets(lottery: DataFrame) -> DataFrame:
    """``qualified_not_draw`` and ``drawed_user`` in one scan (a row is a chance or a draw, never both)."""
    live = F.col("deleted") == 0
    name = (
        F.when((F.col("record_type") == "chance") & (F.col("status") == 0) & live, F.lit("qualified_not_draw"))
        .when((F.col("record_type") == "draw") & live, F.lit("drawed_user"))
    )
    rows = lottery.select(name.alias("label_name"), digits("activity_id").alias("label_value"), member_id("user_id").alias("id_code"))
    return bitmap_collect(rows.where(F.col("label_name").isNotNull() & F.col("label_value").isNotNull()), KEYS, "id_code")


def study_sets(study: DataFrame) -> DataFrame:
    """The four course and package completion labels in one scan: each row gives up to two label rows."""
    def entry(item: str) -> Column:
        flag = F.col(f"{item}_is_completed")
        name = F.when(flag == 1, F.lit(f"{item}_is_completed")).when(flag == 0, F.lit(f"{item}_is_not_completed"))
        return F.struct(
            F.when(F.col(f"{item}_id").isNotNull(), name).alias("label_name"), digits(f"{item}_id").alias("label_value")
        )

    rows = study.select(F.explode(F.array(entry("course"), entry("package"))).alias("e"), "id_code").select(
        "e.label_name", "e.label_value", "id_code"
    )
    return bitmap_collect(rows.where(F.col("label_name").isNotNull()), KEYS, "id_code")


def top_seller_sets(net: DataFrame, n: int = 10000) -> DataFrame:
    """``top_10000_money_out_seller_p1y``: ``1`` for the ``n`` sellers with the highest net, ``0`` for the rest."""
    flagged = top_n_flag(net.select("id_code", "net"), "id_code", "net", n)
    rows = flagged.select(F.lit(TOP_SELLER_LABEL).alias("label_name"), F.col("flag").cast("string").alias("label_value"), "id_code")
    return bitmap_collect(rows, KEYS, "id_code")


# --- registered queries ---------------------------------------------------------


def tag_unused_coupon(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE, hour: str = DEFAULT_BATCH_HOUR) -> DataFrame:
    """Per coupon, members holding a live, unused, unexpired copy."""
    coupons = snapshot_scan(spark, tables, "coupon_holdings", dt)
    return tag_members(unused_coupon_sets(coupons, dt, hour))


def tag_qualified_not_draw(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Per lottery activity, members holding an open, undeleted chance."""
    return tag_members(qualified_not_draw_sets(snapshot_scan(spark, tables, "lottery_log", dt)))


def tag_drawn_user(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Per lottery activity, members with an undeleted draw."""
    return tag_members(drawn_user_sets(snapshot_scan(spark, tables, "lottery_log", dt)))


def tag_course_completion(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Per course, sellers who completed it and sellers who did not."""
    return tag_members(completion_sets(snapshot_scan(spark, tables, "study_progress", dt), "course"))


def tag_package_completion(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Per course package, sellers who completed it and sellers who did not."""
    return tag_members(completion_sets(snapshot_scan(spark, tables, "study_progress", dt), "package"))


def tag_top_sellers(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE, n: int = 10000) -> DataFrame:
    """Every seller flagged ``1`` if among the ``n`` highest one-year net amounts, else ``0``."""
    net = seller_net_sales_frame(spark, tables, dt)
    flagged = top_n_flag(net.select("id_code", "net"), "id_code", "net", n)
    return flagged.select(F.lit(TOP_SELLER_LABEL).alias("label_name"), F.col("flag").cast("string").alias("label_value"), "id_code")


def batch_tag_sets(spark: SparkSession, tables: str | None, dt: str, hour: str, top_n: int = 10000) -> DataFrame:
    """Union of the eight label sets of one batch hour."""
    coupons = snapshot_scan(spark, tables, "coupon_holdings", dt)
    lottery = snapshot_scan(spark, tables, "lottery_log", dt)
    study = snapshot_scan(spark, tables, "study_progress", dt)
    parts: Sequence[DataFrame] = [
        unused_coupon_sets(coupons, dt, hour),
        lottery_sets(lottery),
        study_sets(study),
        top_seller_sets(seller_net_sales_frame(spark, tables, dt), top_n),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tag_member_counts(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE, hour: str = DEFAULT_BATCH_HOUR) -> DataFrame:
    """Per tag: number of sets, of (value, member) memberships and of distinct members."""
    sets = batch_tag_sets(spark, tables, dt, hour)
    per_value = sets.groupBy("label_name").agg(
        F.countDistinct("label_value").alias("sets"), F.sum(F.bit_count(BITS)).cast("long").alias("memberships")
    )
    members = bitmap_merge(sets.select("label_name", WORD, BITS), ["label_name"]).groupBy("label_name").agg(
        F.sum(F.bit_count(BITS)).cast("long").alias("members")
    )
    return per_value.join(members, "label_name").select("label_name", "sets", "memberships", "members")


def tag_label_rows(sets: DataFrame, parted: str) -> DataFrame:
    """Serving label rows of tag sets: one encoded set per (label, value)."""
    enc = encode_sets(sets, KEYS)
    rows = enc.select("label_value", F.col("label_name").alias("label_id"), "label_name",
                      base64_text("serving").alias("id_codes"), F.lit(parted).alias("parted"))
    return grain_projection(rows, "user", "serving")


def publish_tag_batch(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE, hour: str = DEFAULT_BATCH_HOUR) -> DataFrame:
    """All eight tags of one batch hour as serving label rows, version ``dt-hour``."""
    return tag_label_rows(batch_tag_sets(spark, tables, dt, hour), f"{dt}-{int(hour):02d}")


def persist_tag_batch(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE, hour: str = DEFAULT_BATCH_HOUR) -> DataFrame:
    """All eight tags of one batch hour as warehouse rows stamped ``hour`` / ``temp_tag``."""
    enc = encode_sets(batch_tag_sets(spark, tables, dt, hour), KEYS)
    rows = enc.select(
        "label_value", F.col("label_name").alias("label_id"), "label_name",
        base64_text("serving").alias("rbm_base64_string"), F.lit(dt).alias("dt"),
        F.lit("hour").alias("update_strategy"), F.lit("temp_tag").alias("source"),
    )
    return grain_projection(rows, "user", "warehouse")


def run_publish_tag_batch(spark, tables, dt, hour, target: JdbcTarget, out_table: str) -> None:
    """Appends the batch's tag rows to the serving table (at-least-once: a rerun appends the version again)."""
    jdbc_append(publish_tag_batch(spark, tables, dt, hour), target, out_table, batch_size=100, writers=2)


def run_persist_tag_batch(spark, tables, dt, hour, warehouse_path: str) -> None:
    """Writes the batch's tag rows, replacing only their ``(dt, update_strategy, source)`` partition."""
    partition_overwrite(persist_tag_batch(spark, tables, dt, hour), warehouse_path, ["dt", "update_strategy", "source"])


# --- reports over the tags --------------------------------------------------------


def course_completion_rates(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Per course: members who completed it, members who have not, and the completion rate."""
    sets = completion_sets(snapshot_scan(spark, tables, "study_progress", dt), "course")
    counted = sets.groupBy("label_value").agg(
        F.sum(F.when(F.col("label_name") == "course_is_completed", F.bit_count(BITS)).otherwise(0)).cast("long").alias("completed"),
        F.sum(F.when(F.col("label_name") == "course_is_not_completed", F.bit_count(BITS)).otherwise(0)).cast("long").alias("not_completed"),
    )
    return counted.select(
        F.col("label_value").cast("long").alias("course_id"), "completed", "not_completed",
        (F.col("completed") / (F.col("completed") + F.col("not_completed"))).cast("double").alias("rate"),
    )


def _masked(cond: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.col(BITS)).otherwise(F.lit(0).cast("long"))


def coupon_holder_counts(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE, hour: str = DEFAULT_BATCH_HOUR) -> DataFrame:
    """Per coupon: distinct holders, holders of a usable copy, and members who used it; one shuffle."""
    coupons = snapshot_scan(spark, tables, "coupon_holdings", dt).where(F.col("id_code").isNotNull())
    cutoff = F.lit(hour_cutoff(dt, hour)).cast("timestamp_ntz")
    expiry = F.try_to_timestamp(F.col("coupon_end_time"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    usable = (F.col("used_status") == 0) & (F.col("is_delete") == 0) & (expiry >= cutoff)
    used = (F.col("used_status") == 1) & (F.col("is_delete") == 0)
    rows = coupons.select("coupon_id", word_of("id_code").alias(WORD), bit_of("id_code").alias(BITS), usable.alias("_u"), used.alias("_d"))
    words = rows.groupBy("coupon_id", WORD).agg(
        F.bit_or(BITS).alias("h"), F.bit_or(_masked(F.col("_u"))).alias("u"), F.bit_or(_masked(F.col("_d"))).alias("d")
    )
    return words.groupBy("coupon_id").agg(
        F.sum(F.bit_count("h")).cast("long").alias("holders"),
        F.sum(F.bit_count("u")).cast("long").alias("usable"),
        F.sum(F.bit_count("d")).cast("long").alias("used"),
    )


def lottery_activity_funnel(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Per activity: members with a chance, with an open chance, who drew, and with a chance but no draw."""
    log_rows = snapshot_scan(spark, tables, "lottery_log", dt).where(F.col("deleted") == 0)
    mid = member_id("user_id")
    rows = log_rows.select(
        "activity_id", word_of(mid).alias(WORD), bit_of(mid).alias(BITS),
        (F.col("record_type") == "chance").alias("_c"),
        ((F.col("record_type") == "chance") & (F.col("status") == 0)).alias("_o"),
        (F.col("record_type") == "draw").alias("_d"),
    )
    words = rows.groupBy("activity_id", WORD).agg(
        F.bit_or(_masked(F.col("_c"))).alias("c"), F.bit_or(_masked(F.col("_o"))).alias("o"), F.bit_or(_masked(F.col("_d"))).alias("d")
    )
    return words.groupBy("activity_id").agg(
        F.sum(F.bit_count("c")).cast("long").alias("with_chance"),
        F.sum(F.bit_count("o")).cast("long").alias("open_chance"),
        F.sum(F.bit_count("d")).cast("long").alias("drawn"),
        F.sum(F.bit_count(F.col("c").bitwiseAND(F.bitwise_not("d")))).cast("long").alias("chance_not_drawn"),
    )


# --- product purchase tag ---------------------------------------------------------


def product_purchase_inputs(spark: SparkSession, tables: str | None, dt: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Live product keys, the buyer sets of live products, and the universe (every profiled member)."""
    live = (
        snapshot_scan(spark, tables, "spu_snapshots", dt)
        .where((F.col("is_deleted") == "0") & (F.col("spu_status") == 1))
        .select(F.col("spu_name").alias("product"))
        .where(F.col("product").isNotNull())
        .distinct()
    )
    purchases = (
        snapshot_scan(spark, tables, "member_product_profile", dt)
        .where(F.col("last_order_date_product").isNotNull())
        .select(F.col("product_name").alias("product"), "id_code")
    )
    buyers = bitmap_collect(purchases.join(live, "product", "left_semi"), ["product"], "id_code")
    universe = bitmap_collect(snapshot_scan(spark, tables, "member_profile", dt).select("id_code"), [], "id_code")
    return live, buyers, universe


def product_purchase_tag(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE, parted: str | None = None) -> DataFrame:
    """Per live product: the encoded set of its buyers (value 1, when it has any) and of every other
    profiled member (value 0, always, possibly empty)."""
    live, buyers, universe = product_purchase_inputs(spark, tables, dt)
    bought = encode_sets(buyers, ["product"]).drop("roaring").withColumn("label_value", F.lit("1"))
    others = encode_complements(live, buyers, universe).withColumn("label_value", F.lit("0"))
    return bought.unionByName(others).select(
        F.lit(PRODUCT_LABEL).alias("label_id"), F.lit(PRODUCT_LABEL).alias("label_name"), "label_value", "product",
        F.lit(parted or f"{dt}-23").alias("parted"), base64_text("serving").alias("id_codes"),
    )


def run_product_purchase_tag(spark, tables, dt, target: JdbcTarget, out_table: str, parted: str | None = None) -> None:
    """Appends the product purchase rows to the user&product serving table."""
    jdbc_append(product_purchase_tag(spark, tables, dt, parted), target, out_table, batch_size=2_000_000, writers=800)



# --- reference SQL (DuckDB dialect) for the default batch, used by the tests -----


TAG_UNUSED_COUPON_SQL = """
SELECT DISTINCT 'unused_coupon' AS label_name, CAST(coupon_id AS VARCHAR) AS label_value, id_code
FROM coupon_holdings
WHERE dt = '2025-06-30' AND used_status = 0 AND is_delete = 0 AND id_code IS NOT NULL
  AND try_strptime(coupon_end_time, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2025-06-30 00:00:00'
"""

TAG_QUALIFIED_NOT_DRAW_SQL = """
SELECT DISTINCT 'qualified_not_draw' AS label_name, CAST(activity_id AS VARCHAR) AS label_value, user_id + 200000 AS id_code
FROM lottery_log
WHERE dt = '2025-06-30' AND record_type = 'chance' AND status = 0 AND deleted = 0
"""

TAG_DRAWN_USER_SQL = """
SELECT DISTINCT 'drawed_user' AS label_name, CAST(activity_id AS VARCHAR) AS label_value, user_id + 200000 AS id_code
FROM lottery_log
WHERE dt = '2025-06-30' AND record_type = 'draw' AND deleted = 0
"""

TAG_COURSE_COMPLETION_SQL = """
SELECT DISTINCT CASE course_is_completed WHEN 1 THEN 'course_is_completed' ELSE 'course_is_not_completed' END AS label_name,
       CAST(course_id AS VARCHAR) AS label_value, id_code
FROM study_progress
WHERE dt = '2025-06-30' AND course_is_completed IN (0, 1)
"""

TAG_PACKAGE_COMPLETION_SQL = """
SELECT DISTINCT CASE package_is_completed WHEN 1 THEN 'package_is_completed' ELSE 'package_is_not_completed' END AS label_name,
       CAST(package_id AS VARCHAR) AS label_value, id_code
FROM study_progress
WHERE dt = '2025-06-30' AND package_is_completed IN (0, 1) AND package_id IS NOT NULL
"""

TAG_TOP_SELLERS_SQL = f"""
SELECT 'top_10000_money_out_seller_p1y' AS label_name,
       CASE WHEN row_number() OVER (ORDER BY net DESC, id_code) <= 10000 THEN '1' ELSE '0' END AS label_value,
       id_code
FROM ({_NET_SQL}) n
"""

_ALL_TAG_MEMBERS_SQL = f"""
{TAG_UNUSED_COUPON_SQL} UNION ALL {TAG_QUALIFIED_NOT_DRAW_SQL} UNION ALL {TAG_DRAWN_USER_SQL}
UNION ALL {TAG_COURSE_COMPLETION_SQL} UNION ALL {TAG_PACKAGE_COMPLETION_SQL} UNION ALL {TAG_TOP_SELLERS_SQL}
"""

TAG_MEMBER_COUNTS_SQL = f"""
SELECT label_name, count(DISTINCT label_value) AS sets,
       count(DISTINCT (label_value, id_code)) AS memberships, count(DISTINCT id_code) AS members
FROM ({_ALL_TAG_MEMBERS_SQL}) t
GROUP BY label_name
"""

COURSE_COMPLETION_RATES_SQL = f"""
SELECT CAST(label_value AS BIGINT) AS course_id,
       count(DISTINCT id_code) FILTER (WHERE label_name = 'course_is_completed') AS completed,
       count(DISTINCT id_code) FILTER (WHERE label_name = 'course_is_not_completed') AS not_completed,
       completed / (completed + not_completed) AS rate
FROM ({TAG_COURSE_COMPLETION_SQL}) t
GROUP BY label_value
"""

COUPON_HOLDER_COUNTS_SQL = f"""
WITH c AS (SELECT * FROM coupon_holdings WHERE dt = '2025-06-30' AND id_code IS NOT NULL),
u AS ({TAG_UNUSED_COUPON_SQL})
SELECT coupon_id,
       count(DISTINCT id_code) AS holders,
       (SELECT count(*) FROM u WHERE u.label_value = CAST(c2.coupon_id AS VARCHAR)) AS usable,
       count(DISTINCT id_code) FILTER (WHERE used_status = 1 AND is_delete = 0) AS used
FROM c AS c2
GROUP BY coupon_id
"""

LOTTERY_ACTIVITY_FUNNEL_SQL = """
WITH l AS (SELECT activity_id, record_type, status, user_id + 200000 AS m FROM lottery_log WHERE dt = '2025-06-30' AND deleted = 0),
c AS (SELECT DISTINCT activity_id, m FROM l WHERE record_type = 'chance'),
d AS (SELECT DISTINCT activity_id, m FROM l WHERE record_type = 'draw')
SELECT a.activity_id,
       (SELECT count(*) FROM c WHERE c.activity_id = a.activity_id) AS with_chance,
       (SELECT count(DISTINCT m) FROM l WHERE l.activity_id = a.activity_id AND record_type = 'chance' AND status = 0) AS open_chance,
       (SELECT count(*) FROM d WHERE d.activity_id = a.activity_id) AS drawn,
       (SELECT count(*) FROM (SELECT m FROM c WHERE c.activity_id = a.activity_id EXCEPT SELECT m FROM d WHERE d.activity_id = a.activity_id)) AS chance_not_drawn
FROM (SELECT DISTINCT activity_id FROM l) a
"""
