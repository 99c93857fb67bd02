"""Reports and audiences over the member profile snapshot.

All of them start from the label set tables of :mod:`cohortkit.plans.label_index`
or from one narrow unpivot of the profile, so each is a scan plus one or two
aggregations with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_BATCH_DATE
from cohortkit.operators.labels import LABEL_NAME, LABEL_VALUE, label_members
from cohortkit.operators.sets import BITS, WORD, bitmap_cardinality, bitmap_collect, bitmap_explode, bitmap_merge
from cohortkit.plans.label_index import PROFILE_LABELS, PROFILE_TABLE, snapshot_index_sets
from cohortkit.sources.tables import shift_date, snapshot_scan

def default_rule() -> Column:
    """Example campaign rule over profile labels: high-level, single-account members
    of one country who filled an invite code or score at least 50."""
    return (
        F.col("user_level").isin("V3", "V4", "V5")
        & (F.col("user_country") == "Valdoria")
        & (F.col("is_co_account") == 0)
        & ((F.col("is_fill_invite_code") == 1) | (F.col("v_score") >= F.lit(50).cast("decimal(10,2)")))
    )


def rule_audience_sets(spark: SparkSession, tables: str | None, dt: str, rule: Column) -> DataFrame:
    """Keyless set of the members having a profile row that satisfies ``rule`` (NULL never satisfies)."""
    profile = snapshot_scan(spark, tables, PROFILE_TABLE, dt)
    return bitmap_collect(profile.where(F.coalesce(rule, F.lit(False))).select("id_code"), [], "id_code")


def rule_audience_members(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE, rule: Column | None = None) -> DataFrame:
    """Members matching an audience rule built from profile label values."""
    return bitmap_explode(rule_audience_sets(spark, tables, dt, default_rule() if rule is None else rule), "id_code")


def rule_audience_size(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE, rule: Column | None = None) -> DataFrame:
    """One row: size, least and greatest member of the rule audience."""
    sets = rule_audience_sets(spark, tables, dt, default_rule() if rule is None else rule)
    return sets.agg(
        F.coalesce(F.sum(F.bit_count(BITS)), F.lit(0)).cast("long").alias("members"),
        F.min(F.col(WORD) * 64 + F.expr("array_min(filter(sequence(0, 63), i -> (shiftright(bits, i) & 1) = 1))")).cast("long").alias("min_id"),
        F.max(F.col(WORD) * 64 + F.expr("array_max(filter(sequence(0, 63), i -> (shiftright(bits, i) & 1) = 1))")).cast("long").alias("max_id"),
    )


def label_coverage_report(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Per profile label: members with a value, distinct values, the most common value and its members."""
    sets = snapshot_index_sets(spark, tables, PROFILE_TABLE, PROFILE_LABELS, dt, "user")
    counts = bitmap_cardinality(sets, [LABEL_NAME, LABEL_VALUE])
    top_count = counts.groupBy(LABEL_NAME).agg(F.max("members").alias("top_members"), F.count(F.lit(1)).alias("distinct_values"))
    top = (
        counts.join(top_count, LABEL_NAME)
        .where(F.col("members") == F.col("top_members"))
        .groupBy(LABEL_NAME, "top_members", "distinct_values")
        .agg(F.min(LABEL_VALUE).alias("top_value"))
    )
    filled = bitmap_merge(sets.select(LABEL_NAME, WORD, BITS), [LABEL_NAME]).groupBy(LABEL_NAME).agg(
        F.sum(F.bit_count(BITS)).cast("long").alias("filled")
    )
    names = spark.createDataFrame([(n,) for n in PROFILE_LABELS], f"{LABEL_NAME} STRING")
    zero = F.lit(0).cast("long")
    return names.join(filled, LABEL_NAME, "left").join(top, LABEL_NAME, "left").select(
        LABEL_NAME, F.coalesce("filled", zero).alias("filled"), F.coalesce("distinct_values", zero).alias("distinct_values"),
        "top_value", F.col("top_members").cast("long").alias("top_members"),
    )


def label_cooccurrence(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Distinct members of every (member level, life-cycle stage) pair present."""
    profile = snapshot_scan(spark, tables, PROFILE_TABLE, dt).where(
        F.col("user_level").isNotNull() & F.col("user_life_cycle").isNotNull()
    )
    sets = bitmap_collect(profile.select("user_level", "user_life_cycle", "id_code"), ["user_level", "user_life_cycle"], "id_code")
    return bitmap_cardinality(sets, ["user_level", "user_life_cycle"])


def member_label_card(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """One row per member: its non-null label values sorted by label name (empty when it has none)."""
    profile = snapshot_scan(spark, tables, PROFILE_TABLE, dt).select("id_code", *PROFILE_LABELS).distinct()
    entries = F.array(*[
        F.struct(F.lit(c).alias(LABEL_NAME), F.col(c).cast("string").alias(LABEL_VALUE)) for c in sorted(PROFILE_LABELS)
    ])
    return profile.select("id_code", F.filter(entries, lambda e: e[LABEL_VALUE].isNotNull()).alias("labels"))


def approx_label_value_counts(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct members per profile label value from HyperLogLog++ sketches (no member sets)."""
    narrow = label_members(snapshot_scan(spark, tables, PROFILE_TABLE, dt), "id_code", [], PROFILE_LABELS)
    return narrow.groupBy(LABEL_NAME, LABEL_VALUE).agg(
        F.greatest(F.approx_count_distinct("id_code", rsd), F.lit(1)).cast("long").alias("members")
    )


def label_index_diff(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Per label value: members who gained it, lost it and kept it since the previous day's snapshot."""
    keys = [LABEL_NAME, LABEL_VALUE]
    today = snapshot_index_sets(spark, tables, PROFILE_TABLE, PROFILE_LABELS, dt, "user").withColumnRenamed(BITS, "t")
    before = snapshot_index_sets(spark, tables, PROFILE_TABLE, PROFILE_LABELS, shift_date(dt, -1), "user").withColumnRenamed(BITS, "y")
    zero = F.lit(0).cast("long")
    both = today.join(before, [*keys, WORD], "full").select(*keys, F.coalesce("t", zero).alias("t"), F.coalesce("y", zero).alias("y"))
    return both.groupBy(*keys).agg(
        F.sum(F.bit_count(F.col("t").bitwiseAND(F.bitwise_not("y")))).cast("long").alias("added"),
        F.sum(F.bit_count(F.col("y").bitwiseAND(F.bitwise_not("t")))).cast("long").alias("removed"),
        F.sum(F.bit_count(F.col("t").bitwiseAND(F.col("y")))).cast("long").alias("kept"),
    )


# --- reference SQL (DuckDB dialect) for the default batch, used by the tests --------

_PROFILE_UNPIVOT_SQL = """
SELECT id_code, label_name, label_value FROM (
    SELECT id_code, 'user_level' AS label_name, CAST(user_level AS VARCHAR) AS label_value FROM p
    UNION ALL SELECT id_code, 'v_value', CAST(v_value AS VARCHAR) FROM p
    UNION ALL SELECT id_code, 'user_created_date', CAST(user_created_date AS VARCHAR) FROM p
    UNION ALL SELECT id_code, 'is_co_account', CAST(is_co_account AS VARCHAR) FROM p
    UNION ALL SELECT id_code, 'inviter_is_co_account', CAST(inviter_is_co_account AS VARCHAR) FROM p
    UNION ALL SELECT id_code, 'bl_cust_is_co_account', CAST(bl_cust_is_co_account AS VARCHAR) FROM p
    UNION ALL SELECT id_code, 'user_country', CAST(user_country AS VARCHAR) FROM p
    UNION ALL SELECT id_code, 'user_province', CAST(user_province AS VARCHAR) FROM p
    UNION ALL SELECT id_code, 'user_city', CAST(user_city AS VARCHAR) FROM p
    UNION ALL SELECT id_code, 'is_fill_invite_code', CAST(is_fill_invite_code AS VARCHAR) FROM p
    UNION ALL SELECT id_code, 'user_life_cycle', CAST(user_life_cycle AS VARCHAR) FROM p
    UNION ALL SELECT id_code, 'v_score', CAST(v_score AS VARCHAR) FROM p
    UNION ALL SELECT id_code, 'brand_provider_level', CAST(brand_provider_level AS VARCHAR) FROM p
) u WHERE label_value IS NOT NULL
"""

RULE_AUDIENCE_MEMBERS_SQL = """
SELECT DISTINCT id_code FROM member_profile
WHERE dt = '2025-06-30' AND user_level IN ('V3', 'V4', 'V5') AND user_country = 'Valdoria' AND is_co_account = 0
  AND (is_fill_invite_code = 1 OR v_score >= 50.00)
"""

RULE_AUDIENCE_SIZE_SQL = f"""
SELECT count(*) AS members, min(id_code) AS min_id, max(id_code) AS max_id FROM ({RULE_AUDIENCE_MEMBERS_SQL}) r
"""

LABEL_COVERAGE_REPORT_SQL = f"""
WITH p AS (SELECT * FROM member_profile WHERE dt = '2025-06-30'),
u AS ({_PROFILE_UNPIVOT_SQL}),
c AS (SELECT label_name, label_value, count(DISTINCT id_code) AS members FROM u GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY label_name ORDER BY members DESC, label_value) AS rn FROM c),
names AS (SELECT unnest(['user_level', 'v_value', 'user_created_date', 'is_co_account', 'inviter_is_co_account',
    'bl_cust_is_co_account', 'user_country', 'user_province', 'user_city', 'is_fill_invite_code',
    'user_life_cycle', 'v_score', 'brand_provider_level']) AS label_name)
SELECT n.label_name,
       (SELECT count(DISTINCT id_code) FROM u WHERE u.label_name = n.label_name) AS filled,
       (SELECT count(*) FROM c WHERE c.label_name = n.label_name) AS distinct_values,
       r.label_value AS top_value, r.members AS top_members
FROM names n LEFT JOIN r ON r.label_name = n.label_name AND r.rn = 1
"""

LABEL_COOCCURRENCE_SQL = """
SELECT user_level, user_life_cycle, count(DISTINCT id_code) AS members
FROM member_profile
WHERE dt = '2025-06-30' AND user_level IS NOT NULL AND user_life_cycle IS NOT NULL
GROUP BY user_level, user_life_cycle
"""

LABEL_INDEX_DIFF_SQL = f"""
WITH p AS (SELECT * FROM member_profile WHERE dt = '2025-06-30'),
q AS (SELECT * FROM member_profile WHERE dt = '2025-06-29'),
t AS (SELECT DISTINCT * FROM ({_PROFILE_UNPIVOT_SQL})),
y AS (SELECT DISTINCT * FROM ({_PROFILE_UNPIVOT_SQL.replace("FROM p", "FROM q")})),
k AS (SELECT label_name, label_value FROM t UNION SELECT label_name, label_value FROM y)
SELECT k.label_name, k.label_value,
       (SELECT count(*) FROM (SELECT id_code FROM t WHERE t.label_name = k.label_name AND t.label_value = k.label_value
                              EXCEPT SELECT id_code FROM y WHERE y.label_name = k.label_name AND y.label_value = k.label_value)) AS added,
       (SELECT count(*) FROM (SELECT id_code FROM y WHERE y.label_name = k.label_name AND y.label_value = k.label_value
                              EXCEPT SELECT id_code FROM t WHERE t.label_name = k.label_name AND t.label_value = k.label_value)) AS removed,
       (SELECT count(*) FROM (SELECT id_code FROM t WHERE t.label_name = k.label_name AND t.label_value = k.label_value
                              INTERSECT SELECT id_code FROM y WHERE y.label_name = k.label_name AND y.label_value = k.label_value)) AS kept
FROM k
"""

LABEL_VALUE_COUNTS_BY_DIMS_SQL = """
WITH p AS (SELECT * FROM member_product_profile WHERE dt = '2025-06-30' AND brand_id IS NOT NULL),
u AS (
    SELECT CAST(brand_id AS VARCHAR) AS brand, cycle AS period, 'order_cnt_band' AS label_name, CAST(order_cnt_band AS VARCHAR) AS label_value, id_code FROM p
    UNION ALL SELECT CAST(brand_id AS VARCHAR), cycle, 'spend_band', CAST(spend_band AS VARCHAR), id_code FROM p
    UNION ALL SELECT CAST(brand_id AS VARCHAR), cycle, 'is_repurchase', CAST(is_repurchase AS VARCHAR), id_code FROM p
)
SELECT brand, period, label_name, label_value, count(DISTINCT id_code) AS members
FROM u WHERE label_value IS NOT NULL GROUP BY ALL
"""
