"""Stored audiences: choosing current versions, expanding them to members, and comparing them.

Audience rows carry their members as encoded bytes. They are decoded once,
batch-wise in ``mapInArrow``, into set-table rows (one row per 64 ids), and
every comparison after that is a join on ``word`` with bit arithmetic:
intersections, differences and counts never materialise one row per member,
and counts against the whole profile use ``|U| - |U ∩ A|`` instead of building
each complement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_BATCH_DATE
from cohortkit.functions.setcodec import EMPTY_SERVING, decode_to_sets, encode_sets
from cohortkit.operators.sets import BITS, WORD, bitmap_andnot_all, bitmap_collect, bitmap_explode, bitmap_merge, set_stats
from cohortkit.plans.tags import unused_coupon_sets
from cohortkit.sources.jdbc import JdbcTarget, jdbc_range_scan
from cohortkit.sources.sinks import partition_overwrite, table_overwrite
from cohortkit.sources.tables import snapshot_scan
from cohortkit.streaming.common import new_run_folder

RULE_GROUP_LIMIT = 100000
VERSION_KEYS = ["group_id", "group_source", "create_time"]


def _version_order() -> list[Column]:
    """Newest first: latest time, then greatest name, then greatest set bytes (unsigned), NULL lowest."""
    return [F.col("create_time").desc(), F.col("group_name").desc(), F.col("id_codes").desc_nulls_last()]


def audience_rows(spark: SparkSession, tables: str | None, dt: str) -> DataFrame:
    return snapshot_scan(spark, tables, "audience_sets", dt).select(
        "group_id", "group_name", "group_source", "create_time", "id_codes"
    )


def latest_versions(rows: DataFrame, depth: int = 1) -> DataFrame:
    """The ``depth`` newest versions of each manual audience, numbered from 1 (newest)."""
    w = Window.partitionBy("group_id").orderBy(*_version_order())
    return rows.where(F.col("group_source") == "manual").withColumn("version_rank", F.row_number().over(w)).where(
        F.col("version_rank") <= depth
    )


def current_rows(rows: DataFrame) -> DataFrame:
    """Kept rows: rule audiences with an id below the limit, plus the newest version of each manual audience."""
    rule = rows.where(
        (F.col("group_source") == "rule") & (F.col("group_id").try_cast("long") < F.lit(RULE_GROUP_LIMIT))
    )
    manual = latest_versions(rows).drop("version_rank")
    return rule.unionByName(manual)


def _with_row_id(rows: DataFrame) -> DataFrame:
    """Tags each stored row, so members of different rows are never merged."""
    return rows.withColumn("_row", F.monotonically_increasing_id())


def decode_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Set-table rows of each stored row's members, keyed by ``keys`` (rows are not merged)."""
    return decode_to_sets(rows, keys, "id_codes", layout="serving")


def current_audience_sets(spark: SparkSession, tables: str | None, dt: str) -> DataFrame:
    """Set table ``(group_id, word, bits)`` of the current audiences (a group kept twice is one audience)."""
    return bitmap_merge(decode_rows(current_rows(audience_rows(spark, tables, dt)), ["group_id"]), ["group_id"])


def expand_audiences(rows: DataFrame) -> DataFrame:
    """``(group_id, group_name, id_code)`` for every member of every kept row of stored audience rows, as a bag.

    ``rows`` has ``group_id, group_name, group_source, create_time, id_codes``
    from any source (a warehouse snapshot, or database reads).
    """
    return bitmap_explode(decode_rows(current_rows(rows), ["group_id", "group_name"]), "id_code")


def audience_membership(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """``(group_id, group_name, id_code)`` for every member of every kept row, as a bag."""
    return expand_audiences(audience_rows(spark, tables, dt))


def run_audience_membership(spark: SparkSession, tables: str | None, dt: str, out_path: str) -> None:
    """Replaces the whole membership table with the current expansion."""
    table_overwrite(audience_membership(spark, tables, dt), out_path)


def current_audience_queries(rule_table: str, manual_table: str) -> tuple[str, str]:
    """Subqueries that have the database return only current audiences: rule rows below the limit, newest manual versions.

    Versions of the same time are all returned; :func:`current_rows` chooses among them.
    """
    cols = "group_id, group_name, create_time, id_codes"
    rule = f"(SELECT {cols} FROM {rule_table} WHERE CAST(group_id AS BIGINT) < {RULE_GROUP_LIMIT}) current_rules"
    newest = f"SELECT {cols}, RANK() OVER (PARTITION BY group_id ORDER BY create_time DESC) AS age_rank FROM {manual_table}"
    return rule, f"(SELECT {cols} FROM ({newest}) versions WHERE age_rank = 1) current_manual"


def run_audience_membership_from_database(
    spark: SparkSession, target: JdbcTarget, rule_table: str, manual_table: str, out_path: str, slices: int = 40
) -> None:
    """Reads the current rule and manual audiences from a serving database in parallel key ranges, expands
    them and replaces the whole membership table.

    Both tables hold ``group_id, group_name, create_time, id_codes``; the
    group id may be stored as digits in a string column.
    """
    sources = zip(("rule", "manual"), current_audience_queries(rule_table, manual_table))
    rule, manual = (
        jdbc_range_scan(spark, target, query, "group_id", slices)
        .select("group_id", "group_name", "create_time", "id_codes").withColumn("group_source", F.lit(source))
        for source, query in sources
    )
    rows = rule.unionByName(manual).withColumn("group_id", F.col("group_id").cast("string"))
    table_overwrite(expand_audiences(rows), out_path)


def latest_manual_audience(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """The newest stored version of every manual audience."""
    return latest_versions(audience_rows(spark, tables, dt)).select("group_id", "group_name", "create_time", "id_codes")


def decode_audience_sets(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Distinct members of every stored version, rows sharing (group, source, time) merged."""
    sets = bitmap_merge(decode_rows(audience_rows(spark, tables, dt), VERSION_KEYS), VERSION_KEYS)
    return bitmap_explode(sets, "id_code")


def audience_sizes(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Exact size, least and greatest member of every stored version; empty versions give 0."""
    rows = audience_rows(spark, tables, dt)
    sets = bitmap_merge(decode_rows(rows, VERSION_KEYS), VERSION_KEYS)
    stats = set_stats(sets, VERSION_KEYS)
    keys = rows.select(*VERSION_KEYS).distinct()
    return keys.join(stats, VERSION_KEYS, "left").select(
        *VERSION_KEYS, F.coalesce("members", F.lit(0).cast("long")).alias("members"), "min_id", "max_id"
    )


def current_audience_sizes(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Per kept audience: distinct members and the number of membership rows its expansion gives."""
    kept = _with_row_id(current_rows(audience_rows(spark, tables, dt)))
    per_row = decode_rows(kept, ["group_id", "_row"])
    bag = per_row.groupBy("group_id").agg(F.sum(F.bit_count(BITS)).cast("long").alias("member_rows"))
    distinct = bitmap_merge(per_row.select("group_id", WORD, BITS), ["group_id"]).groupBy("group_id").agg(
        F.sum(F.bit_count(BITS)).cast("long").alias("members")
    )
    keys = kept.select("group_id").distinct()
    zero = F.lit(0).cast("long")
    return keys.join(distinct, "group_id", "left").join(bag, "group_id", "left").select(
        "group_id", F.coalesce("members", zero).alias("members"), F.coalesce("member_rows", zero).alias("member_rows")
    )


def _sizes(sets: DataFrame, key: str, name: str) -> DataFrame:
    return sets.groupBy(key).agg(F.sum(F.bit_count(BITS)).cast("long").alias(name))


def audience_overlap_matrix(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Shared and exclusive member counts of every pair of current audiences that share members.

    Words are joined to words: each word row meets only the audiences holding
    members in the same 64-id range, so the work is bounded by set rows times
    audiences per word, never by members squared.
    """
    sets = current_audience_sets(spark, tables, dt)
    a = sets.select(F.col("group_id").alias("group_a"), WORD, F.col(BITS).alias("ba"))
    b = sets.select(F.col("group_id").alias("group_b"), WORD, F.col(BITS).alias("bb"))
    both = (
        a.join(b, WORD).where(F.col("group_a") < F.col("group_b"))
        .groupBy("group_a", "group_b")
        .agg(F.sum(F.bit_count(F.col("ba").bitwiseAND(F.col("bb")))).cast("long").alias("both"))
        .where(F.col("both") > 0)
    )
    sizes = _sizes(sets, "group_id", "size")
    return (
        both.join(sizes.withColumnRenamed("group_id", "group_a").withColumnRenamed("size", "size_a"), "group_a")
        .join(sizes.withColumnRenamed("group_id", "group_b").withColumnRenamed("size", "size_b"), "group_b")
        .select("group_a", "group_b", "both", (F.col("size_a") - F.col("both")).alias("only_a"), (F.col("size_b") - F.col("both")).alias("only_b"))
    )


def audience_without_unused_coupon(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE, hour: str = "00") -> DataFrame:
    """Members of each current audience who hold no unused coupon."""
    sets = current_audience_sets(spark, tables, dt)
    coupons = snapshot_scan(spark, tables, "coupon_holdings", dt)
    holders = bitmap_merge(unused_coupon_sets(coupons, dt, hour).select(WORD, BITS), [])
    return bitmap_explode(bitmap_andnot_all(sets, holders), "id_code").select("group_id", "id_code")


def _id_sum(bits: Column, word: Column) -> Column:
    """Sum of the member ids a word row stands for."""
    positions = F.aggregate(
        F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftright", bits, i).bitwiseAND(F.lit(1)) == 1),
        F.lit(0).cast("long"),
        lambda acc, i: acc + i,
    )
    return word.cast("decimal(38,0)") * 64 * F.bit_count(bits) + positions.cast("decimal(38,0)")


def audience_complement_counts(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """For each current audience, the profiled members outside it: their number and id sum."""
    kept = current_rows(audience_rows(spark, tables, dt))
    sets = bitmap_merge(decode_rows(kept, ["group_id"]), ["group_id"])
    universe = bitmap_collect(snapshot_scan(spark, tables, "member_profile", dt).select("id_code"), [], "id_code")
    u_rows = universe.select(WORD, F.col(BITS).alias("_b"))
    u_total = u_rows.agg(
        F.coalesce(F.sum(F.bit_count("_b")), F.lit(0)).cast("long").alias("u_count"),
        F.coalesce(F.sum(_id_sum(F.col("_b"), F.col(WORD))), F.lit(0)).cast("decimal(38,0)").alias("u_sum"),
    )
    inside = (
        sets.join(u_rows, WORD)
        .select("group_id", WORD, F.col(BITS).bitwiseAND(F.col("_b")).alias("_b"))
        .groupBy("group_id")
        .agg(F.sum(F.bit_count("_b")).cast("long").alias("in_count"), F.sum(_id_sum(F.col("_b"), F.col(WORD))).alias("in_sum"))
    )
    keys = kept.select("group_id").distinct()
    # u_total is one row (the universe's count and id sum), attached to every audience.
    return (
        keys.join(inside, "group_id", "left")
        .crossJoin(F.broadcast(u_total))
        .select(
            "group_id",
            (F.col("u_count") - F.coalesce("in_count", F.lit(0).cast("long"))).cast("long").alias("outside"),
            (F.col("u_sum") - F.coalesce("in_sum", F.lit(0).cast("decimal(38,0)"))).cast("decimal(38,0)").alias("outside_id_sum"),
        )
    )


def audience_profile_breakdown(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Member count of each current audience per member level; members without a level fall under NULL."""
    sets = current_audience_sets(spark, tables, dt)
    levels = bitmap_collect(
        snapshot_scan(spark, tables, "member_profile", dt).where(F.col("user_level").isNotNull()).select("user_level", "id_code"),
        ["user_level"], "id_code",
    )
    per_level = (
        sets.join(levels.withColumnRenamed(BITS, "_l"), WORD)
        .groupBy("group_id", "user_level")
        .agg(F.sum(F.bit_count(F.col(BITS).bitwiseAND(F.col("_l")))).cast("long").alias("members"))
        .where(F.col("members") > 0)
    )
    any_level = bitmap_merge(levels.select(WORD, BITS), [])
    no_level = bitmap_andnot_all(sets, any_level)
    unlevelled = no_level.groupBy("group_id").agg(F.sum(F.bit_count(BITS)).cast("long").alias("members")).where(F.col("members") > 0)
    return per_level.unionByName(unlevelled.withColumn("user_level", F.lit(None).cast("string"))).select("group_id", "user_level", "members")


def audience_version_delta(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Members added and removed by each manual audience's newest version against the one before it."""
    versions = latest_versions(audience_rows(spark, tables, dt), depth=2)
    sets = decode_rows(versions, ["group_id", "version_rank"])
    new = sets.where(F.col("version_rank") == 1).select("group_id", WORD, F.col(BITS).alias("n"))
    old = sets.where(F.col("version_rank") == 2).select("group_id", WORD, F.col(BITS).alias("o"))
    zero = F.lit(0).cast("long")
    diff = new.join(old, ["group_id", WORD], "full").select(
        "group_id", WORD, F.coalesce("n", zero).alias("n"), F.coalesce("o", zero).alias("o")
    )
    added = diff.select("group_id", WORD, F.col("n").bitwiseAND(F.bitwise_not("o")).alias(BITS)).where(F.col(BITS) != 0)
    removed = diff.select("group_id", WORD, F.col("o").bitwiseAND(F.bitwise_not("n")).alias(BITS)).where(F.col(BITS) != 0)
    return bitmap_explode(added, "id_code").withColumn("change", F.lit("added")).unionByName(
        bitmap_explode(removed, "id_code").withColumn("change", F.lit("removed"))
    ).select("group_id", "id_code", "change")


def erase_departed_members(spark: SparkSession, tables: str | None, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Every stored audience row without the members who were profiled the day before ``dt`` and no longer are.

    ``removed`` counts them. Sets without departed members keep their stored
    bytes, missing ones stay missing. Equal sets are treated once. Bytes that
    do not decode fail the job.
    """
    rows = audience_rows(spark, tables, dt).withColumn("digest", F.sha2("id_codes", 256))
    before, now = (snapshot_scan(spark, tables, "member_profile", dt, lag_days=lag).select("id_code").distinct() for lag in (1, 0))
    departed = bitmap_collect(before.join(now, "id_code", "left_anti"), [])
    stored = rows.where("id_codes is not null").groupBy("digest").agg(F.first("id_codes").alias("id_codes"))
    # Repeated words of one set are merged before anything is counted. The outer join
    # has every set decoded even if nobody left, so that corrupt bytes never pass.
    sets = bitmap_merge(decode_rows(stored, ["digest"]), ["digest"])
    gone = F.coalesce(F.bit_count(F.col(BITS).bitwiseAND(F.col("_gone"))), F.lit(0))
    removed = (
        sets.join(departed.withColumnRenamed(BITS, "_gone"), WORD, "left")
        .groupBy("digest").agg(F.sum(gone).cast("long").alias("removed"))
        .where("removed > 0")
    )
    remaining = encode_sets(bitmap_andnot_all(sets.join(removed.select("digest"), "digest"), departed), ["digest"])
    changed = removed.join(remaining.select("digest", "serving"), "digest", "left")
    members = F.when(F.isnull("removed"), F.col("id_codes")).otherwise(F.coalesce("serving", F.lit(EMPTY_SERVING)))
    return rows.join(changed, "digest", "left").select(
        "group_id", "group_name", "group_source", "create_time", members.alias("id_codes"),
        F.coalesce("removed", F.lit(0).cast("long")).alias("removed"),
    )


def run_erase_departed_members(spark: SparkSession, tables: str | None, dt: str, out: str) -> None:
    """Replaces this date of the audience table ``out``, a folder partitioned by ``dt`` or a catalog table.

    ``out`` may be the table that is read: all new sets are written to the
    shared checkpoint folder first, so a failure leaves the table as it was.
    """
    staged = new_run_folder(spark, "audiences")
    erased = erase_departed_members(spark, tables, dt).drop("removed").withColumn("dt", F.lit(dt))
    erased.write.parquet(staged)
    partition_overwrite(spark.read.schema(erased.schema).parquet(staged), out, ["dt"])


# --- approximate overlap: samples that agree between sets -------------------------------

SAMPLED_MEMBERS = 4096


def sample_members(sets: DataFrame, key: str, size: int = SAMPLED_MEMBERS) -> DataFrame:
    """``(key, value, members, rate)``: hashes of about ``size`` members of each set, all of a smaller one.

    A member is sampled when its hash lies under its set's rate, so sets that
    share a member sample it alike.
    """
    rated = sets.join(_sizes(sets, key, "members"), key).withColumn("rate", F.least(F.lit(1.0), F.lit(float(size)) / F.col("members")))
    value = F.xxhash64("id_code")
    return (
        bitmap_explode(rated, "id_code")
        .select(key, value.alias("value"), "members", "rate")
        .where(F.shiftrightunsigned("value", 11) < F.col("rate") * float(1 << 53))
    )


def jaccard_from_samples(samples: DataFrame, key: str) -> DataFrame:
    """Estimated Jaccard similarity of every pair of sets that share a sampled member.

    Samples meet on the hash itself, so sets without common members never do.
    """
    a, b = (samples.select("value", *[F.col(c).alias(f"{c}_{x}") for c in (key, "members", "rate")]) for x in "ab")
    pair = [F.col(f"{key}_a").alias("group_a"), F.col(f"{key}_b").alias("group_b"), "members_a", "members_b"]
    shared = F.count(F.lit(1)) / F.min(F.least("rate_a", "rate_b"))
    return (
        a.join(b, "value").where(F.col(f"{key}_a") < F.col(f"{key}_b"))
        .groupBy(*pair).agg(shared.alias("shared"))
        .withColumn("shared", F.least("shared", "members_a", "members_b"))
        .select("group_a", "group_b", (F.col("shared") / (F.col("members_a") + F.col("members_b") - F.col("shared"))).alias("jaccard"))
    )


def approx_audience_overlap(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Estimated Jaccard similarity between current audiences from samples of bounded size."""
    return jaccard_from_samples(sample_members(current_audience_sets(spark, tables, dt), "group_id"), "group_id")
