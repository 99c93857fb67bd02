"""Tiered item recommendations from preferences, carts, purchases and the catalogue.

Every frame here carries the batch date ``dt`` as a key, so one plan computes
one batch date or a whole backfill range: inputs are read for the range,
ages are measured from each row's own ``dt``, and the previous-day catalogue
snapshot is re-keyed to the day after it was taken.

Per batch date and member the evidence (category and brand preferences, recent
and older purchases, cart additions) is gathered into one row. These rows meet
the items of the member's buying level in tasks that put out each member's
tiers P0-P6 ranked. Members by items are by far the most rows, so no shuffle
or sort follows the step that makes them, and nothing is collected to the driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_BATCH_DATE
from cohortkit.functions.columns import MEMBER_ID_OFFSET, digits, event_date
from cohortkit.functions.member_ranks import RANKED, TIERS, rank_members, tier_rules
from cohortkit.operators.joins import popular_keys, spread_join
from cohortkit.operators.windows import rank_within
from cohortkit.sources.sinks import partition_overwrite
from cohortkit.sources.tables import read_table, shift_date

RECENT_DAYS = 30
YEAR_DAYS = 365
CART_DAYS = 10


def _range(spark: SparkSession, tables: str | None, name: str, start: str, end: str) -> DataFrame:
    return read_table(spark, tables, name).where(F.col("dt").between(F.lit(start), F.lit(end)))


def _width(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _batch_date() -> Column:
    return F.to_date(F.col("dt"))


# --- catalogue ---------------------------------------------------------------------


def _active() -> Column:
    return (F.col("spu_status") == 1) & (F.col("is_deleted") == "0")


_ENTRY = "array<struct<set_kind:string,set_key:string>>"


def _entries(kind: str, keys: Column) -> Column:
    """``(kind, key)`` structs for every element of ``keys`` (NULL gives none)."""
    return F.transform(
        F.coalesce(keys, F.array().cast("array<string>")),
        lambda k: F.struct(F.lit(kind).alias("set_kind"), k.alias("set_key")),
    )


def catalog_sets(snapshots: DataFrame, previous: DataFrame) -> DataFrame:
    """``(dt, set_kind, set_key, spu_id)``: category, brand, level, hot and normal item sets.

    Category, brand and level keys come out of one scan of each snapshot
    (one ``explode`` over the item's keys of all three kinds). ``previous``
    holds the snapshot taken the day before each batch date, already keyed by
    that batch date.
    """
    none = F.array().cast(_ENTRY)
    active = _active()
    keys = F.concat(
        _entries("category", F.split(F.col("cate_name_list"), ",", -1)),
        F.when(active & F.col("brand_id").isNotNull(), _entries("brand", F.array(digits("brand_id")))).otherwise(none),
        F.when(active & (F.col("is_allow_buy") == 1), _entries("level", F.split(F.col("support_buy_user_levels"), ",", -1))).otherwise(none),
    )
    current = snapshots.select("dt", "spu_id", F.explode(keys).alias("e")).select("dt", "e.set_kind", "e.set_key", "spu_id")
    hot_normal = previous.where(_active() & F.col("is_hot_goods").isin(0, 1)).select(
        "dt", F.when(F.col("is_hot_goods") == 1, F.lit("hot")).otherwise(F.lit("normal")).alias("set_kind"),
        F.lit("").alias("set_key"), "spu_id",
    )
    return current.unionByName(hot_normal).distinct()


def _snapshots(spark: SparkSession, tables: str | None, start: str, end: str) -> tuple[DataFrame, DataFrame]:
    cols = ["dt", "spu_id", "spu_name", "brand_id", "cate_name_list", "spu_status", "is_allow_buy", "is_deleted",
            "is_hot_goods", "support_buy_user_levels"]
    current = _range(spark, tables, "spu_snapshots", start, end).select(*cols)
    previous = _range(spark, tables, "spu_snapshots", shift_date(start, -1), shift_date(end, -1)).select(*cols)
    previous = previous.withColumn("dt", F.date_format(F.date_add(F.to_date("dt"), 1), "yyyy-MM-dd"))
    return current, previous


def catalog_item_sets(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Items per category, brand and permitted member level, and the previous day's hot and normal items."""
    current, previous = _snapshots(spark, tables, dt, dt)
    return catalog_sets(current, previous).select("set_kind", "set_key", "spu_id")


# --- purchases and carts ---------------------------------------------------------------


def _purchase(as_of: Column, recent_days: int, year_days: int) -> tuple[Column, Column]:
    """Whether a trade is a valid paid purchase within its look-back, and the item it bought.

    Singles count for ``recent_days`` before ``as_of``, bundles (as their parent item) for ``year_days``.
    """
    age = F.datediff(as_of, event_date("order_paid_at"))
    valid = F.col("order_closed_at").isNull() & (F.col("is_valid_order") == 1) & F.col("order_status").between(1, 4)
    bundle = F.col("trade_kind") == "bundle"
    single = (F.col("trade_kind") == "single") & (F.coalesce("p_spu_id", F.lit(0)) == 0)
    kept = (single & age.between(0, recent_days)) | (bundle & (F.col("is_zero_order") == 0) & age.between(0, year_days))
    return F.coalesce(valid & kept, F.lit(False)), F.when(bundle, F.col("p_spu_id")).otherwise(F.col("spu_id"))


def order_items(
    trades: DataFrame, recent_days: int = RECENT_DAYS, year_days: int = YEAR_DAYS, as_of: Column | None = None
) -> DataFrame:
    """Valid paid purchases: singles within ``recent_days``, bundles (as their parent item) within ``year_days``."""
    as_of = _batch_date() if as_of is None else as_of
    bought, item = _purchase(as_of, recent_days, year_days)
    # Rows sharing (dt, id) are re-delivered copies, so a hash distinct removes them.
    t = trades.where(F.col("id_code").isNotNull() & bought).select(
        "dt", "id", "id_code", "trade_kind", item.alias("spu_id"),
        F.when(F.col("trade_kind") == "bundle", F.col("p_goods_cnt")).otherwise(F.col("count_coll")).cast("int").alias("qty"),
        event_date("order_paid_at").alias("paid_date"),
    ).distinct()
    return t.withColumn("age_days", F.datediff(as_of, F.col("paid_date")).cast("int"))


def order_item_detail(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Valid paid single and bundle purchases within their look-back windows."""
    return order_items(_range(spark, tables, "spu_trades", dt, dt)).drop("dt")


def behavior_flags(trades: DataFrame, cart_days: int = CART_DAYS, as_of: Column | None = None) -> DataFrame:
    """``(dt, id_code, spu_id, recent, older, cart)`` for pairs with at least one flag, from one scan of the trades."""
    as_of = _batch_date() if as_of is None else as_of
    bought, item = _purchase(as_of, RECENT_DAYS, YEAR_DAYS)
    age = F.datediff(as_of, event_date("order_paid_at"))
    in_cart = (
        (F.col("trade_kind") == "cart") & (F.col("add_cart_type") == 1)
        & F.datediff(as_of, event_date("action_time")).between(0, cart_days)
    )
    flags = trades.where(F.col("id_code").isNotNull()).select(
        "dt", "id_code", item.alias("spu_id"),
        (bought & age.between(0, RECENT_DAYS)).alias("recent"),
        (bought & age.between(RECENT_DAYS, YEAR_DAYS)).alias("older"),
        F.coalesce(in_cart, F.lit(False)).alias("cart"),
    )
    return (
        flags.where(F.col("spu_id").isNotNull() & (F.col("recent") | F.col("older") | F.col("cart")))
        .groupBy("dt", "id_code", "spu_id")
        .agg(F.bool_or("recent").alias("recent"), F.bool_or("older").alias("older"), F.bool_or("cart").alias("cart"))
    )


def behavior_item_sets(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Per member and item: bought recently, bought earlier in the year, put in the cart lately."""
    return behavior_flags(_range(spark, tables, "spu_trades", dt, dt)).drop("dt")


# --- preferences ------------------------------------------------------------------------


PREFERENCE_KEY = ["dt", "set_kind", "set_key"]


def preference_keys(prefs: DataFrame) -> DataFrame:
    """``(dt, id_code, pref_type, set_kind, set_key, score)``: the catalogue key each preference row points at."""
    key = F.when(F.col("pref_type") == "category", F.col("cate_name")).when(F.col("pref_type") == "brand", digits("brand_id"))
    return prefs.select(
        "dt", "id_code", "pref_type", F.col("pref_type").alias("set_kind"), key.alias("set_key"), F.col("score").cast("long").alias("score")
    )


LISTED = ["dt", "set_kind", "keys"]


def key_lists(catalog: DataFrame) -> DataFrame:
    """``(dt, set_kind, spu_id, keys)``: each item's categories and its brand as sorted lists.

    Items with equal lists get equal scores from every member.
    """
    kept = catalog.where(F.col("set_kind").isin("category", "brand"))
    return kept.groupBy("dt", "set_kind", "spu_id").agg(F.sort_array(F.collect_set("set_key")).alias("keys"))


def list_scores(prefs: DataFrame, lists: DataFrame) -> DataFrame:
    """``(dt, id_code, set_kind, keys, score)``: each member's summed score for every list of keys that it prefers a key of.

    Members of a popular category or brand are dealt over several tasks.
    """
    keyed = preference_keys(prefs).where(F.col("set_key").isNotNull())
    by_key = lists.select(*LISTED).distinct().withColumn("set_key", F.explode("keys"))
    return (
        spread_join(keyed, by_key, PREFERENCE_KEY, "id_code", popular_keys(keyed, PREFERENCE_KEY))
        .groupBy("dt", "id_code", "set_kind", "keys")
        .agg(F.sum(F.coalesce(F.col("score"), F.lit(0).cast("long"))).cast("long").alias("score"))
    )


def preference_scores(prefs: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(dt, id_code, spu_id, pref_type, score)``: preference scores spread to items and summed.

    Scores are summed for each list of keys before they meet the items, so the
    rows of members by items are only written, never shuffled or aggregated.
    """
    lists = key_lists(catalog)
    scores = list_scores(prefs, lists)
    return spread_join(scores, lists, LISTED, "id_code", popular_keys(scores, LISTED), tasks=_width(prefs)).select(
        "dt", "id_code", "spu_id", F.col("set_kind").alias("pref_type"), "score"
    )


def combined_scores(prefs: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(dt, id_code, spu_id, score)``: category score plus brand score of every item that either reaches.

    As in :func:`preference_scores`, nothing follows the join with the items.
    Each row carries the member's scores of the other kind. An item that both
    kinds reach comes from its category.
    """
    lists = key_lists(catalog)
    scores = list_scores(prefs, lists)

    def of_kind(kind: str) -> Column:
        return F.map_from_entries(F.collect_list(F.when(F.col("set_kind") == kind, F.struct("keys", "score"))))

    members = scores.groupBy("dt", "id_code").agg(of_kind("category").alias("by_category"), of_kind("brand").alias("by_brand"))
    rows = scores.join(members, ["dt", "id_code"]).select(
        "dt", "id_code", "set_kind", "keys", "score", F.when(F.col("set_kind") == "category", F.col("by_brand")).otherwise(F.col("by_category")).alias("others")
    )
    both = lists.groupBy("dt", "spu_id").agg(F.collect_list(F.struct("set_kind", "keys")).alias("kinds"))
    items = both.select("dt", "spu_id", F.explode("kinds").alias("own"), "kinds").select(
        "dt", "spu_id", "own.set_kind", "own.keys", F.get(F.filter("kinds", lambda k: k.set_kind != F.col("own.set_kind")), F.lit(0)).keys.alias("other_keys")
    )
    other = F.try_element_at("others", "other_keys")
    joined = spread_join(rows, items, LISTED, "id_code", popular_keys(scores, LISTED), tasks=_width(prefs))
    return joined.where((F.col("set_kind") == "category") | other.isNull()).select(
        "dt", "id_code", "spu_id", (F.col("score") + F.coalesce(other, F.lit(0).cast("long"))).alias("score")
    )


def preference_item_scores(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Category and brand preference scores spread to their items, per member, item and type."""
    current, previous = _snapshots(spark, tables, dt, dt)
    prefs = _range(spark, tables, "member_preferences", dt, dt)
    return preference_scores(prefs, catalog_sets(current, previous)).select("id_code", "spu_id", "pref_type", "score")


def combined_item_scores(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Per member and item: category score plus brand score."""
    current, previous = _snapshots(spark, tables, dt, dt)
    prefs = _range(spark, tables, "member_preferences", dt, dt)
    return combined_scores(prefs, catalog_sets(current, previous)).select("id_code", "spu_id", "score")


def score_map(scores: DataFrame) -> DataFrame:
    """``(id_code, scores)``: each member's item-to-score map, for lookups where a missing item scores 0
    (``coalesce(try_element_at(scores, item), 0)``)."""
    return scores.groupBy("id_code").agg(
        F.map_from_entries(F.collect_list(F.struct("spu_id", "score"))).alias("scores")
    )


def member_preference_lists(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Each member's sorted list of (key, score) per preference type."""
    keyed = preference_keys(_range(spark, tables, "member_preferences", dt, dt)).where(F.col("set_key").isNotNull())
    return keyed.groupBy("id_code", "pref_type").agg(
        F.sort_array(F.collect_list(F.struct(F.col("set_key").alias("key"), F.col("score").cast("int").alias("score")))).alias("prefs")
    )


# --- tiers and ranks ---------------------------------------------------------------------


def level_offers(snapshots: DataFrame, previous: DataFrame) -> DataFrame:
    """``(dt, level, spu_id, spu_name, h, n, keys)``: the items each member level may buy.

    ``h`` and ``n`` tell whether the item was hot or normal the day before, and
    ``keys`` are its categories and its brand. All of it comes from the item's
    own snapshot row and its row of the day before.
    """
    flags = previous.where(_active() & F.col("is_hot_goods").isin(0, 1)).groupBy("dt", "spu_id").agg(
        F.bool_or(F.col("is_hot_goods") == 1).alias("h"), F.bool_or(F.col("is_hot_goods") == 0).alias("n")
    )
    keys = F.concat(
        _entries("category", F.split(F.col("cate_name_list"), ",", -1)),
        F.when(F.col("brand_id").isNotNull(), _entries("brand", F.array(digits("brand_id")))).otherwise(F.array().cast(_ENTRY)),
    )
    levels = F.array_distinct(F.split(F.col("support_buy_user_levels"), ",", -1))
    items = snapshots.where(_active() & (F.col("is_allow_buy") == 1)).select(
        "dt", levels.alias("levels"), "spu_id", "spu_name", F.array_distinct(keys).alias("keys")
    )
    offers = items.distinct().select("dt", F.explode("levels").alias("level"), "spu_id", "spu_name", "keys")
    return offers.join(flags, ["dt", "spu_id"], "left").fillna(False, ["h", "n"])


def _present(*tiers: Column) -> Column:
    return F.filter(F.array(*tiers), lambda t: t.isNotNull())


def candidate_tiers() -> Column:
    """The tiers of a member's item by its flags, see :func:`tier_rules`."""
    rules = tier_rules(*(F.col(x) for x in ("c", "b", "k", "h", "n", "y")))
    return _present(*(F.when(rule, F.lit(tier)) for tier, rule in zip(TIERS, rules)))


def _taste(likes: Column) -> Column:
    """The categories among ``likes`` by descending score, as text."""
    liked = F.transform(F.filter(likes, lambda x: x.key.startswith("category")), lambda x: F.struct(x.score.alias("score"), x.key.alias("key")))
    return F.array_join(F.transform(F.sort_array(liked, asc=False), lambda x: x["key"]), ",")


def ranked_rows(prefs: DataFrame, offers: DataFrame, behavior: DataFrame, levels: DataFrame) -> DataFrame:
    """``(dt, id_code, spu_id, spu_name, priority, score, is_hot, rank_no)`` for every candidate of tiers P0-P6.

    ``offers`` comes from :func:`level_offers`; ``levels`` is ``(dt, id_code,
    level)`` with one level per member. Members are dealt over the tasks with
    the offers of their level, which are repeated for each share of its members.
    The rows of members by items are the last thing made: nothing shuffles or
    sorts them afterwards. Members of like taste follow each other, which keeps
    files of the result small.
    """
    width = _width(prefs)
    key = F.concat_ws(":", "set_kind", "set_key")
    like = F.struct(key.alias("key"), F.coalesce("score", F.lit(0).cast("long")).alias("score"))
    likes = preference_keys(prefs).groupBy("dt", "id_code").agg(F.collect_list(F.when(F.col("set_key").isNotNull(), like)).alias("likes"))
    seen = behavior.groupBy("dt", "id_code").agg(F.collect_list(F.struct("spu_id", "cart", "recent", "older")).alias("seen"))
    members = likes.join(levels, ["dt", "id_code"]).join(seen, ["dt", "id_code"], "left")
    shares = F.broadcast(popular_keys(levels, ["dt", "level"], 2 * width))
    parts = F.coalesce(F.col("parts"), F.lit(1)).cast("long")
    shelf = offers.join(shares, ["dt", "level"], "left").select(
        "dt", "level", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), "spu_id", "spu_name", "h", "n",
        F.transform("keys", lambda k: F.concat_ws(":", k.set_kind, k.set_key)).alias("keys"),
    )
    dealt = members.join(shares, ["dt", "level"], "left").select(
        "dt", "level", F.pmod(F.xxhash64("id_code"), parts).alias("part"), "id_code", "likes", "seen", _taste(F.col("likes")).alias("taste")
    )
    group = ["dt", "level", "part"]
    # An explicit count keeps adaptive execution from folding the small rows into one task before they multiply.
    together = shelf.unionByName(dealt, allowMissingColumns=True).repartition(width, *group)
    order = [F.col("taste").asc_nulls_first(), F.col("id_code").asc_nulls_first(), F.col("spu_id").asc()]
    placed = rank_within(together, group, order, "place")
    # Null lists are scanned again for every row that goes to Python, empty ones are not.
    filled = {x: F.coalesce(x, F.array().cast(placed.schema[x].dataType)) for x in ("keys", "likes", "seen")}
    tier = F.element_at(F.array(*(F.lit(t) for t in TIERS)), F.col("tier") + 1)
    listed = placed.drop("level", "part", "taste").withColumns(filled).mapInArrow(rank_members, RANKED).withColumn("priority", tier)
    return listed.select("*", F.posexplode("spu_ids").alias("at", "spu_id")).select(
        "dt", "id_code", "spu_id", F.get("spu_names", "at").alias("spu_name"), "priority", F.get("scores", "at").alias("score"),
        F.get("hot", "at").alias("is_hot"), (F.col("ahead") + F.col("at") + 1).alias("rank_no"),
    )


def member_levels(profile: DataFrame) -> DataFrame:
    """``(dt, id_code, level)``: each member's buying level as digits; members without one are absent."""
    return (
        profile.where(F.col("brand_provider_level").isNotNull())
        .select("dt", "id_code", digits("brand_provider_level").alias("level"))
        .distinct()
    )


def recommendation_frame(spark: SparkSession, tables: str | None, start: str, end: str, as_of: Column | None = None) -> DataFrame:
    """Ranked tier rows of every batch date in ``[start, end]``; ages count back from ``as_of``, by default the batch date."""
    offers = level_offers(*_snapshots(spark, tables, start, end))
    prefs = _range(spark, tables, "member_preferences", start, end).select("dt", "id_code", "pref_type", "cate_name", "brand_id", "score")
    behavior = behavior_flags(_range(spark, tables, "spu_trades", start, end), as_of=as_of)
    levels = member_levels(_range(spark, tables, "member_profile", start, end).select("dt", "id_code", "brand_provider_level"))
    return ranked_rows(prefs, offers, behavior, levels)


def ranked_recommendations(spark: SparkSession, tables: str | None, start: str, end: str, as_of: Column | None = None) -> DataFrame:
    """Named, ranked recommendations of every batch date in ``[start, end]``."""
    return recommendation_frame(spark, tables, start, end, as_of).select(
        "id_code", (F.col("id_code") - F.lit(MEMBER_ID_OFFSET)).cast("long").alias("user_id"), "spu_id", "spu_name",
        "rank_no", "score", "dt", "priority",
    )


def recommendation_tiers(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Candidate items of each member in priority tiers P0-P6, with score and hot flag."""
    return recommendation_frame(spark, tables, dt, dt).select("id_code", "spu_id", "priority", "score", "is_hot")


def recommend_items(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Ranked, named recommendations per member and tier for one batch date."""
    return ranked_recommendations(spark, tables, dt, dt)


def recommend_backfill(spark: SparkSession, tables: str, start: str = "2025-06-29", end: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Recommendations of every batch date from ``start`` to ``end`` inclusive, in one plan."""
    return ranked_recommendations(spark, tables, start, end)


# --- summaries ---------------------------------------------------------------------------

# Most recommendations follow from a category alone: every hot or normal item of the category that the member's level may
# buy. The summaries count those by shelf and member, and list single items only where a brand, the cart or a purchase
# changes something. Their rows grow with the preferences and trades, not with members times items.

SHELF = ["dt", "level", "keys", "h", "n"]
ORDER = ["score", "h", "spu_id"]


class Candidates(NamedTuple):
    """Recommendations in short form.

    ``items`` holds ``(dt, level, keys, h, n, spu_id, place)``: the hot and normal
    items of each shelf, that is of one level and one list of categories,
    numbered by item. No category has a comma, so ``keys`` joins them with commas. ``shelves`` holds ``(dt, id_code, level, keys, score)``: the
    lists of categories that a member prefers. ``changes`` holds ``(dt, id_code,
    level, keys, h, n, spu_id, place, later, priority, score, weight)``: 1 for an item
    in a tier besides those that its category gives, -1 for one that is not in the
    tier that its category gives, 0 for one that is, though a brand, the cart
    or a purchase concerns it.
    """

    items: DataFrame
    shelves: DataFrame
    changes: DataFrame


def category_tiers() -> Column:
    """The tiers that an item has if only its category is preferred."""
    return _present(F.when(F.col("h"), F.lit("P2")), F.when(F.col("n"), F.lit("P4")))


def candidates(
    spark: SparkSession, tables: str | None, start: str, end: str, as_of: Column | None = None, later: DataFrame | None = None
) -> Candidates:
    """The recommendations of :func:`recommendation_frame` in short form.

    ``later`` is ``(dt, id_code, spu_id)``: items to mark among the changes, which then list them all.
    """
    prefs = _range(spark, tables, "member_preferences", start, end)
    levels = member_levels(_range(spark, tables, "member_profile", start, end))
    levels = levels.join(prefs.select("dt", "id_code").distinct(), ["dt", "id_code"])

    def of_kind(kind: str) -> Column:
        return F.sort_array(F.transform(F.filter("keys", lambda k: k.set_kind == kind), lambda k: k.set_key))

    offers = level_offers(*_snapshots(spark, tables, start, end)).select(
        "dt", "level", "spu_id", "h", "n", of_kind("category").alias("categories"), of_kind("brand").alias("brands")
    ).distinct().withColumn("keys", F.when(F.size("categories") > 0, F.array_join("categories", ",")))
    place = F.row_number().over(Window.partitionBy(*SHELF).orderBy("spu_id"))
    items = offers.where((F.col("h") | F.col("n")) & F.col("keys").isNotNull()).select(*SHELF, "spu_id", place.alias("place"))

    category = prefs.where(F.col("pref_type") == "category")
    lists = offers.select("dt", F.lit("category").alias("set_kind"), F.col("categories").alias("keys")).distinct()
    shelves = list_scores(category, lists).join(levels, ["dt", "id_code"]).select(
        "dt", "id_code", "level", F.array_join("keys", ",").alias("keys"), "score"
    )

    no, none = F.lit(False), F.lit(0).cast("long")
    brand = preference_keys(prefs.where(F.col("pref_type") == "brand")).where(F.col("set_key").isNotNull())
    by_brand = offers.drop("categories").select("*", F.lit("brand").alias("set_kind"), F.explode("brands").alias("set_key"))
    item = ["dt", "id_code", "level", "keys", "h", "n", "spu_id"]
    liked = spread_join(
        brand.join(levels, ["dt", "id_code"]), by_brand, [*PREFERENCE_KEY, "level"], "id_code", popular_keys(brand, PREFERENCE_KEY)
    ).select(*item, F.lit(True).alias("b"), *(no.alias(x) for x in ("k", "r", "y", "later")), F.coalesce("score", none).alias("brand_score"))
    behavior = behavior_flags(_range(spark, tables, "spu_trades", start, end), as_of=as_of).select(
        "dt", "id_code", "spu_id", F.col("cart").alias("k"), F.col("recent").alias("r"), F.col("older").alias("y"), no.alias("later")
    )
    if later is not None:
        behavior = behavior.union(later.select("dt", "id_code", "spu_id", no, no, no, F.lit(True)))
    seen = behavior.join(levels, ["dt", "id_code"]).join(offers, ["dt", "level", "spu_id"]).select(
        *item, no.alias("b"), "k", "r", "y", "later", none.alias("brand_score")
    )
    pairs = liked.unionByName(seen).groupBy(*item).agg(
        *(F.bool_or(x).alias(x) for x in ("b", "k", "r", "y", "later")), F.sum("brand_score").alias("brand_score")
    )
    flagged = pairs.join(shelves.withColumnRenamed("score", "category_score"), ["dt", "id_code", "level", "keys"], "left").withColumn(
        "c", F.col("category_score").isNotNull()
    )
    nothing = F.array().cast("array<string>")
    tiers = F.when(F.col("r"), nothing).otherwise(candidate_tiers())
    given = F.when(F.col("c"), category_tiers()).otherwise(nothing)
    both = F.coalesce("category_score", none) + F.col("brand_score")

    def weighed(names: Column, weight: int, score: Column) -> Column:
        return F.transform(names, lambda t: F.struct(t.alias("priority"), score.alias("score"), F.lit(weight).alias("weight")))

    changes = flagged.withColumns({"tiers": tiers, "given": given}).select(*item, "later", F.inline(F.concat(
        weighed(F.array_except("tiers", "given"), 1, both),
        weighed(F.array_except("given", "tiers"), -1, F.col("category_score")),
        weighed(F.array_intersect("tiers", "given"), 0, both),
    )))
    return Candidates(items, shelves, changes)


def shelf_sizes(found: Candidates) -> DataFrame:
    """``(dt, id_code, level, keys, h, n, score, priority, size, first)``: what each preferred shelf gives a member, without the changes."""
    sizes = found.items.groupBy(*SHELF).agg(F.count(F.lit(1)).alias("size"), F.min("spu_id").alias("first"))
    return found.shelves.join(sizes, ["dt", "level", "keys"]).withColumn("priority", F.explode(category_tiers()))


def member_totals(found: Candidates) -> DataFrame:
    """``(dt, id_code, priority, recommendations)``: how many items each member is recommended in each tier."""
    rows = ["dt", "id_code", "priority"]
    changed = found.changes.where("weight <> 0").select(*rows, F.col("weight").cast("long").alias("size"))
    return shelf_sizes(found).select(*rows, "size").union(changed).groupBy(*rows).agg(
        F.sum("size").alias("recommendations")
    ).where("recommendations > 0")


def item_totals(found: Candidates) -> DataFrame:
    """``(dt, spu_id, priority, members, total_score)``: how many members each item is recommended to in each tier."""
    rows = ["dt", "spu_id", "priority"]
    reached = found.shelves.groupBy("dt", "level", "keys").agg(F.count(F.lit(1)).alias("members"), F.sum("score").alias("total_score"))
    given = found.items.join(reached, ["dt", "level", "keys"]).withColumn("priority", F.explode(category_tiers()))
    changed = found.changes.where("weight <> 0").select(*rows, F.col("weight").cast("long"), F.col("weight") * F.col("score"))
    return given.select(*rows, "members", "total_score").union(changed).groupBy(*rows).agg(
        F.sum("members").alias("members"), F.sum("total_score").alias("total_score")
    ).where("members > 0")


def tier_totals(found: Candidates) -> DataFrame:
    """``(dt, priority, recommendations, members, items)``."""
    tier = ["dt", "priority"]
    members = member_totals(found).groupBy(*tier).agg(
        F.sum("recommendations").alias("recommendations"), F.count(F.lit(1)).alias("members")
    )
    return members.join(item_totals(found).groupBy(*tier).agg(F.count(F.lit(1)).alias("items")), tier)


def recommendation_tier_counts(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Rows, members and items per tier: the run summary of a recommendation batch."""
    return tier_totals(candidates(spark, tables, dt, dt)).drop("dt")


def recommendation_backfill_counts(spark: SparkSession, tables: str, start: str = "2025-06-29", end: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Rows, members and items per batch date and tier over a backfill range: the run summary of a backfill."""
    return tier_totals(candidates(spark, tables, start, end))


def first_ranked(found: Candidates) -> DataFrame:
    """``(dt, id_code, priority, spu_id)``: the item that leads each tier of each member.

    On a shelf that is the first item without a change, found by its place:
    as long as the changed items of a member have the places 1, 2, 3 and so on, the next is free.
    """
    shelf = ["dt", "id_code", "level", "keys", "h", "n"]
    given = found.changes.where("weight <= 0").select(*shelf, "spu_id").distinct().join(found.items, [*SHELF, "spu_id"])
    nth = F.row_number().over(Window.partitionBy(*shelf).orderBy("place"))
    free = given.withColumn("nth", nth).groupBy(*shelf).agg((F.count_if(F.col("place") == F.col("nth")) + 1).cast("int").alias("place"))
    free = free.join(found.items, [*SHELF, "place"], "left").select(*shelf, F.lit(True).alias("changed"), F.col("spu_id").alias("free"))
    untouched = shelf_sizes(found).join(free, shelf, "left").withColumn(
        "spu_id", F.when(F.col("changed"), F.col("free")).otherwise(F.col("first"))
    )
    row = ["dt", "id_code", "priority", *ORDER]
    leading = untouched.where("spu_id is not null").select(*row).union(found.changes.where("weight >= 0").select(*row))
    return leading.groupBy("dt", "id_code", "priority").agg(
        F.min(F.struct(-F.col("score"), ~F.col("h"), F.col("spu_id"))).alias("best")
    ).select("dt", "id_code", "priority", "best.spu_id")


def item_recommendation_reach(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Per item and tier: members reached, first-rank count and total score."""
    found = candidates(spark, tables, dt, dt)
    top = first_ranked(found).groupBy("dt", "spu_id", "priority").agg(F.count(F.lit(1)).alias("top_ranked"))
    return item_totals(found).join(top, ["dt", "spu_id", "priority"], "left").select(
        "spu_id", "priority", "members", F.coalesce("top_ranked", F.lit(0).cast("long")).alias("top_ranked"), "total_score"
    )


def later_ranks(found: Candidates) -> DataFrame:
    """``(dt, id_code, priority, spu_id, rank_no)``: the ranks of the marked items that are recommended.

    A rank counts the changes before the item and, on each preferred shelf, the items before it.
    """
    tier = ["dt", "id_code", "priority"]
    before = Window.partitionBy(*tier).orderBy(F.desc("score"), F.desc("h"), "spu_id").rowsBetween(Window.unboundedPreceding, -1)
    hits = found.changes.withColumn("changed", F.coalesce(F.sum("weight").over(before), F.lit(0))).where("later and weight >= 0")
    shelves = shelf_sizes(found).select(*tier, *SHELF[1:], F.col("score").alias("shelf_score"), "size")
    own = hits.select(*tier, "spu_id", "score", F.col("h").alias("hot"))
    ahead = F.struct(F.col("shelf_score"), F.col("h")) > F.struct(F.col("score"), F.col("hot"))
    level = (F.col("shelf_score") == F.col("score")) & (F.col("h") == F.col("hot"))
    met = own.join(shelves, tier).where(ahead | level).withColumn("ahead", ahead)
    tied = met.where(~F.col("ahead"))
    # Items and the places asked for are sorted together; an item counts for the places after it.
    asked = tied.select(*SHELF, "spu_id", F.lit(0).alias("item")).distinct().union(found.items.select(*SHELF, "spu_id", F.lit(1)))
    order = Window.partitionBy(*SHELF).orderBy("spu_id", "item").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    places = asked.withColumn("size", F.sum("item").over(order)).where("item = 0").drop("item")
    found_before = met.where("ahead").select(*tier, "spu_id", "size").union(
        tied.drop("size").join(places, [*SHELF, "spu_id"]).select(*tier, "spu_id", "size")
    ).groupBy(*tier, "spu_id").agg(F.sum("size").alias("given"))
    return hits.join(found_before, [*tier, "spu_id"], "left").select(
        *tier, "spu_id", (F.coalesce("given", F.lit(0)) + F.col("changed") + 1).alias("rank_no")
    )


def recommend_backtest(
    spark: SparkSession, tables: str | None, dt: str = DEFAULT_BATCH_DATE, cutoff: str = "2025-05-31"
) -> DataFrame:
    """How well each tier predicts purchases: recommendations as of ``cutoff`` against what members bought later.

    Preferences, profile and catalogue are those of ``dt``, the only ones stored;
    trades after the cut-off play no part in the recommendations.
    """
    as_of = F.lit(cutoff).cast("date")
    bought = order_items(_range(spark, tables, "spu_trades", dt, dt)).where(F.col("paid_date") > as_of)
    found = candidates(spark, tables, dt, dt, as_of, later=bought)
    totals = member_totals(found).groupBy("priority").agg(
        F.sum("recommendations").alias("recommendations"), F.count(F.lit(1)).alias("members")
    )
    hits = later_ranks(found).groupBy("priority").agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("id_code").alias("members_hit"), F.avg("rank_no").alias("mean_hit_rank")
    )
    return totals.join(hits, "priority", "left").fillna(0, ["hits", "members_hit"]).select(
        "priority", "recommendations", "hits", "members", "members_hit",
        (F.col("hits") / F.col("recommendations")).alias("hit_rate"), "mean_hit_rank",
    )


def run_recommendations(spark: SparkSession, tables: str | None, start: str, end: str, out_path: str) -> None:
    """Writes each batch date by ``(dt, priority)``, replacing every processed date whole.

    A tier a rerun no longer produces disappears with the rest of its date.
    """
    d = start
    while d <= end:
        partition_overwrite(ranked_recommendations(spark, tables, d, d), out_path, ["dt", "priority"], replace_whole={"dt": d})
        d = shift_date(d, 1)


# --- reference SQL (DuckDB dialect) for the default batch, used by the tests --------

CATALOG_ITEM_SETS_SQL = """
WITH cur AS (SELECT * FROM spu_snapshots WHERE dt = '2025-06-30'),
prev AS (SELECT * FROM spu_snapshots WHERE dt = '2025-06-29')
SELECT DISTINCT set_kind, set_key, spu_id FROM (
    SELECT 'category' AS set_kind, unnest(string_split(cate_name_list, ',')) AS set_key, spu_id
    FROM cur WHERE cate_name_list IS NOT NULL
    UNION ALL
    SELECT 'brand', CAST(brand_id AS VARCHAR), spu_id
    FROM cur WHERE spu_status = 1 AND is_deleted = '0' AND brand_id IS NOT NULL
    UNION ALL
    SELECT 'level', unnest(string_split(support_buy_user_levels, ',')), spu_id
    FROM cur WHERE spu_status = 1 AND is_deleted = '0' AND is_allow_buy = 1 AND support_buy_user_levels IS NOT NULL
    UNION ALL
    SELECT CASE WHEN is_hot_goods = 1 THEN 'hot' ELSE 'normal' END, '', spu_id
    FROM prev WHERE spu_status = 1 AND is_deleted = '0' AND is_hot_goods IN (0, 1)
) s
"""

ORDER_ITEM_DETAIL_SQL = """
WITH t AS (SELECT DISTINCT * FROM spu_trades WHERE dt = '2025-06-30' AND id_code IS NOT NULL),
v AS (
    SELECT *, CAST(strptime(order_paid_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS paid_date FROM t
    WHERE order_paid_at IS NOT NULL AND order_closed_at IS NULL AND is_valid_order = 1 AND order_status BETWEEN 1 AND 4
),
a AS (SELECT *, CAST(DATE '2025-06-30' - paid_date AS INTEGER) AS age_days FROM v)
SELECT id, id_code, trade_kind, spu_id, count_coll AS qty, paid_date, age_days FROM a
WHERE trade_kind = 'single' AND coalesce(p_spu_id, 0) = 0 AND age_days BETWEEN 0 AND 30
UNION ALL
SELECT id, id_code, trade_kind, p_spu_id, p_goods_cnt, paid_date, age_days FROM a
WHERE trade_kind = 'bundle' AND is_zero_order = 0 AND age_days BETWEEN 0 AND 365
"""

BEHAVIOR_ITEM_SETS_SQL = f"""
WITH o AS ({ORDER_ITEM_DETAIL_SQL}),
p AS (
    SELECT id_code, spu_id, bool_or(age_days BETWEEN 0 AND 30) AS recent, bool_or(age_days BETWEEN 30 AND 365) AS older
    FROM o WHERE spu_id IS NOT NULL GROUP BY id_code, spu_id
),
c AS (
    SELECT DISTINCT id_code, spu_id FROM spu_trades
    WHERE dt = '2025-06-30' AND trade_kind = 'cart' AND add_cart_type = 1 AND id_code IS NOT NULL AND spu_id IS NOT NULL
      AND DATE '2025-06-30' - CAST(try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS DATE) BETWEEN 0 AND 10
)
SELECT coalesce(p.id_code, c.id_code) AS id_code, coalesce(p.spu_id, c.spu_id) AS spu_id,
       coalesce(p.recent, false) AS recent, coalesce(p.older, false) AS older, c.id_code IS NOT NULL AS cart
FROM p FULL JOIN c ON p.id_code = c.id_code AND p.spu_id = c.spu_id
"""

_PREF_MATCHES_SQL = f"""
WITH cat AS ({CATALOG_ITEM_SETS_SQL}), pr AS (SELECT * FROM member_preferences WHERE dt = '2025-06-30')
SELECT pr.id_code, cat.spu_id, pr.pref_type, pr.score
FROM pr JOIN cat ON pr.pref_type = 'category' AND cat.set_kind = 'category' AND cat.set_key = pr.cate_name
UNION ALL
SELECT pr.id_code, cat.spu_id, pr.pref_type, pr.score
FROM pr JOIN cat ON pr.pref_type = 'brand' AND cat.set_kind = 'brand' AND cat.set_key = CAST(pr.brand_id AS VARCHAR)
"""

PREFERENCE_ITEM_SCORES_SQL = f"""
SELECT id_code, spu_id, pref_type, sum(coalesce(score, 0)) AS score
FROM ({_PREF_MATCHES_SQL}) m GROUP BY id_code, spu_id, pref_type
"""

COMBINED_ITEM_SCORES_SQL = f"""
SELECT id_code, spu_id, sum(coalesce(score, 0)) AS score
FROM ({_PREF_MATCHES_SQL}) m GROUP BY id_code, spu_id
"""

MEMBER_PREFERENCE_LISTS_SQL = """
WITH k AS (
    SELECT id_code, pref_type, CASE pref_type WHEN 'category' THEN cate_name WHEN 'brand' THEN CAST(brand_id AS VARCHAR) END AS key, score
    FROM member_preferences WHERE dt = '2025-06-30'
)
SELECT id_code, pref_type, list(struct_pack(key := key, score := score) ORDER BY key, score NULLS FIRST) AS prefs
FROM k WHERE key IS NOT NULL GROUP BY id_code, pref_type
"""

RECOMMENDATION_TIERS_SQL = f"""
WITH cat AS ({CATALOG_ITEM_SETS_SQL}),
pr AS (SELECT * FROM member_preferences WHERE dt = '2025-06-30'),
mem AS (SELECT DISTINCT id_code FROM pr),
C AS (SELECT DISTINCT pr.id_code, cat.spu_id FROM pr JOIN cat ON pr.pref_type = 'category' AND cat.set_kind = 'category' AND cat.set_key = pr.cate_name),
B AS (SELECT DISTINCT pr.id_code, cat.spu_id FROM pr JOIN cat ON pr.pref_type = 'brand' AND cat.set_kind = 'brand' AND cat.set_key = CAST(pr.brand_id AS VARCHAR)),
lv AS (SELECT DISTINCT id_code, CAST(brand_provider_level AS VARCHAR) AS lvl FROM member_profile WHERE dt = '2025-06-30' AND brand_provider_level IS NOT NULL),
L AS (SELECT DISTINCT lv.id_code, cat.spu_id FROM lv JOIN cat ON cat.set_kind = 'level' AND cat.set_key = lv.lvl),
H AS (SELECT spu_id FROM cat WHERE set_kind = 'hot'),
N AS (SELECT spu_id FROM cat WHERE set_kind = 'normal'),
beh AS ({BEHAVIOR_ITEM_SETS_SQL}),
K AS (SELECT id_code, spu_id FROM beh WHERE cart),
R AS (SELECT id_code, spu_id FROM beh WHERE recent),
Y AS (SELECT id_code, spu_id FROM beh WHERE older AND id_code IN (SELECT id_code FROM mem)),
P0 AS (SELECT * FROM B INTERSECT SELECT * FROM C INTERSECT SELECT * FROM K),
P1 AS ((SELECT * FROM B INTERSECT SELECT * FROM C) EXCEPT SELECT * FROM K),
P2 AS (SELECT * FROM C WHERE spu_id IN (SELECT spu_id FROM H) EXCEPT SELECT * FROM B),
P3 AS (SELECT * FROM B WHERE spu_id IN (SELECT spu_id FROM H) EXCEPT SELECT * FROM C),
P4 AS (SELECT * FROM C WHERE spu_id IN (SELECT spu_id FROM N) EXCEPT SELECT * FROM B),
P5 AS (SELECT * FROM B WHERE spu_id IN (SELECT spu_id FROM N) EXCEPT SELECT * FROM C),
P6 AS (SELECT * FROM Y EXCEPT SELECT * FROM B EXCEPT SELECT * FROM C),
allp AS (
    SELECT 'P0' AS priority, * FROM P0 UNION ALL SELECT 'P1', * FROM P1 UNION ALL SELECT 'P2', * FROM P2
    UNION ALL SELECT 'P3', * FROM P3 UNION ALL SELECT 'P4', * FROM P4 UNION ALL SELECT 'P5', * FROM P5
    UNION ALL SELECT 'P6', * FROM P6
),
kept AS (
    SELECT a.* FROM allp a
    WHERE (a.id_code, a.spu_id) NOT IN (SELECT (id_code, spu_id) FROM R)
      AND (a.id_code, a.spu_id) IN (SELECT (id_code, spu_id) FROM L)
),
sc AS ({COMBINED_ITEM_SCORES_SQL})
SELECT k.id_code, k.spu_id, k.priority, coalesce(sc.score, 0) AS score, k.spu_id IN (SELECT spu_id FROM H) AS is_hot
FROM kept k LEFT JOIN sc ON sc.id_code = k.id_code AND sc.spu_id = k.spu_id
"""

RECOMMEND_ITEMS_SQL = f"""
WITH t AS ({RECOMMENDATION_TIERS_SQL}),
nm AS (SELECT DISTINCT spu_id, spu_name FROM spu_snapshots WHERE dt = '2025-06-30')
SELECT t.id_code, t.id_code - 200000 AS user_id, t.spu_id, nm.spu_name,
       CAST(row_number() OVER (PARTITION BY t.id_code, t.priority ORDER BY t.score DESC, t.is_hot DESC, t.spu_id) AS INTEGER) AS rank_no,
       t.score, '2025-06-30' AS dt, t.priority
FROM t LEFT JOIN nm ON nm.spu_id = t.spu_id
"""

RECOMMENDATION_TIER_COUNTS_SQL = f"""
SELECT priority, count(*) AS recommendations, count(DISTINCT id_code) AS members, count(DISTINCT spu_id) AS items
FROM ({RECOMMEND_ITEMS_SQL}) r GROUP BY priority
"""

RECOMMENDATION_BACKFILL_COUNTS_SQL = f"""
SELECT dt, priority, count(*) AS recommendations, count(DISTINCT id_code) AS members, count(DISTINCT spu_id) AS items
FROM ({RECOMMEND_ITEMS_SQL}) r GROUP BY dt, priority
"""

ITEM_RECOMMENDATION_REACH_SQL = f"""
SELECT spu_id, priority, count(DISTINCT id_code) AS members, count(*) FILTER (WHERE rank_no = 1) AS top_ranked, sum(score) AS total_score
FROM ({RECOMMEND_ITEMS_SQL}) r GROUP BY spu_id, priority
"""

RECOMMEND_BACKTEST_SQL = f"""
WITH r AS ({RECOMMEND_ITEMS_SQL.replace("DATE '2025-06-30'", "DATE '2025-05-31'")}),
bought AS (SELECT DISTINCT id_code, spu_id FROM ({ORDER_ITEM_DETAIL_SQL}) o WHERE paid_date > DATE '2025-05-31')
SELECT r.priority, count(*) AS recommendations, count(b.spu_id) AS hits, count(DISTINCT r.id_code) AS members,
       count(DISTINCT b.id_code) AS members_hit, count(b.spu_id) / count(*) AS hit_rate,
       avg(r.rank_no) FILTER (WHERE b.spu_id IS NOT NULL) AS mean_hit_rank
FROM r LEFT JOIN bought b ON b.id_code = r.id_code AND b.spu_id = r.spu_id GROUP BY r.priority
"""
