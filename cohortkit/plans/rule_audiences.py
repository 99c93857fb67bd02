"""Audiences defined by rules on profile labels and rule tags."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_BATCH_DATE, DEFAULT_BATCH_HOUR
from cohortkit.functions.columns import hour_cutoff
from cohortkit.functions.setcodec import EMPTY_SERVING, encode_sets
from cohortkit.operators.sets import BITS, WORD
from cohortkit.plans.audiences import audience_rows
from cohortkit.plans.label_index import PROFILE_LABELS, PROFILE_TABLE, snapshot_index_sets
from cohortkit.plans.tags import batch_tag_sets
from cohortkit.sources.sinks import partition_overwrite
from cohortkit.streaming.common import new_run_folder

#: A label with one of its values, or with None for any of them.
Term = tuple[str, str | None]


@dataclass(frozen=True)
class Rule:
    """An audience: the members found in every ``include`` term and in no ``exclude`` term."""

    group_id: str
    group_name: str
    include: Sequence[Term]
    exclude: Sequence[Term] = ()


CAMPAIGN_RULES = (
    Rule("99001", "coupon reminder", [("unused_coupon", None)], [("user_life_cycle", "lost")]),
    Rule("99002", "draw reminder", [("qualified_not_draw", None)], [("drawed_user", None)]),
    Rule(
        "99003", "seller training", [("top_10000_money_out_seller_p1y", "1"), ("course_is_not_completed", None)],
        [("package_is_completed", None)],
    ),
)


def rule_sets(labels: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Set table ``(group_id, word, bits)`` of the members that each rule selects.

    ``labels`` is a set table keyed by ``label_name`` and ``label_value``. Each of
    its rows meets the terms that name it, then one aggregation per rule and word
    unites the values of every term and combines the terms bit by bit.
    """
    spark = labels.sparkSession
    if any(not rule.include for rule in rules) or len({rule.group_id for rule in rules}) < len(rules):
        raise ValueError("a rule needs an include term and a group_id of its own")
    terms = [
        (rule.group_id, place, len(rule.include), label, value)
        for rule in rules for place, (label, value) in enumerate([*rule.include, *rule.exclude])
    ]
    schema = "group_id string, place int, includes int, label_name string, wanted string"
    # The rules are written by people, so their terms are few.
    named = labels.join(F.broadcast(spark.createDataFrame(terms, schema)), "label_name")
    named = named.where("wanted is null or wanted = label_value")
    none = F.lit(0).cast("long")
    places = range(max((place for _, place, *_ in terms), default=-1) + 1)
    united = named.groupBy("group_id", "includes", WORD).agg(
        *(F.coalesce(F.bit_or(F.when(F.col("place") == i, F.col(BITS))), none).alias(f"term_{i}") for i in places)
    )
    selected = F.lit(-1).cast("long")
    for i in places:
        found = F.col(f"term_{i}")
        selected = selected.bitwiseAND(F.when(F.col("includes") > i, found).otherwise(F.bitwise_not(found)))
    return united.select("group_id", WORD, selected.alias(BITS)).where(F.col(BITS) != 0)


def refresh_rule_audiences(
    spark: SparkSession, tables: str | None, dt: str = DEFAULT_BATCH_DATE, hour: str = DEFAULT_BATCH_HOUR,
    rules: Sequence[Rule] = CAMPAIGN_RULES,
) -> DataFrame:
    """Size and encoded member set of each rule audience, from the labels and tags of one batch; empty ones included."""
    keys = ["label_name", "label_value", WORD, BITS]
    labels = snapshot_index_sets(spark, tables, PROFILE_TABLE, PROFILE_LABELS, dt, "user").select(*keys)
    sets = encode_sets(rule_sets(labels.unionByName(batch_tag_sets(spark, tables, dt, hour).select(*keys)), rules), ["group_id"])
    names = spark.createDataFrame([(rule.group_id, rule.group_name) for rule in rules], "group_id string, group_name string")
    return names.join(sets, "group_id", "left").select(
        "group_id", "group_name", F.coalesce("members", F.lit(0).cast("long")).alias("members"),
        F.coalesce("serving", F.lit(EMPTY_SERVING)).alias("id_codes"),
    )


def run_refresh_rule_audiences(
    spark: SparkSession, tables: str | None, dt: str, hour: str, out: str, rules: Sequence[Rule] = CAMPAIGN_RULES
) -> None:
    """Stores the sets as rule audiences of ``dt`` in ``out``, a folder partitioned by ``dt`` or a catalog table.

    Earlier sets of the same groups are replaced, all other audiences of
    ``tables`` are kept. ``out`` may be the table that is read: the rows are
    written to the shared checkpoint folder first.
    """
    created = F.lit(hour_cutoff(dt, hour)).cast("timestamp_ntz").alias("create_time")
    fresh = refresh_rule_audiences(spark, tables, dt, hour, rules).select(
        "group_id", "group_name", F.lit("rule").alias("group_source"), created, "id_codes"
    )
    replaced = (F.col("group_source") == "rule") & F.col("group_id").isin([rule.group_id for rule in rules])
    rows = audience_rows(spark, tables, dt).where(~replaced).unionByName(fresh).withColumn("dt", F.lit(dt))
    staged = new_run_folder(spark, "rule-audiences")
    rows.write.parquet(staged)
    partition_overwrite(spark.read.schema(rows.schema).parquet(staged), out, ["dt"])
