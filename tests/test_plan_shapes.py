"""Plan shapes that matter at scale: no global windows, no cartesian products, no row-at-a-time Python."""

import re

import pytest

from cohortkit.plans import audiences, label_index, profile, recommend, settlement, tags

QUERIES = [
    label_index.label_value_counts, label_index.publish_label_index, label_index.publish_label_index_product,
    tags.tag_unused_coupon, tags.publish_tag_batch, tags.tag_top_sellers, tags.coupon_holder_counts,
    tags.product_purchase_tag, settlement.seller_net_sales, settlement.approx_top_sellers,
    recommend.recommend_items, audiences.audience_membership, audiences.audience_overlap_matrix,
    audiences.approx_audience_overlap, profile.label_index_diff, profile.member_label_card,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_shape(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    for spec in re.findall(r"Window \[[^\]]*\], \[([^\]]*)\]", plan):
        assert spec.strip(), "window without a partition key"


def test_ranked_recommendations_stay_with_their_members(spark, sf001):
    """With a catalogue too large to broadcast, nothing is joined after the ranking and trades are scanned once."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        query = recommend.recommend_items(spark, sf001)._jdf.queryExecution()
        plan, tables = query.executedPlan().toString(), query.optimizedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    ranked, evidence = re.split(r"Window \[", plan, maxsplit=1)
    assert "Join" not in ranked and "Exchange" not in ranked
    between = evidence.split("Union")[0]
    assert "Join" not in between
    assert len(re.findall(r"Relation \[.*trade_kind", tables)) == 1


@pytest.mark.parametrize("query", [recommend.preference_item_scores, recommend.combined_item_scores], ids=["by type", "combined"])
def test_scored_items_are_neither_shuffled_nor_aggregated(spark, sf001, query):
    """Members by items are by far the most rows: nothing but a filter and a projection follows the join that makes them."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    after = re.split("SortMergeJoin|ShuffledHashJoin", plan, maxsplit=1)[0]
    assert "Exchange" not in after and "Aggregate" not in after


@pytest.mark.parametrize("query", [recommend.recommend_items, recommend.recommendation_tiers, recommend.recommend_backfill])
def test_recommended_items_are_neither_shuffled_nor_sorted(spark, sf001, query):
    """Members by items are by far the most rows: the step that makes them comes last."""
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    after = plan.split("MapInArrow")[0]
    assert not re.search("Exchange|Sort|Aggregate|Window|Join", after)


def test_complements_are_not_shuffled(spark, sf001):
    """Products times members are by far the most bytes: the step that encodes them comes last."""
    plan = tags.product_purchase_tag(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    steps = [(len(m[1]), m[2]) for m in re.finditer(r"^([ :+-]*)([A-Z]\w+)", plan, re.M)]
    depth, above = next((depth, steps[:i]) for i, (depth, name) in enumerate(steps) if name == "MapInArrow")
    after = set()
    for outer, name in reversed(above):
        if outer < depth:
            depth = outer
            after.add(name)
    assert after <= {"AdaptiveSparkPlan", "Union", "Project"}
