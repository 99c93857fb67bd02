"""Queries against reference SQL written independently for DuckDB, on sf0.01 and on the odd tables."""

import os

import pytest

from cohortkit.plans import dictionary, label_index, periods, profile, recommend, settlement, sql_functions, tags
from helpers import assert_same_rows

HERE = os.path.dirname(os.path.abspath(__file__))
LABEL_VALUE_COUNTS_SQL = open(
    os.path.join(HERE, "..", "cohortkit", "plans", "label_value_counts.sql"), encoding="utf-8"
).read()

PAIRS = [
    (label_index.label_value_counts, LABEL_VALUE_COUNTS_SQL),
    (label_index.label_value_counts_by_dims, profile.LABEL_VALUE_COUNTS_BY_DIMS_SQL),
    (tags.tag_unused_coupon, tags.TAG_UNUSED_COUPON_SQL),
    (tags.tag_qualified_not_draw, tags.TAG_QUALIFIED_NOT_DRAW_SQL),
    (tags.tag_drawn_user, tags.TAG_DRAWN_USER_SQL),
    (tags.tag_course_completion, tags.TAG_COURSE_COMPLETION_SQL),
    (tags.tag_package_completion, tags.TAG_PACKAGE_COMPLETION_SQL),
    (tags.tag_top_sellers, tags.TAG_TOP_SELLERS_SQL),
    (tags.tag_member_counts, tags.TAG_MEMBER_COUNTS_SQL),
    (tags.course_completion_rates, tags.COURSE_COMPLETION_RATES_SQL),
    (tags.coupon_holder_counts, tags.COUPON_HOLDER_COUNTS_SQL),
    (tags.lottery_activity_funnel, tags.LOTTERY_ACTIVITY_FUNNEL_SQL),
    (settlement.ledger_closing_detail, settlement.LEDGER_CLOSING_DETAIL_SQL_OUT),
    (settlement.seller_net_sales, settlement.SELLER_NET_SALES_SQL),
    (settlement.seller_sales_by_ratio_type, settlement.SELLER_SALES_BY_RATIO_TYPE_SQL),
    (settlement.settlement_totals, settlement.SETTLEMENT_TOTALS_SQL),
    (periods.period_comparison, periods.PERIOD_COMPARISON_SQL),
    (recommend.catalog_item_sets, recommend.CATALOG_ITEM_SETS_SQL),
    (recommend.order_item_detail, recommend.ORDER_ITEM_DETAIL_SQL),
    (recommend.behavior_item_sets, recommend.BEHAVIOR_ITEM_SETS_SQL),
    (recommend.preference_item_scores, recommend.PREFERENCE_ITEM_SCORES_SQL),
    (recommend.combined_item_scores, recommend.COMBINED_ITEM_SCORES_SQL),
    (recommend.member_preference_lists, recommend.MEMBER_PREFERENCE_LISTS_SQL),
    (recommend.recommendation_tiers, recommend.RECOMMENDATION_TIERS_SQL),
    (recommend.recommend_items, recommend.RECOMMEND_ITEMS_SQL),
    (recommend.recommendation_tier_counts, recommend.RECOMMENDATION_TIER_COUNTS_SQL),
    (recommend.item_recommendation_reach, recommend.ITEM_RECOMMENDATION_REACH_SQL),
    (recommend.recommendation_backfill_counts, recommend.RECOMMENDATION_BACKFILL_COUNTS_SQL),
    (recommend.recommend_backtest, recommend.RECOMMEND_BACKTEST_SQL),
    (sql_functions.bitmap_sql, sql_functions.BITMAP_SQL_SQL),
    (settlement.seller_net_sales_history, settlement.SELLER_NET_SALES_HISTORY_SQL),
    (dictionary.sync_value_dictionary, dictionary.SYNC_VALUE_DICTIONARY_SQL),
    (dictionary.dictionary_new_value_counts, dictionary.DICTIONARY_NEW_VALUE_COUNTS_SQL),
    (profile.rule_audience_members, profile.RULE_AUDIENCE_MEMBERS_SQL),
    (profile.rule_audience_size, profile.RULE_AUDIENCE_SIZE_SQL),
    (profile.label_coverage_report, profile.LABEL_COVERAGE_REPORT_SQL),
    (profile.label_cooccurrence, profile.LABEL_COOCCURRENCE_SQL),
    (profile.label_index_diff, profile.LABEL_INDEX_DIFF_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, tables), tables, sql) >= 0
