"""Encoded tag rows decode to the members DuckDB finds."""

import pytest

from cohortkit.plans import tags
from helpers import duckdb_rows
from plain_decoder import members_b64

PRODUCT_SQL = """
WITH live AS (SELECT DISTINCT spu_name AS product FROM spu_snapshots
              WHERE dt = '2025-06-30' AND is_deleted = '0' AND spu_status = 1 AND spu_name IS NOT NULL),
buyers AS (SELECT DISTINCT product_name AS product, id_code FROM member_product_profile
           WHERE dt = '2025-06-30' AND last_order_date_product IS NOT NULL AND id_code IS NOT NULL),
universe AS (SELECT DISTINCT id_code FROM member_profile WHERE dt = '2025-06-30')
SELECT l.product, '1' AS label_value, list(b.id_code ORDER BY b.id_code) FROM live l JOIN buyers b ON b.product = l.product GROUP BY l.product
UNION ALL
SELECT l.product, '0', coalesce((SELECT list(u.id_code ORDER BY u.id_code) FROM universe u
    WHERE u.id_code NOT IN (SELECT id_code FROM buyers b WHERE b.product = l.product)), []) FROM live l
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_product_purchase_tag_sets(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = tags.product_purchase_tag(spark, tables).collect()
    got = {(r.product, r.label_value): members_b64(r.id_codes) for r in rows}
    want = {(p, v): list(ids) for p, v, ids in duckdb_rows(tables, PRODUCT_SQL)}
    assert got == want
    assert {(r.label_id, r.label_name, r.parted) for r in rows} == {("is_unpurchased_product", "is_unpurchased_product", "2025-06-30-23")}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tag_batch_sets(spark, request, folder):
    tables = request.getfixturevalue(folder)
    sql = f"SELECT label_name, label_value, list(DISTINCT id_code ORDER BY id_code) FROM ({tags._ALL_TAG_MEMBERS_SQL}) t GROUP BY ALL"
    want = {(n, v): list(ids) for n, v, ids in duckdb_rows(tables, sql)}
    rows = tags.publish_tag_batch(spark, tables).collect()
    assert {(r.label_name, r.label_value): members_b64(r.id_codes) for r in rows} == want
    assert {r.parted for r in rows} == {"2025-06-30-00"}
    stored = tags.persist_tag_batch(spark, tables).collect()
    assert {(r.label_name, r.label_value): members_b64(r.rbm_base64_string) for r in stored} == want
    assert {(r.dt, r.update_strategy, r.source) for r in stored} == {("2025-06-30", "hour", "temp_tag")}
