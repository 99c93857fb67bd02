"""Encoded label rows decode to exactly the members DuckDB finds; grains, layouts and edge rows."""

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.labels import label_index_by_dims, label_index_by_grains
from cohortkit.operators.sets import bitmap_explode
from cohortkit.plans import label_index as L
from helpers import duckdb_rows
from plain_decoder import members_b64

PROFILE_SETS_SQL = """
WITH p AS (SELECT * FROM member_profile WHERE dt = '2025-06-30')
SELECT label_name, label_value, list(DISTINCT id_code ORDER BY id_code) FROM (
    SELECT 'user_level' AS label_name, CAST(user_level AS VARCHAR) AS label_value, id_code FROM p
    UNION ALL SELECT 'user_city', CAST(user_city AS VARCHAR), id_code FROM p
    UNION ALL SELECT 'v_value', CAST(v_value AS VARCHAR), id_code FROM p
    UNION ALL SELECT 'user_life_cycle', user_life_cycle, id_code FROM p
) u WHERE label_value IS NOT NULL GROUP BY ALL
"""

PRODUCT_SETS_SQL = """
WITH p AS (SELECT * FROM member_product_profile WHERE dt = '2025-06-30' AND product_name IS NOT NULL)
SELECT product_name, label_name, label_value, list(DISTINCT id_code ORDER BY id_code) FROM (
    SELECT product_name, 'order_cnt_band' AS label_name, order_cnt_band AS label_value, id_code FROM p
    UNION ALL SELECT product_name, 'spend_band', spend_band, id_code FROM p
    UNION ALL SELECT product_name, 'is_repurchase', CAST(is_repurchase AS VARCHAR), id_code FROM p
) u WHERE label_value IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_user_grain_sets_decode_to_duckdb_members(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = L.publish_label_index(spark, tables).collect()
    got = {(r.label_name, r.label_value): members_b64(r.id_codes) for r in rows}
    assert all(r.label_id == r.label_name and r.parted == "2025-06-30-23" for r in rows)
    for name, value, ids in duckdb_rows(tables, PROFILE_SETS_SQL):
        assert got[(name, value)] == list(ids)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_product_grain_sets_decode_to_duckdb_members(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = L.publish_label_index_product(spark, tables).collect()
    got = {(r.product, r.label_name, r.label_value): members_b64(r.id_codes) for r in rows}
    want = {(p, n, v): list(ids) for p, n, v, ids in duckdb_rows(tables, PRODUCT_SETS_SQL)}
    assert got == want


def test_warehouse_rows_and_exchange_copy_sets(spark, sf001):
    stored = L.persist_label_index(spark, sf001)
    assert {r.dt for r in stored.select("dt").distinct().collect()} == {"2025-07-01"}
    served = L.exchange_label_index(stored, "user", {"dt": "2025-07-01", "update_strategy": "day"}, "20250701013000")
    a = {(r.label_name, r.label_value): r.rbm_base64_string for r in stored.collect()}
    b = {(r.label_name, r.label_value): r.id_codes for r in served.collect()}
    assert a == b
    assert {r.parted for r in served.select("parted").distinct().collect()} == {"2025-07-01-00"}
    assert served.columns == ["label_value", "label_id", "label_name", "id_codes", "parted"]
    assert L.exchange_label_index(stored, "user", {"dt": "2025-06-30"}, "20250701013000").count() == 0


def test_edge_rows(spark):
    # Made-up profile rows: NULL value, NULL dimension, empty string, a comma, repeated rows.
    rows = [
        (1, "a", "x,y"), (2, "a", ""), (3, None, "x,y"), (4, "b", None), (1, "a", "x,y"), (5, "a", "X,Y"),
    ]
    df = spark.createDataFrame(rows, "id_code long, dim string, lab string")
    sets = label_index_by_dims(df, "id_code", ["dim"], ["lab"])
    got = sorted((r.dim, r.label_value, r.id_code) for r in bitmap_explode(sets).collect())
    assert got == [("a", "", 2), ("a", "X,Y", 5), ("a", "x,y", 1)]
    grains = bitmap_explode(label_index_by_grains(df, "id_code", {"by dim": ["dim"], "all": []}, ["lab"])).collect()
    assert sorted((r.dims[0], r.label_value, r.id_code) for r in grains if r.grain == "by dim") == got
    assert sorted((r.label_value, r.id_code) for r in grains if r.grain == "all") == [("", 2), ("X,Y", 5), ("x,y", 1), ("x,y", 3)]


def test_many_labels_have_no_column_cap(spark):
    cols = [f"l{i}" for i in range(70)]
    df = spark.range(0, 50).select(F.col("id").alias("id_code"), *[(F.col("id") % (i + 2)).alias(c) for i, c in enumerate(cols)])
    sets = label_index_by_dims(df, "id_code", [], cols)
    assert sets.select("label_name").distinct().count() == 70


def test_dt_filter_reaches_the_scan(spark, sf001):
    plan = L.publish_label_index(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "PushedFilters" in line or "Scan parquet" in line]
    assert any("EqualTo(dt,2025-06-30)" in line for line in scan)


GRAIN_DIMS = {
    "publish_label_index_category": (["cate_name"], ["preference"]),
    "publish_label_index_brand": (["CAST(brand_id AS VARCHAR)"], ["brand"]),
    "publish_label_index_cycle": (["cycle"], ["period"]),
    "publish_label_index_brand_cycle": (["CAST(brand_id AS VARCHAR)", "cycle"], ["brand", "period"]),
}


@pytest.mark.parametrize("query", sorted(GRAIN_DIMS))
def test_dimension_grains_decode_to_duckdb_members(spark, odd, query):
    dims, names = GRAIN_DIMS[query]
    d = ", ".join(f"{e} AS d{i}" for i, e in enumerate(dims))
    keep = " AND ".join(f"{e} IS NOT NULL" for e in dims)
    sql = f"""
    WITH p AS (SELECT {d}, id_code, order_cnt_band, spend_band, CAST(is_repurchase AS VARCHAR) AS is_repurchase
               FROM member_product_profile WHERE dt = '2025-06-30' AND {keep})
    SELECT * FROM (
        SELECT {", ".join(f"d{i}" for i in range(len(dims)))}, 'order_cnt_band' AS n, order_cnt_band AS v, list(DISTINCT id_code ORDER BY id_code) FROM p WHERE order_cnt_band IS NOT NULL GROUP BY ALL
        UNION ALL SELECT {", ".join(f"d{i}" for i in range(len(dims)))}, 'spend_band', spend_band, list(DISTINCT id_code ORDER BY id_code) FROM p WHERE spend_band IS NOT NULL GROUP BY ALL
        UNION ALL SELECT {", ".join(f"d{i}" for i in range(len(dims)))}, 'is_repurchase', is_repurchase, list(DISTINCT id_code ORDER BY id_code) FROM p WHERE is_repurchase IS NOT NULL GROUP BY ALL
    )
    """
    want = {tuple(r[:-1]): list(r[-1]) for r in duckdb_rows(odd, sql)}
    rows = getattr(L, query)(spark, odd).collect()
    got = {tuple(r[c] for c in names) + (r.label_name, r.label_value): members_b64(r.id_codes) for r in rows}
    assert got == want


def test_rows_are_dealt_before_they_multiply(spark):
    """Input in a single file still spreads over all tasks before each row becomes one per label and grain."""
    df = spark.createDataFrame([(i, "d", "v") for i in range(6400)], "id_code long, dim string, lab string").coalesce(1)
    sets = label_index_by_grains(df, "id_code", {"by dim": ["dim"], "all": []}, ["lab"])
    plan = sets._jdf.queryExecution().executedPlan().toString()
    first = plan.rsplit("Expand", 1)[1]
    assert "Exchange hashpartitioning" in first and "REPARTITION_BY_NUM" in first
    assert bitmap_explode(sets).count() == 2 * 6400
