"""Purchase jobs against reference SQL and a plain count."""

import pyarrow.parquet as pq
import pytest

from cohortkit.plans import purchases
from cohortkit.plans.recommend import ORDER_ITEM_DETAIL_SQL
from cohortkit.sources.sinks import read_partitioned
from helpers import assert_same_rows, duckdb_rows
from plain_decoder import members
from test_audiences import DT, _kept, _rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_member_product_profile(spark, request, folder, tmp_path):
    tables = request.getfixturevalue(folder)
    found = purchases.build_member_product_profile(spark, tables)
    rows = assert_same_rows(found, tables, purchases.MEMBER_PRODUCT_PROFILE_SQL)
    out = str(tmp_path / "profile")
    for dt in (DT, "2025-06-29", DT):
        purchases.run_build_member_product_profile(spark, tables, dt, out)
    assert read_partitioned(spark, out, ["dt"]).where(f"dt = '{DT}'").count() == rows > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_purchase_conversion(spark, request, folder):
    tables = request.getfixturevalue(folder)
    sql = ORDER_ITEM_DETAIL_SQL.replace("BETWEEN 0 AND 30", ">= 0").replace("BETWEEN 0 AND 365", ">= 0")
    bought = dict(duckdb_rows(tables, f"SELECT id_code, max(paid_date) FROM ({sql}) GROUP BY 1"))
    universe = {r["id_code"] for r in pq.read_table(f"{tables}/member_profile.parquet").to_pylist() if r["dt"] == DT}
    groups = {}
    for r in _kept(_rows(tables)):
        made, ids = groups.setdefault(r["group_id"], ([], set()))
        made.append(r["create_time"].date())
        ids.update(members(r["id_codes"]) if r["id_codes"] else [])
    want = {}
    for group, (made, ids) in groups.items():
        buyers = {i for i, day in bought.items() if day >= max(made)}
        if ids:
            want[group] = (max(made), len(ids), len(ids & buyers), len(universe - ids), len((universe - ids) & buyers))
    rows = purchases.audience_purchase_conversion(spark, tables).collect()
    assert {r.group_id: tuple(r)[1:6] for r in rows} == want and len(rows) == len(want)
    for r in rows:
        assert r.rate == r.buyers / r.members
        assert r.outside_rate == (r.outside_buyers / r.outside if r.outside else None)
        assert r.lift == (pytest.approx(r.rate / r.outside_rate) if r.outside_rate else None)
