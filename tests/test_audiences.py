"""Audience jobs against a brute-force model built with Python sets from a plain decoder."""

import itertools

import pyarrow.parquet as pq
import pytest

from cohortkit.plans import audiences as A
from plain_decoder import members
from plain_encoder import encoded

DT = "2025-06-30"


def _rows(tables):
    t = pq.read_table(f"{tables}/audience_sets.parquet").to_pylist()
    return [r for r in t if r["dt"] == DT]


def _kept(rows):
    rule = [r for r in rows if r["group_source"] == "rule" and r["group_id"].isdigit() and int(r["group_id"]) < 100000]
    latest = {}
    for r in rows:
        if r["group_source"] != "manual":
            continue
        key = (r["create_time"], r["group_name"], r["id_codes"] is not None, r["id_codes"] or b"")
        if r["group_id"] not in latest or key > latest[r["group_id"]][0]:
            latest[r["group_id"]] = (key, r)
    return rule + [v[1] for v in latest.values()]


def _ids(r):
    return members(r["id_codes"]) if r["id_codes"] else []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_membership_and_sizes(spark, request, folder):
    tables = request.getfixturevalue(folder)
    kept = _kept(_rows(tables))
    want = sorted((r["group_id"], r["group_name"], i) for r in kept for i in _ids(r))
    got = sorted(tuple(r) for r in A.audience_membership(spark, tables).collect())
    assert got == want
    sizes = {r.group_id: (r.members, r.member_rows) for r in A.current_audience_sizes(spark, tables).collect()}
    groups = {}
    for r in kept:
        groups.setdefault(r["group_id"], []).append(_ids(r))
    assert sizes == {g: (len(set(itertools.chain(*v))), sum(len(x) for x in v)) for g, v in groups.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_overlap_and_delta(spark, request, folder):
    tables = request.getfixturevalue(folder)
    kept = _kept(_rows(tables))
    sets = {}
    for r in kept:
        sets.setdefault(r["group_id"], set()).update(_ids(r))
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both:
            want[(a, b)] = (both, len(sets[a] - sets[b]), len(sets[b] - sets[a]))
    got = {(r.group_a, r.group_b): (r.both, r.only_a, r.only_b) for r in A.audience_overlap_matrix(spark, tables).collect()}
    assert got == want
    approx = {(r.group_a, r.group_b): r.jaccard for r in A.approx_audience_overlap(spark, tables).collect()}
    for (a, b) in want:
        exact = want[(a, b)][0] / len(sets[a] | sets[b])
        if exact >= 0.1:
            assert abs(approx[(a, b)] - exact) <= 0.2 * exact
    versions = {}
    for r in _rows(tables):
        if r["group_source"] == "manual":
            versions.setdefault(r["group_id"], []).append(r)
    delta = sorted(tuple(r) for r in A.audience_version_delta(spark, tables).collect())
    expect = []
    for g, vs in versions.items():
        vs.sort(key=lambda r: (r["create_time"], r["group_name"], r["id_codes"] is not None, r["id_codes"] or b""), reverse=True)
        new = set(_ids(vs[0]))
        old = set(_ids(vs[1])) if len(vs) > 1 else set()
        expect += [(g, i, "added") for i in new - old] + [(g, i, "removed") for i in old - new]
    assert delta == sorted(expect)


def test_complement_counts(spark, sf001):
    kept = _kept(_rows(sf001))
    universe = {r["id_code"] for r in pq.read_table(f"{sf001}/member_profile.parquet").to_pylist() if r["dt"] == DT}
    sets = {}
    for r in kept:
        sets.setdefault(r["group_id"], set()).update(_ids(r))
    got = {r.group_id: (r.outside, int(r.outside_id_sum)) for r in A.audience_complement_counts(spark, sf001).collect()}
    assert got == {g: (len(universe - s), sum(universe - s)) for g, s in sets.items()}


def test_manual_tie_goes_to_greatest_name_then_bytes(spark, tmp_path):
    import datetime

    t = datetime.datetime(2025, 6, 1)
    # Made-up audience rows: two versions at the same time, then two with the same name.
    rows = [
        ("100500", "b list", "manual", t, bytearray(b"\x00\x01\x05\x00\x00\x00"), DT),
        ("100500", "a list", "manual", t, bytearray(b"\x00\x01\x07\x00\x00\x00"), DT),
        ("100600", "same", "manual", t, bytearray(b"\x00\x01\x09\x00\x00\x00"), DT),
        ("100600", "same", "manual", t, bytearray(b"\x00\x01\x0a\x00\x00\x00"), DT),
        ("100600", "same", "manual", t, None, DT),
        ("100700", "same", "manual", t, bytearray(b"\x00\x01\x7f\x00\x00\x00"), DT),
        ("100700", "same", "manual", t, bytearray(b"\x00\x01\x80\x00\x00\x00"), DT),
        ("99999", "rule", "rule", t, bytearray(b"\x00\x01\x01\x00\x00\x00"), DT),
        ("100000", "rule", "rule", t, bytearray(b"\x00\x01\x02\x00\x00\x00"), DT),
    ]
    schema = "group_id string, group_name string, group_source string, create_time timestamp_ntz, id_codes binary, dt string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "audience_sets.parquet"))
    got = sorted(tuple(r) for r in A.audience_membership(spark, str(tmp_path)).collect())
    assert got == [("100500", "b list", 5), ("100600", "same", 10), ("100700", "same", 128), ("99999", "rule", 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_departed_members_are_erased(spark, request, folder, tmp_path):
    tables = request.getfixturevalue(folder)
    profiled = {(r["id_code"], r["dt"]) for r in pq.read_table(f"{tables}/member_profile.parquet").to_pylist()}
    gone = {i for i, dt in profiled if dt == "2025-06-29"} - {i for i, dt in profiled if dt == DT}
    want = []
    for r in _rows(tables):
        left = set(_ids(r)) & gone
        data = encoded(set(_ids(r)) - gone) if left else r["id_codes"]
        want.append((r["group_id"], r["group_name"], r["group_source"], r["create_time"], data, len(left)))
    rows = A.erase_departed_members(spark, tables).collect()
    got = [(*tuple(r)[:4], None if r.id_codes is None else bytes(r.id_codes), r.removed) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_erasing_rewrites_the_table_it_reads(spark, tmp_path):
    import datetime

    # Made-up members: 7 left, so one set shrinks and another becomes empty.
    profile = [(7, "2025-06-29"), (8, "2025-06-29"), (8, DT)]
    spark.createDataFrame(profile, "id_code long, dt string").write.parquet(str(tmp_path / "member_profile.parquet"))
    made = datetime.datetime(2025, 6, 1)
    rows = [(g, g, "manual", made, data and bytearray(data), DT) for g, data in (("1", encoded([7, 8])), ("2", encoded([7])), ("3", None))]
    schema = "group_id string, group_name string, group_source string, create_time timestamp_ntz, id_codes binary, dt string"
    table = str(tmp_path / "audience_sets")
    spark.createDataFrame(rows, schema).write.partitionBy("dt").parquet(table)
    A.run_erase_departed_members(spark, str(tmp_path), DT, table)
    kept = {r.group_id: r.id_codes and bytes(r.id_codes) for r in spark.read.parquet(table).collect()}
    assert kept == {"1": encoded([8]), "2": encoded([]), "3": None}


def test_corrupt_sets_fail_even_if_nobody_left(spark, tmp_path):
    import datetime

    spark.createDataFrame([(8, "2025-06-29"), (8, DT)], "id_code long, dt string").write.parquet(str(tmp_path / "member_profile.parquet"))
    # Made-up set bytes with a flag that doesn't exist.
    rows = [("1", "a", "manual", datetime.datetime(2025, 6, 1), bytearray(b"\x07\x01"), DT)]
    schema = "group_id string, group_name string, group_source string, create_time timestamp_ntz, id_codes binary, dt string"
    table = str(tmp_path / "audience_sets")
    spark.createDataFrame(rows, schema).write.partitionBy("dt").parquet(table)
    with pytest.raises(Exception, match="flag"):
        A.run_erase_departed_members(spark, str(tmp_path), DT, table)
    assert bytes(spark.read.parquet(table).first().id_codes) == b"\x07\x01"
