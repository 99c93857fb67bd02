"""Jobs that publish to a database, with the JDBC writer replaced by a recorder (no database runs here)."""

import pytest

import duckdb

from cohortkit.plans import dictionary, label_index, tags
from cohortkit.sources import jdbc
from cohortkit.sources.jdbc import JdbcTarget, range_predicates, range_scan_queries

# Made-up connection details for the test; nothing connects to them.
TARGET = JdbcTarget("jdbc:example://serving/profile", {"user": "writer"})


class Recorder:
    def __init__(self):
        self.calls = []

    def __call__(self, df, target, table, batch_size=2000, writers=None, create_column_types=None):
        self.calls.append((table, batch_size, writers, sorted(map(tuple, df.collect()))))


def test_target_options_carry_batch_and_writers():
    opts = TARGET.options(dbtable="t", batchsize=2000, numPartitions=20, isolationLevel="NONE", createTableColumnTypes=None)
    assert opts == {"url": "jdbc:example://serving/profile", "user": "writer", "dbtable": "t", "batchsize": "2000",
                    "numPartitions": "20", "isolationLevel": "NONE"}


def sliced_rows(con, table, key, slices):
    """The rows that each connection of a range scan reads, by the generated SQL."""
    borders, keyed = range_scan_queries(table, key, slices)
    found = [r[0] for r in con.execute(f"SELECT border FROM {borders}").fetchall()]
    return [con.execute(f"SELECT {key} FROM {keyed} WHERE {p}").fetchall() for p in range_predicates(found)]


def test_range_queries_accept_digit_keys_and_subqueries():
    con = duckdb.connect()
    con.execute("CREATE TABLE store AS SELECT '7' AS group_id UNION ALL SELECT '12' UNION ALL SELECT NULL")
    for table in ("store", "(SELECT * FROM store) s"):
        assert [sorted(rows, key=str) for rows in sliced_rows(con, table, "group_id", 2)] == [[("7",), (None,)], [("12",)]]
    assert len(sliced_rows(con, "(SELECT * FROM store WHERE group_id IS NULL) s", "group_id", 4)[0]) == 1


def test_slices_of_a_skewed_key_are_alike():
    con = duckdb.connect()
    # Most keys crowd at the start; a few lie very far away, and one repeats.
    con.execute("CREATE TABLE store AS SELECT range AS k FROM range(9000) UNION ALL SELECT range * 1000000007 FROM range(1000) UNION ALL SELECT 5000 FROM range(2000)")
    parts = sliced_rows(con, "store", "k", 40)
    assert sum(map(len, parts)) == 12000
    assert sorted(map(len, parts))[-2] <= 2 * 12000 / 40 and len(parts) > 30


def test_publish_appends_rows_and_reports_nulls(spark, sf001, monkeypatch):
    rec = Recorder()
    monkeypatch.setattr(label_index, "jdbc_append", rec)
    audit = label_index.run_publish(spark, sf001, "member_profile", label_index.PROFILE_LABELS, "2025-06-30", "user", TARGET, "user_labels")
    assert audit == {"label_value_nulls": 0, "label_id_nulls": 0, "label_name_nulls": 0, "id_codes_nulls": 0}
    (table, batch, writers, rows), = rec.calls
    assert (table, batch, writers) == ("user_labels", 2000, 20)
    assert rows == sorted(map(tuple, label_index.publish_label_index(spark, sf001).collect()))
    label_index.run_publish(spark, sf001, "member_profile", label_index.PROFILE_LABELS, "2025-06-30", "user", TARGET, "user_labels")
    assert rec.calls[1][3] == rows


def test_purchase_grains_from_one_scan(spark, sf001, monkeypatch):
    rec = Recorder()
    monkeypatch.setattr(label_index, "jdbc_append", rec)
    single = {
        "user&category": label_index.publish_label_index_category,
        "user&brand": label_index.publish_label_index_brand,
        "user&cycle": label_index.publish_label_index_cycle,
        "user&brand&cycle": label_index.publish_label_index_brand_cycle,
        "user&product": label_index.publish_label_index_product,
    }
    label_index.run_publish_purchase_indexes(spark, sf001, "2025-06-30", TARGET, {grain: f"{grain}_labels" for grain in single})
    assert len(rec.calls) == len(single)
    for (table, *_, rows), (grain, query) in zip(rec.calls, single.items()):
        assert table == f"{grain}_labels" and rows == sorted(map(tuple, query(spark, sf001).collect()))


def test_tag_and_product_publishing(spark, sf001, monkeypatch):
    rec = Recorder()
    monkeypatch.setattr(tags, "jdbc_append", rec)
    tags.run_publish_tag_batch(spark, sf001, "2025-06-30", "00", TARGET, "tag_labels")
    tags.run_product_purchase_tag(spark, sf001, "2025-06-30", TARGET, "product_labels")
    assert [c[:3] for c in rec.calls] == [("tag_labels", 100, 2), ("product_labels", 2_000_000, 800)]
    assert len(rec.calls[1][3]) == tags.product_purchase_tag(spark, sf001).count()


def test_dictionary_sync_appends_only_new_values(spark, sf001, monkeypatch):
    known = spark.read.parquet(f"{sf001}/value_dictionary.parquet").select("param_id", "param_value")
    rec = Recorder()
    monkeypatch.setattr(dictionary, "jdbc_scan", lambda spark_, target, table, predicate=None: known)
    monkeypatch.setattr(dictionary, "jdbc_append", rec)
    added = dictionary.run_sync(spark, sf001, "2025-06-30", TARGET, "value_dictionary", 1751245200000)
    want = sorted(map(tuple, dictionary.sync_value_dictionary(spark, sf001).collect()))
    assert added == len(want) and rec.calls[0][3] == want
    stored = known.unionByName(spark.createDataFrame([(r[0], r[1]) for r in want], "param_id int, param_value string"))
    monkeypatch.setattr(dictionary, "jdbc_scan", lambda spark_, target, table, predicate=None: stored)
    assert dictionary.run_sync(spark, sf001, "2025-06-30", TARGET, "value_dictionary", 1751245300000) == 0
    assert len(rec.calls) == 1


def test_membership_from_database_reads_both_tables(spark, sf001, monkeypatch, tmp_path):
    from cohortkit.plans import audiences

    stored = spark.read.parquet(f"{sf001}/audience_sets.parquet").where("dt = '2025-06-30'")
    tables = {
        "rule_store": stored.where("group_source = 'rule'").drop("group_source", "dt"),
        "manual_store": stored.where("group_source = 'manual'").drop("group_source", "dt"),
    }
    monkeypatch.setattr(
        audiences, "jdbc_range_scan",
        lambda spark_, target, query, key, slices=40: next(rows for name, rows in tables.items() if f"FROM {name}" in query),
    )
    out = str(tmp_path / "members")
    audiences.run_audience_membership_from_database(spark, TARGET, "rule_store", "manual_store", out)
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert got == sorted(map(tuple, audiences.audience_membership(spark, sf001).collect()))
