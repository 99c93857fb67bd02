"""One batch loaded into catalog tables, and audiences built from rules."""

from __future__ import annotations

import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from cohortkit.operators.sets import bitmap_collect, bitmap_explode
from cohortkit.plans import audiences, label_index, recommend, rule_audiences, settlement, tags, warehouse
from cohortkit.plans.rule_audiences import Rule
from cohortkit.sources.sinks import write_table


@pytest.fixture()
def database(spark):
    name = f"batch_{random.getrandbits(40)}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def test_load_and_rerun(spark, sf0001, database):
    report = sorted(map(tuple, warehouse.load_warehouse_tables(spark, sf0001, database=database).collect()))
    want = [
        ("audience_membership", "", audiences.audience_membership(spark, sf0001).count()),
        ("label_index", "dt=2025-06-30/update_strategy=hour/source=temp_tag", tags.persist_tag_batch(spark, sf0001).count()),
        ("label_index", "dt=2025-07-01/update_strategy=day/source=member_profile", label_index.persist_label_index(spark, sf0001).count()),
        ("seller_net_sales", "dt=2025-06-30/hour=0", settlement.seller_net_sales(spark, sf0001).count()),
    ]
    for row in recommend.recommend_items(spark, sf0001).groupBy("priority").count().collect():
        want.append(("recommendations", f"dt=2025-06-30/priority={row.priority}", row["count"]))
    assert report == sorted(want)

    # Another date and hour stay; a tier that the batch no longer has goes; the membership table is replaced.
    tier = spark.table(f"{database}.recommendations").limit(1)
    write_table(tier.withColumns({"dt": F.lit("2025-06-30"), "priority": F.lit("P9")}), f"{database}.recommendations", ["dt", "priority"])
    write_table(tier.withColumns({"dt": F.lit("2025-06-29"), "priority": F.lit("P9")}), f"{database}.recommendations", ["dt", "priority"])
    sale = spark.table(f"{database}.seller_net_sales").limit(1)
    write_table(sale.withColumn("hour", F.lit(5)), f"{database}.seller_net_sales", ["dt", "hour"])
    assert sorted(map(tuple, warehouse.load_warehouse_tables(spark, sf0001, database=database).collect())) == report
    left = {(r.dt, r.priority) for r in spark.table(f"{database}.recommendations").select("dt", "priority").distinct().collect()}
    assert ("2025-06-29", "P9") in left and ("2025-06-30", "P9") not in left
    assert spark.table(f"{database}.seller_net_sales").where("hour = 5").count() == 1


def test_partitions_are_written_without_a_sort(spark, database):
    """Neither the first load of a table nor a later one sorts its rows, which may be far more than fit into memory."""
    rows = spark.range(100).select("id", F.lit("d").alias("dt"), (F.col("id") % 7).cast("string").alias("p"))
    for _ in range(2):
        write_table(rows, f"{database}.t", ["dt", "p"], {"dt": "d"})
        runs = spark._jsparkSession.sharedState().statusStore().executionsList()
        plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
        written = [plan for plan in plans if "InsertIntoHadoopFsRelationCommand" in plan and f"{database}.db/t" in plan]
        assert written and not any("Sort" in plan for plan in written)
    assert spark.table(f"{database}.t").count() == 100


def test_failed_write_keeps_the_date(spark, database):
    table = f"{database}.t"
    write_table(spark.createDataFrame([(1, "d", "a"), (2, "d", "b")], "x int, dt string, p string"), table, ["dt", "p"], {"dt": "d"})
    broken = spark.range(3).select(F.expr("if(id = 2, raise_error('stop'), 1)").cast("int").alias("x"), F.lit("d").alias("dt"), F.lit("a").alias("p"))
    with pytest.raises(Exception, match="stop"):
        write_table(broken, table, ["dt", "p"], {"dt": "d"})
    assert spark.table(table).count() == 2


def test_forgotten_table_is_found_again(spark, database):
    table = f"{database}.t"
    rows = spark.createDataFrame([(1, "2025-01-01"), (2, "2025-01-02")], "x int, dt string")
    write_table(rows, table, ["dt"])
    location = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first().data_type
    # Now the catalog knows nothing of the files at the table's place.
    spark.sql(f"DROP TABLE {table}")
    rows.write.partitionBy("dt").parquet(location)
    write_table(spark.createDataFrame([(7, "2025-01-02")], "x int, dt string"), table, ["dt"])
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "2025-01-01"), (7, "2025-01-02")]


def test_rules_against_python_sets(spark):
    rng = random.Random(4)
    held = defaultdict(set)
    for _ in range(3000):
        held[rng.choice("abcd"), rng.choice(["1", "2", ""])].add(rng.randrange(600))
    rows = [(name, value, i) for (name, value), ids in held.items() for i in ids]
    labels = bitmap_collect(spark.createDataFrame(rows, "label_name string, label_value string, id_code long"), ["label_name", "label_value"])
    terms = [(n, v) for n in "abcdx" for v in ("1", "2", "", None, "9")]
    rules = [Rule(str(i), "r", rng.sample(terms, rng.randint(1, 3)), rng.sample(terms, rng.randint(0, 3))) for i in range(40)]

    def members(term):
        return set().union(*(ids for (name, value), ids in held.items() if name == term[0] and term[1] in (None, value)))

    want = {
        (rule.group_id, i)
        for rule in rules
        for i in set.intersection(*map(members, rule.include)) - set().union(*map(members, rule.exclude))
    }
    assert {(r.group_id, r.id_code) for r in bitmap_explode(rule_audiences.rule_sets(labels, rules)).collect()} == want
    with pytest.raises(ValueError):
        rule_audiences.rule_sets(labels, [Rule("1", "all", [])])


def test_stored_rule_audiences_are_expanded(spark, sf0001, scratch_dir):
    made = {r.group_id: r.members for r in rule_audiences.refresh_rule_audiences(spark, sf0001).collect()}
    assert set(made) == {"99001", "99002", "99003"} and made["99001"] > 0
    before = audiences.audience_membership(spark, sf0001).count()
    out = f"{scratch_dir}/audience_sets"
    for source in (sf0001, scratch_dir):
        if source == scratch_dir:
            for name in ("member_profile", "coupon_holdings", "lottery_log", "study_progress", "settlement_ledger", "return_tickets"):
                spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
        rule_audiences.run_refresh_rule_audiences(spark, source, "2025-06-30", "00", out)
        rows = spark.read.parquet(out).withColumn("dt", F.col("dt").cast("string"))
        expanded = audiences.expand_audiences(rows)
        counts = {r.group_id: r["count"] for r in expanded.where("group_id in (99001, 99002, 99003)").groupBy("group_id").count().collect()}
        assert counts == {k: v for k, v in made.items() if v}
        assert expanded.count() == before + sum(made.values())


def test_database_returns_only_current_audiences():
    con = duckdb.connect()
    con.execute("CREATE TABLE rules AS SELECT * FROM (VALUES ('7', 'a', 1, 'x'), ('100000', 'b', 1, 'x')) t(group_id, group_name, create_time, id_codes)")
    con.execute("CREATE TABLE manual AS SELECT * FROM (VALUES ('1', 'a', 1, 'x'), ('1', 'b', 2, 'y'), ('1', 'c', 2, 'z'), ('2', 'd', 1, 'x')) t(group_id, group_name, create_time, id_codes)")
    rule, manual = audiences.current_audience_queries("rules", "manual")
    assert con.execute(f"SELECT group_id FROM {rule}").fetchall() == [("7",)]
    assert sorted(con.execute(f"SELECT group_id, group_name FROM {manual}").fetchall()) == [("1", "b"), ("1", "c"), ("2", "d")]
