"""Set algebra on set tables against Python sets."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.operators import sets as S

ids = st.lists(st.integers(min_value=-(2**40), max_value=2**40), max_size=60)


def _members(spark_rows, key):
    out = {}
    for r in spark_rows:
        out.setdefault(r[key], set()).add(r.id_code)
    return out


@settings(max_examples=15, deadline=None)
@given(a=ids, b=ids)
def test_algebra_matches_python_sets(spark, a, b):
    rows = [("a", i) for i in a] + [("b", i) for i in b] + [("a", None)]
    df = spark.createDataFrame(rows, "k string, id_code long")
    sets = S.bitmap_collect(df, ["k"], "id_code")
    sa = sets.where(F.col("k") == "a").drop("k").withColumn("g", F.lit(1))
    sb = sets.where(F.col("k") == "b").drop("k").withColumn("g", F.lit(1))
    inter = {r.id_code for r in S.bitmap_explode(S.bitmap_and(sa, sb, ["g"])).collect()}
    diff = {r.id_code for r in S.bitmap_explode(S.bitmap_andnot(sa, sb, ["g"])).collect()}
    union = {r.id_code for r in S.bitmap_explode(S.bitmap_merge(sets.drop("k"), [])).collect()}
    assert inter == set(a) & set(b)
    assert diff == set(a) - set(b)
    assert union == set(a) | set(b)
    card = {r.k: r.members for r in S.bitmap_cardinality(sets, ["k"]).collect()}
    assert card.get("a", 0) == len(set(a))
    stats = {r.k: r for r in S.set_stats(sets, ["k"]).collect()}
    if a:
        assert (stats["a"].min_id, stats["a"].max_id) == (min(a), max(a))


def test_null_keys_join_null_safely(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("x", 2)], "k string, id_code long")
    sets = S.bitmap_collect(df, ["k"], "id_code")
    other = S.bitmap_collect(spark.createDataFrame([(None, 2)], "k string, id_code long"), ["k"], "id_code")
    left = _members(S.bitmap_explode(S.bitmap_andnot(sets, other, ["k"])).collect(), "k")
    assert left == {None: {1}, "x": {2}}


def test_label_sets_plan_has_no_python_and_partial_aggregation(spark, sf001):
    from cohortkit.plans.label_index import label_value_counts

    plan = label_value_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_bit_or" in plan
