"""Loading the results of one batch into catalog tables, where other jobs query them by name."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_BATCH_DATE
from cohortkit.plans.audiences import audience_membership
from cohortkit.plans.label_index import persist_label_index
from cohortkit.plans.recommend import recommend_items
from cohortkit.plans.settlement import seller_net_sales
from cohortkit.plans.tags import persist_tag_batch
from cohortkit.sources.sinks import table_overwrite, write_table


def partition_rows(spark: SparkSession, table: str, partitions: list[dict[str, str]]) -> DataFrame:
    """``(partition_spec, row_count)``: how many rows ``table`` holds in each of ``partitions``."""
    if not partitions:
        return spark.createDataFrame([], "partition_spec string, row_count long")
    by = list(partitions[0])
    wanted = reduce(or_, (reduce(and_, (F.col(c) == v for c, v in p.items())) for p in partitions))
    spec = F.concat_ws("/", *(F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in by))
    return spark.table(table).where(wanted).groupBy(*by).agg(F.count(F.lit(1)).alias("row_count")).select(
        spec.alias("partition_spec"), "row_count"
    )


def load_warehouse_tables(
    spark: SparkSession, tables: str | None, dt: str = DEFAULT_BATCH_DATE, hour: int = 0, database: str = "default"
) -> DataFrame:
    """Loads one batch into four tables of ``database`` and reports what each written partition holds.

    ``label_index`` (profile labels and rule tags), ``seller_net_sales`` and
    ``recommendations`` keep their other partitions, the last one only those of
    other dates; ``audience_membership`` is replaced. A rerun of the batch leaves
    the tables as they are.
    """
    labels = persist_label_index(spark, tables, dt).unionByName(persist_tag_batch(spark, tables, dt, f"{hour:02d}"))
    sales = seller_net_sales(spark, tables, dt).withColumns({"dt": F.lit(dt), "hour": F.lit(hour)})
    loads = [
        ("label_index", labels, ["dt", "update_strategy", "source"], None),
        ("seller_net_sales", sales, ["dt", "hour"], None),
        ("recommendations", recommend_items(spark, tables, dt), ["dt", "priority"], {"dt": dt}),
    ]
    reports = []
    for name, rows, by, whole in loads:
        written = write_table(rows, f"{database}.{name}", by, whole)
        reports.append(partition_rows(spark, f"{database}.{name}", written).withColumn("table_name", F.lit(name)))
    membership = f"{database}.audience_membership"
    table_overwrite(audience_membership(spark, tables, dt), membership)
    everything = spark.table(membership).agg(F.count(F.lit(1)).alias("row_count"))
    reports.append(everything.select(F.lit("").alias("partition_spec"), "row_count", F.lit("audience_membership").alias("table_name")))
    return reduce(DataFrame.unionByName, reports).select("table_name", "partition_spec", "row_count")
