"""Exact member sets from SQL text.

``register_set_functions`` adds two SQL scalar functions to a session, so any
table can be turned into a set table and combined with plain SQL:

* ``member_word(id)``: the 64-id word an id falls in;
* ``member_bit(id)``: the id's bit inside that word.

A set is built with ``GROUP BY keys, member_word(id)`` and
``bit_or(member_bit(id))``, merged with another ``bit_or``, intersected by a
join on the word and ``&``, and counted with ``sum(bit_count(bits))``. These are
SQL functions over built-ins, so they are inlined into codegen like any other
expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.config import DEFAULT_BATCH_DATE
from cohortkit.sources.tables import read_table

SET_FUNCTIONS = [
    "CREATE OR REPLACE TEMPORARY FUNCTION member_word(id BIGINT) RETURNS BIGINT RETURN shiftright(id, 6)",
    "CREATE OR REPLACE TEMPORARY FUNCTION member_bit(id BIGINT) RETURNS BIGINT RETURN shiftleft(1L, CAST(id & 63 AS INT))",
]


def register_set_functions(spark: SparkSession) -> None:
    """Registers ``member_word`` and ``member_bit`` for this session."""
    for stmt in SET_FUNCTIONS:
        spark.sql(stmt)


def coupon_reach_by_level_sql(dt: str) -> str:
    """SQL text: per member level, profiled members, members holding a live coupon, and both, from exact sets."""
    return f"""
WITH holders AS (
    SELECT member_word(id_code) AS word, bit_or(member_bit(id_code)) AS bits
    FROM {{coupon_holdings}} WHERE dt = '{dt}' AND is_delete = 0 AND id_code IS NOT NULL
    GROUP BY member_word(id_code)
),
levels AS (
    SELECT user_level, member_word(id_code) AS word, bit_or(member_bit(id_code)) AS bits
    FROM {{member_profile}} WHERE dt = '{dt}' AND user_level IS NOT NULL
    GROUP BY user_level, member_word(id_code)
)
SELECT l.user_level,
       sum(bit_count(l.bits)) AS members,
       sum(bit_count(l.bits & coalesce(h.bits, 0L))) AS coupon_holders,
       sum(bit_count(l.bits & ~coalesce(h.bits, 0L))) AS without_coupon
FROM levels l LEFT JOIN holders h ON h.word = l.word
GROUP BY l.user_level
"""


def bitmap_sql(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Runs set-building SQL text over the coupon and profile tables: coupon reach per member level."""
    register_set_functions(spark)
    inputs = {name: read_table(spark, tables, name) for name in ("coupon_holdings", "member_profile")}
    return spark.sql(coupon_reach_by_level_sql(dt), **inputs)


BITMAP_SQL_SQL = """
WITH h AS (SELECT DISTINCT id_code FROM coupon_holdings WHERE dt = '2025-06-30' AND is_delete = 0 AND id_code IS NOT NULL),
l AS (SELECT DISTINCT user_level, id_code FROM member_profile WHERE dt = '2025-06-30' AND user_level IS NOT NULL)
SELECT user_level, count(*) AS members,
       count(*) FILTER (WHERE id_code IN (SELECT id_code FROM h)) AS coupon_holders,
       count(*) FILTER (WHERE id_code NOT IN (SELECT id_code FROM h)) AS without_coupon
FROM l GROUP BY user_level
"""
