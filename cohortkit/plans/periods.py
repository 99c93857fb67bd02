"""Period comparison: month-to-date and quarter-to-date totals beside the matching previous periods.

The bounds are computed once from the ``as_of`` date (they are constants of
the run), so the date filter reaches the Parquet scan and the four totals come
out of one guarded aggregation per seller.
"""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_BATCH_DATE
from cohortkit.functions.columns import event_date
from cohortkit.sources.tables import shift_date, snapshot_scan


def _month_end(d: _dt.date) -> _dt.date:
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def months_back(d: _dt.date, months: int) -> _dt.date:
    """The same day ``months`` earlier, clamped to the month's length; a month end maps to a month end."""
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    target = _dt.date(y, m + 1, 1)
    if d == _month_end(d):
        return _month_end(target)
    return target.replace(day=min(d.day, calendar.monthrange(target.year, target.month)[1]))


def period_bounds(as_of: str) -> dict[str, tuple[str, str]]:
    """``mtd``, ``prev_mtd``, ``qtd`` and ``prev_qtd`` as inclusive ``(start, end)`` dates."""
    d = _dt.date.fromisoformat(as_of)
    month_start = d.replace(day=1)
    quarter_start = d.replace(month=3 * ((d.month - 1) // 3) + 1, day=1)
    prev_month_end = months_back(d, 1)
    prev_quarter_end = months_back(d, 3)
    return {
        "mtd": (month_start.isoformat(), d.isoformat()),
        "prev_mtd": (prev_month_end.replace(day=1).isoformat(), prev_month_end.isoformat()),
        "qtd": (quarter_start.isoformat(), d.isoformat()),
        "prev_qtd": (months_back(quarter_start, 3).isoformat(), prev_quarter_end.isoformat()),
    }


def period_comparison(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE, as_of: str | None = None) -> DataFrame:
    """Per seller: shipment money month-to-date, quarter-to-date and in the matching previous periods."""
    bounds = period_bounds(as_of or dt)
    lo = min(b[0] for b in bounds.values())
    hi = max(b[1] for b in bounds.values())
    # The overall range prunes the scan; the periods themselves may leave gaps inside it.
    in_any = F.lit(False)
    for s, e in bounds.values():
        in_any = in_any | F.col("d").between(F.lit(s).cast("date"), F.lit(e).cast("date"))
    ledger = (
        snapshot_scan(spark, tables, "settlement_ledger", dt)
        .where(F.col("abm_level") == 5)
        # Times are text that sorts like dates, so this range reaches the scan.
        .where((F.col("created_at") >= lo) & (F.col("created_at") < shift_date(hi, 1)))
        .select("id", "id_code", "money_out", event_date("created_at").alias("d"))
        .where(F.col("d").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
        .where(in_any)
        .distinct()
    )
    zero = F.lit(0).cast("decimal(14,2)")
    sums = [
        F.sum(F.when(F.col("d").between(F.lit(s).cast("date"), F.lit(e).cast("date")), F.col("money_out")).otherwise(zero))
        .cast("decimal(24,2)").alias(name)
        for name, (s, e) in bounds.items()
    ]
    return ledger.groupBy("id_code").agg(*sums).select("id_code", "mtd", "prev_mtd", "qtd", "prev_qtd")


PERIOD_COMPARISON_SQL = """
WITH l AS (
    SELECT DISTINCT id, id_code, money_out, CAST(strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS d
    FROM settlement_ledger WHERE dt = '2025-06-30' AND abm_level = 5
)
SELECT id_code,
       sum(CASE WHEN d BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' THEN money_out ELSE 0 END) AS mtd,
       sum(CASE WHEN d BETWEEN DATE '2025-05-01' AND DATE '2025-05-31' THEN money_out ELSE 0 END) AS prev_mtd,
       sum(CASE WHEN d BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' THEN money_out ELSE 0 END) AS qtd,
       sum(CASE WHEN d BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' THEN money_out ELSE 0 END) AS prev_qtd
FROM l WHERE d BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY id_code
"""
