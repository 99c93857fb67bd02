"""Seller settlement: one year of own and team shipment money, cancellations and the net.

The ledger is deduplicated on the entry id (copies are re-deliveries), joined
to after-sales tickets on the returned id, and each entry gets its closing date
and signed reversal. Six guarded sums per seller (or per seller and team ratio
type) then come out of a single aggregation, with partial aggregation before
the shuffle so a seller holding a large share of the ledger costs one partial
row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_BATCH_DATE
from cohortkit.functions.columns import MEMBER_ID_OFFSET, event_date
from cohortkit.operators.sketches import heavy_hitters
from cohortkit.sources.sinks import partition_overwrite
from cohortkit.sources.tables import read_table, shift_date, snapshot_scan

SETTLED_LEVEL = 5
CANCELLED_STATUS = 2
TICKET_ID_OFFSET = 100000
MEASURES = ["own_gross", "own_cancelled", "own_cancelled_earlier", "team_gross", "team_cancelled", "team_cancelled_earlier"]


def settled_entries(ledger: DataFrame, created_from: str | None = None, created_to: str | None = None) -> DataFrame:
    """Entries of settled sellers with a non-zero amount, each entry id once.

    The creation date and the fallback closing time (cancel time, else update
    time) are derived first, so fewer string columns cross the shuffle. Rows
    sharing an entry id are re-delivered copies, equal in every column, so a
    hash ``distinct`` removes them (a ``dropDuplicates`` on the id would plan
    a sort-based aggregate). With a period, entries created outside it that
    were never closed are dropped before the shuffle: they cannot count.
    """
    returned = F.coalesce(F.col("return_id") > 0, F.lit(False))
    cancelled = F.coalesce(F.col("status") == CANCELLED_STATUS, F.lit(False))
    rows = ledger.where((F.col("abm_level") == SETTLED_LEVEL) & (F.col("money_out") != 0)).select(
        "id", "id_code", "from_user_id", "team_ratio_type", "money_out", "status", "return_id",
        event_date("created_at").alias("create_date"),
        F.coalesce("cancel_order_time", "updated_at").alias("_fallback_close"),
    )
    if created_from is not None:
        in_period = F.col("create_date").between(F.lit(created_from).cast("date"), F.lit(created_to).cast("date"))
        rows = rows.where(F.coalesce(in_period, F.lit(False)) | returned | cancelled)
    return rows.distinct()


def closing_detail(entries: DataFrame, tickets: DataFrame) -> DataFrame:
    """Adds closed flag, closing date, signed reversal and own/team split.

    A row is closed when it was returned (``return_id > 0``) or cancelled
    (``status = 2``); its closing date is the first known of ticket time,
    cancel time and update time.
    """
    t = tickets.select(F.col("id").alias("_ticket_id"), F.col("create_time").alias("_ticket_time"))
    returned = F.coalesce(F.col("return_id") > 0, F.lit(False))
    cancelled = F.coalesce(F.col("status") == CANCELLED_STATUS, F.lit(False))
    closed = returned | cancelled
    # Most entries were never returned; each gets a negative key of its own, so they spread over all tasks.
    ticket = F.when(returned, F.col("return_id") - F.lit(TICKET_ID_OFFSET)).otherwise(-1 - F.abs(F.hash("id").cast("long")))
    joined = entries.withColumn("_ticket", ticket).join(t.where("_ticket_id >= 0"), F.col("_ticket") == F.col("_ticket_id"), "left")
    return joined.select(
        "id", "id_code", "team_ratio_type",
        F.coalesce(F.col("from_user_id") + F.lit(MEMBER_ID_OFFSET) == F.col("id_code"), F.lit(False)).alias("own"),
        "money_out",
        "create_date",
        closed.alias("is_closed"),
        F.when(closed, event_date(F.coalesce("_ticket_time", "_fallback_close"))).alias("closed_date"),
        F.when(cancelled, F.col("money_out"))
        .when(returned, -F.col("money_out"))
        .otherwise(F.lit(0))
        .cast("decimal(14,2)")
        .alias("reversal"),
        "return_id",
    )


def ledger_closing_detail_frame(spark: SparkSession, tables: str | None, dt: str, period: tuple[str, str] | None = None) -> DataFrame:
    """Closing detail of the ledger snapshot at ``dt``, with ``return_id`` kept for the measures.

    With ``period``, entries that can count in it are the only ones kept.
    """
    ledger = snapshot_scan(spark, tables, "settlement_ledger", dt).select(
        "id", "id_code", "from_user_id", "abm_level", "team_ratio_type", "money_out", "status",
        "return_id", "created_at", "updated_at", "cancel_order_time",
    )
    tickets = snapshot_scan(spark, tables, "return_tickets", dt).select("id", "create_time")
    entries = settled_entries(ledger, *period) if period else settled_entries(ledger)
    return closing_detail(entries, tickets)


def ledger_closing_detail(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Settled ledger entries with closed flag, closing date and signed reversal."""
    return ledger_closing_detail_frame(spark, tables, dt).drop("return_id")


def period_of(dt: str) -> tuple[str, str]:
    """The one-year period ending at ``dt``: ``(dt - 364 days, dt)``, both included."""
    return shift_date(dt, -364), dt


def _measure_sums(start: str, end: str) -> list[Column]:
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    created_in = F.coalesce(F.col("create_date").between(s, e), F.lit(False))
    closed_in = F.coalesce(F.col("closed_date").between(s, e), F.lit(False))
    no_return = F.col("return_id").isNull() | (F.col("return_id") == 0)
    zero = F.lit(0).cast("decimal(14,2)")
    out = []
    for prefix, own in (("own", F.col("own")), ("team", ~F.col("own"))):
        pieces = {
            "gross": F.when(own & created_in & no_return, F.col("money_out")),
            "cancelled": F.when(own & created_in & closed_in, F.col("reversal")),
            "cancelled_earlier": F.when(own & closed_in & ~created_in, F.col("reversal")),
        }
        for name, expr in pieces.items():
            out.append(F.coalesce(F.sum(F.coalesce(expr, zero)), zero).cast("decimal(24,2)").alias(f"{prefix}_{name}"))
    return out


def _in_period(start: str, end: str) -> Column:
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    return F.col("create_date").between(s, e) | F.col("closed_date").between(s, e)


def _net() -> Column:
    return (
        F.col("own_gross") - F.col("own_cancelled") - F.col("own_cancelled_earlier")
        + F.col("team_gross") - F.col("team_cancelled") - F.col("team_cancelled_earlier")
    ).cast("decimal(24,2)")


def seller_measures(detail: DataFrame, start: str, end: str, keys: list[str]) -> DataFrame:
    """The six measures summed by ``keys`` over entries created or closed in ``[start, end]``."""
    kept = detail.where(_in_period(start, end))
    return kept.groupBy(*keys).agg(*_measure_sums(start, end))


def seller_sales_by_ratio_type(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """The six measures per seller and team ratio type, before netting."""
    start, end = period_of(dt)
    detail = ledger_closing_detail_frame(spark, tables, dt, (start, end))
    return seller_measures(detail, start, end, ["id_code", "team_ratio_type"])


def seller_net_sales_frame(spark: SparkSession, tables: str | None, dt: str) -> DataFrame:
    start, end = period_of(dt)
    m = seller_measures(ledger_closing_detail_frame(spark, tables, dt, (start, end)), start, end, ["id_code"])
    return m.withColumn("net", _net())


def seller_net_sales(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Per seller: one year of own and team gross, cancellations and the net amount."""
    return seller_net_sales_frame(spark, tables, dt)


def settlement_totals(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """One row: every measure and the net summed over all sellers, and the number of sellers."""
    net = seller_net_sales_frame(spark, tables, dt)
    zero = F.lit(0).cast("decimal(28,2)")
    return net.agg(
        F.count(F.lit(1)).cast("long").alias("sellers"),
        *[F.coalesce(F.sum(c).cast("decimal(28,2)"), zero).alias(c) for c in [*MEASURES, "net"]],
    )


def run_seller_net_sales(spark: SparkSession, tables: str | None, dt: str, hour: str, out_path: str) -> DataFrame:
    """Saves the per-seller measures under ``(dt, hour)``, replacing only that batch on rerun."""
    net = seller_net_sales_frame(spark, tables, dt)
    stamped = net.withColumn("dt", F.lit(dt)).withColumn("hour", F.lit(hour))
    partition_overwrite(stamped, out_path, ["dt", "hour"])
    return net


# --- reference SQL (DuckDB dialect) for the default batch, used by the tests -----

LEDGER_CLOSING_DETAIL_SQL = """
WITH l AS (
    SELECT DISTINCT * FROM settlement_ledger
    WHERE dt = '2025-06-30' AND abm_level = 5 AND money_out <> 0
), t AS (
    SELECT id, create_time FROM return_tickets WHERE dt = '2025-06-30'
)
SELECT l.id, l.id_code, l.team_ratio_type,
       coalesce(l.from_user_id + 200000 = l.id_code, false) AS own,
       l.money_out,
       CAST(strptime(l.created_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS create_date,
       (coalesce(l.return_id, 0) > 0 OR l.status = 2) AS is_closed,
       CASE WHEN coalesce(l.return_id, 0) > 0 OR l.status = 2
            THEN CAST(try_strptime(coalesce(t.create_time, l.cancel_order_time, l.updated_at), '%Y-%m-%d %H:%M:%S') AS DATE)
       END AS closed_date,
       CASE WHEN l.status = 2 THEN l.money_out WHEN l.return_id > 0 THEN -l.money_out ELSE 0 END AS reversal,
       l.return_id
FROM l LEFT JOIN t ON t.id = l.return_id - 100000
"""

_FLAGGED_SQL = f"""
SELECT *,
       coalesce(create_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30', false) AS cin,
       coalesce(closed_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30', false) AS clin
FROM ({LEDGER_CLOSING_DETAIL_SQL}) d
"""

_MEASURES_SQL = """
       sum(CASE WHEN own AND cin AND coalesce(return_id, 0) = 0 THEN money_out ELSE 0 END) AS own_gross,
       sum(CASE WHEN own AND cin AND clin THEN reversal ELSE 0 END) AS own_cancelled,
       sum(CASE WHEN own AND clin AND NOT cin THEN reversal ELSE 0 END) AS own_cancelled_earlier,
       sum(CASE WHEN NOT own AND cin AND coalesce(return_id, 0) = 0 THEN money_out ELSE 0 END) AS team_gross,
       sum(CASE WHEN NOT own AND cin AND clin THEN reversal ELSE 0 END) AS team_cancelled,
       sum(CASE WHEN NOT own AND clin AND NOT cin THEN reversal ELSE 0 END) AS team_cancelled_earlier
"""

SELLER_SALES_BY_RATIO_TYPE_SQL = f"""
SELECT id_code, team_ratio_type, {_MEASURES_SQL}
FROM ({_FLAGGED_SQL}) f WHERE cin OR clin
GROUP BY id_code, team_ratio_type
"""

SELLER_NET_SALES_SQL = f"""
SELECT *, own_gross - own_cancelled - own_cancelled_earlier + team_gross - team_cancelled - team_cancelled_earlier AS net
FROM (SELECT id_code, {_MEASURES_SQL} FROM ({_FLAGGED_SQL}) f WHERE cin OR clin GROUP BY id_code) s
"""

SETTLEMENT_TOTALS_SQL = f"""
SELECT count(*) AS sellers,
       coalesce(sum(own_gross), 0), coalesce(sum(own_cancelled), 0), coalesce(sum(own_cancelled_earlier), 0),
       coalesce(sum(team_gross), 0), coalesce(sum(team_cancelled), 0), coalesce(sum(team_cancelled_earlier), 0),
       coalesce(sum(net), 0)
FROM ({SELLER_NET_SALES_SQL}) n
"""

LEDGER_CLOSING_DETAIL_SQL_OUT = f"""
SELECT id, id_code, team_ratio_type, own, money_out, create_date, is_closed, closed_date, reversal
FROM ({LEDGER_CLOSING_DETAIL_SQL}) d
"""


def approx_top_sellers(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Sellers holding at least about ``share`` of the ledger rows, counted in one pass with ``k`` counters per task.

    Estimates are low by at most ``rows / k``; a seller is reported when its
    estimate reaches ``share - 1/k`` of the rows, so every seller at or above
    ``share`` is found, and a seller below ``share - 1/k`` never is.
    """
    rows = snapshot_scan(spark, tables, "settlement_ledger", dt).select("id_code")
    hh = heavy_hitters(rows, "id_code", k)
    threshold = F.col("rows") * F.lit(share - 1.0 / k)
    return hh.where(F.col("estimate") >= threshold).select(F.col("key").alias("id_code"), F.col("estimate").cast("long").alias("entries"))


def seller_net_sales_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per seller, the net of every saved batch side by side; NULL where a batch has no row for the seller."""
    saved = read_table(spark, tables, "seller_net_batches").groupBy("id_code", "dt", "hour").agg(F.max("net").alias("net"))
    batch = F.struct("dt", F.col("hour").cast("int").alias("hour"))
    # One short list for the whole table: as many elements as there were runs.
    batches = saved.select(batch.alias("batch")).distinct().agg(F.array_sort(F.collect_list("batch")).alias("batches"))
    nets = saved.groupBy("id_code").agg(F.map_from_entries(F.collect_list(F.struct(batch, "net"))).alias("by_batch"))
    listed = F.transform("batches", lambda b: F.struct(b["dt"].alias("dt"), b["hour"].alias("hour"), F.try_element_at("by_batch", b).alias("net")))
    return nets.crossJoin(F.broadcast(batches)).select("id_code", listed.alias("nets"))


SELLER_NET_SALES_HISTORY_SQL = """
WITH batches AS (SELECT DISTINCT dt, hour FROM seller_net_batches),
sellers AS (SELECT DISTINCT id_code FROM seller_net_batches)
SELECT s.id_code, list({'dt': b.dt, 'hour': b.hour, 'net': n.net} ORDER BY b.dt, b.hour) AS nets
FROM sellers s CROSS JOIN batches b
LEFT JOIN (SELECT DISTINCT * FROM seller_net_batches) n ON n.id_code = s.id_code AND n.dt = b.dt AND n.hour = b.hour
GROUP BY s.id_code
"""
