"""Column transforms shared by the jobs: ids, dates, version stamps and delimited lists.

All of them are built-in expressions, so they stay inside whole-stage codegen.
Clocks are parameters: no function reads the wall clock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Member ids are account ids shifted by this offset.
MEMBER_ID_OFFSET = 200000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def member_id(user_id: str | Column, offset: int = MEMBER_ID_OFFSET) -> Column:
    """Account id to member id (``id_code``)."""
    return (_c(user_id).cast("long") + F.lit(offset)).cast("long")


def account_id(id_code: str | Column, offset: int = MEMBER_ID_OFFSET) -> Column:
    """Member id back to the account id (``user_id``)."""
    return (_c(id_code).cast("long") - F.lit(offset)).cast("long")


def digits(col: str | Column) -> Column:
    """An integer id as its decimal digits."""
    return _c(col).cast("long").cast("string")


def explode_delimited(col: str | Column, sep: str = ",") -> Column:
    """One row per element of a delimited string; elements are kept untrimmed, NULL gives none."""
    return F.explode(F.split(_c(col), sep, -1))


def event_date(col: str | Column) -> Column:
    """Date part of a ``yyyy-MM-dd HH:mm:ss`` string, a timestamp or a date, fractions ignored; unparsable text gives NULL."""
    c = _c(col)
    time = F.try_to_timestamp(F.substring_index(c.cast("string"), ".", 1), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(F.typeof(c) == "date", c.try_cast("date")).otherwise(F.to_date(time))


def age_days(date_col: str | Column, as_of: str) -> Column:
    """Whole days from ``date_col`` to the ``as_of`` date."""
    return F.datediff(F.lit(as_of).cast("date"), _c(date_col))


def lookback_filter(date_col: str | Column, as_of: str, lo: int, hi: int) -> Column:
    """True for dates aged ``lo`` to ``hi`` days before ``as_of``, both ends included."""
    d = F.lit(as_of).cast("date")
    return _c(date_col).between(F.date_sub(d, hi), F.date_sub(d, lo))


def period_activity_filter(created: str | Column, closed: str | Column, start: str, end: str) -> Column:
    """True for rows created or closed inside ``[start, end]`` (dates)."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    return _c(created).between(s, e) | _c(closed).between(s, e)


def hour_cutoff(dt: str, hour: str) -> str:
    """``yyyy-MM-dd HH:00:00`` start of the batch hour."""
    return f"{dt} {int(hour):02d}:00:00"


def version_stamp(run_ts: str) -> str:
    """``yyyyMMddHHmmss`` run time minus one hour, as the ``yyyy-MM-dd-HH`` version of the rows it publishes."""
    t = _dt.datetime.strptime(run_ts, "%Y%m%d%H%M%S") - _dt.timedelta(hours=1)
    return t.strftime("%Y-%m-%d-%H")


def version_stamp_col(run_ts: str | Column) -> Column:
    """Column form of :func:`version_stamp`."""
    t = F.to_timestamp_ntz(_c(run_ts).cast("string"), F.lit("yyyyMMddHHmmss"))
    return F.date_format(t - F.expr("INTERVAL 1 HOUR"), "yyyy-MM-dd-HH")


def strategy_partition(dt: str, strategy: str) -> str:
    """Output partition of a stored index: the next day for ``day``, the same day for ``hour``."""
    if strategy == "day":
        return (_dt.date.fromisoformat(dt) + _dt.timedelta(days=1)).isoformat()
    if strategy == "hour":
        return dt
    raise ValueError(f"unknown update strategy {strategy!r}")


def batch_date_columns(df, as_of: str, hour: str, time_col: str = "created_at"):
    """Adds the batch date columns of a row: its event date, age in days at ``as_of``, the one-year period
    start, the batch hour's cut-off and the formatted run hour."""
    return df.select(
        "*",
        event_date(time_col).alias("event_date"),
        age_days(event_date(time_col), as_of).alias("age_days"),
        F.date_sub(F.lit(as_of).cast("date"), 364).alias("period_start"),
        F.lit(hour_cutoff(as_of, hour)).cast("timestamp_ntz").alias("hour_cutoff"),
        F.lit(f"{as_of}-{int(hour):02d}").alias("run_hour"),
    )


def key_score_strings(key: str | Column, score: str | Column) -> Column:
    """``"key:score"`` text of a preference, the form other systems exchange preference lists in; no score gives ``"key:"``."""
    return F.concat(_c(key).cast("string"), F.lit(":"), F.coalesce(_c(score).cast("string"), F.lit("")))


def parse_key_score(text: str | Column) -> Column:
    """``struct(key, score)`` back from ``"key:score"`` text; the key may itself hold colons."""
    t = _c(text)
    key = F.regexp_extract(t, r"^(.*):([^:]*)$", 1)
    score = F.regexp_extract(t, r"^(.*):([^:]*)$", 2)
    return F.struct(key.alias("key"), score.try_cast("long").alias("score"))
