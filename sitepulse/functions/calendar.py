"""Calendar attributes of probe times.

All parts are computed in UTC; jobs pin ``spark.sql.session.timeZone`` to UTC
(see ``sitepulse.session.pin_utc``) so the same probe always lands on the same
day and hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bronze_time_parts(ts: Column) -> dict[str, Column]:
    """Date, month, year, hour and English day name of a probe time."""
    return {
        "check_date": F.to_date(ts),
        "check_month": F.month(ts),
        "check_year": F.year(ts),
        "check_hour": F.hour(ts),
        "check_day_name": F.date_format(ts, "EEEE"),
    }


def detailed_time_parts(ts: Column) -> dict[str, Column]:
    """Minute and hour truncation, day of month, day of week (Sunday 0),
    weekend flag and business-hour flag (09:00 to 18:59, any weekday)."""
    dow = F.dayofweek(ts) - 1
    return {
        "check_minute": F.date_trunc("minute", ts),
        "check_hour_ts": F.date_trunc("hour", ts),
        "check_day": F.dayofmonth(ts),
        "check_day_of_week": dow,
        "is_weekend": dow.isin(0, 6),
        "is_business_hour": F.hour(ts).between(9, 18),
    }


def week_start(d: Column) -> Column:
    """Monday on or before a date (ISO weeks start on Monday)."""
    return F.date_trunc("week", d).cast("date")
