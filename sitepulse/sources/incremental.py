"""Cursor-based incremental reads of the probe log.

A scan reads rows at or after a stored cursor value (the filter is pushed to
the source) and skips rows identical to ones already loaded at the bound,
remembered as row fingerprints. The next cursor is the largest cursor value
among the rows taken.

``strict_cursor_taken`` answers, for a whole log at once, which rows a daily
strict-cursor ingest loads; it is used by reports that need to know what such
an ingest misses, without replaying every day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from sitepulse.session import from_collected


def row_fingerprint(columns: list[str]) -> Column:
    """SHA-256 of the row as JSON with NULL fields kept: equal iff all columns are equal."""
    return F.sha2(
        F.to_json(
            F.struct(*[F.col(c) for c in columns]),
            {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
        ),
        256,
    )


def scan_incremental(
    source: DataFrame,
    cursor_column: str,
    last_value: datetime | None,
    loaded_fingerprints: DataFrame | None = None,
    fingerprint_columns: list[str] | None = None,
) -> DataFrame:
    """Rows with ``cursor_column >= last_value`` not identical to an already
    loaded row; ``last_value`` None reads everything (NULL cursors included).

    ``loaded_fingerprints`` has one column ``_fp`` of fingerprints of rows
    already loaded at the bound.
    """
    rows = source
    if last_value is not None:
        rows = rows.filter(F.col(cursor_column) >= F.lit(last_value))
    if loaded_fingerprints is not None:
        cols = fingerprint_columns or source.columns
        rows = (
            rows.withColumn("_fp", row_fingerprint(cols))
            .join(loaded_fingerprints.select("_fp").distinct(), "_fp", "left_anti")
            .drop("_fp")
        )
    return rows


def next_cursor(rows: DataFrame, cursor_column: str, previous: datetime | None) -> datetime | None:
    """The larger of ``previous`` and the largest cursor value in ``rows``."""
    return advance(previous, from_collected(rows.agg(F.max(cursor_column)).first()[0]))


def observe_cursor(rows: DataFrame, cursor_column: str) -> tuple[DataFrame, Observation]:
    """``rows`` instrumented so the action that consumes them also reports
    their largest cursor value, without a second pass."""
    obs = Observation(f"cursor_{cursor_column}")
    return rows.observe(obs, F.max(cursor_column).alias("top")), obs


def observed_top(obs: Observation) -> datetime | None:
    """The largest cursor value reported by an observation."""
    return from_collected(obs.get.get("top"))


def advance(previous: datetime | None, top: datetime | None) -> datetime | None:
    """The cursor after a run that saw ``top`` as its largest value."""
    if previous is None:
        return top
    if top is None:
        return previous
    return max(previous, top)


def with_next_cursor(rows: DataFrame, cursor_column: str) -> DataFrame:
    """``rows`` plus ``next_cursor``: their largest cursor value, on every row."""
    top = rows.agg(F.max(cursor_column)).first()[0]
    return rows.withColumn("next_cursor", F.lit(top).cast("timestamp"))


def receipt_day_end(received_at: Column) -> Column:
    """Midnight UTC after the receipt day: the run time that first sees the row."""
    return F.date_add(F.to_date(received_at), 1).cast("timestamp")


def with_daily_cursor(raw: DataFrame) -> DataFrame:
    """``raw`` plus ``cursor``: where a daily ingest's cursor stands when it first sees the row.

    Run r, at midnight after receipt day r, sees what has arrived by then. The cursor is
    the largest checked_at of all earlier receipt days, since rows that a run leaves
    out lie before it; on the first day it is null. Only one row per receipt day goes
    through a single task, so the cursor's history stays small whatever the log's size.
    """
    day = F.to_date("received_at")
    per_day = raw.groupBy(day.alias("_day")).agg(F.max("checked_at").alias("_day_max"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    history = per_day.select("_day", F.max("_day_max").over(earlier).alias("cursor"))
    return raw.withColumn("_day", day).join(F.broadcast(history), "_day", "left").drop("_day")


def strict_cursor_taken(raw: DataFrame) -> DataFrame:
    """``raw`` plus ``taken``: whether a daily strict-cursor ingest loads the row.

    Run r (at midnight after receipt day r) first takes everything, later runs
    take rows with checked_at at or above the cursor; the cursor after a run is
    the largest checked_at seen so far. Rows of a later receipt day can never
    be identical to rows taken earlier (their arrival times differ), so a row
    is taken exactly when it arrived on the first receipt day or its probe
    time is at or above the largest probe time of all earlier receipt days.
    Only one row per receipt day is shuffled to a single task, so the cursor
    history stays small whatever the log size.
    """
    day = F.to_date("received_at")
    per_day = raw.groupBy(day.alias("_day")).agg(F.max("checked_at").alias("_day_max"))
    history = per_day.select(
        "_day",
        F.max("_day_max")
        .over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_cursor"),
        (F.row_number().over(Window.orderBy("_day")) == 1).alias("_first"),
    )
    joined = raw.withColumn("_day", day).join(F.broadcast(history), "_day", "left")
    taken = F.col("_first") | F.coalesce(F.col("checked_at") >= F.col("_cursor"), F.lit(False))
    return joined.withColumn("taken", taken).drop("_day", "_cursor", "_first")
