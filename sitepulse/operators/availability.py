"""Outages of sites, and what follows from them: shared failures and monthly availability.

A site with a third of all probes must not become one task, so time is cut into
slices. Runs of failing probes are found within each slice of a site; only the runs
that touch a border, at most two a slice, are then put together across slices.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.session import from_collected

SITE = ["website_key", "website_name", "domain"]
#: Failing probes further apart than this belong to different outages.
MAX_GAP = timedelta(hours=24)
#: Moments of one site that a task orders at once.
SLICE_INSTANTS = 1_000_000
DAY = timedelta(days=1)
_MICROSECOND = timedelta(microseconds=1)


def site_instants(fact: DataFrame) -> DataFrame:
    """A site's probes at one moment as one row, which is ``down`` if all of them failed."""
    return fact.groupBy(*SITE, "checked_at").agg(
        F.bool_and("is_error").alias("down"), F.count(F.lit(1)).alias("n_probes")
    )


def slice_length(instants: DataFrame, target: int = SLICE_INSTANTS) -> timedelta:
    """Length of a slice that holds about ``target`` moments of the busiest site; a day at most."""
    per_site = instants.groupBy(*SITE).agg(
        F.count(F.lit(1)).alias("n"), (F.unix_seconds(F.max("checked_at")) - F.unix_seconds(F.min("checked_at"))).alias("span")
    )
    shortest = per_site.agg(F.min(F.col("span") * target / F.col("n"))).first()[0]
    return DAY if shortest is None else min(DAY, max(timedelta(minutes=1), timedelta(seconds=int(shortest))))


def _slice_of(time: Column, length: timedelta) -> Column:
    return F.floor(F.unix_micros(time) / (length // _MICROSECOND))


def outages(instants: DataFrame, max_gap: timedelta = MAX_GAP, slice_by: timedelta = DAY) -> DataFrame:
    """Longest runs of failing moments of each site, with the moment of recovery.

    No moment at which the site was up lies in a run, and from each to the next at most
    ``max_gap`` passes. ``recovered_at`` is the moment after the run if the site was up
    then and it came within ``max_gap``, else null. ``slice_by`` changes no result.
    """

    def near(earlier: Column, later: Column) -> Column:
        return F.unix_micros(later) - F.unix_micros(earlier) <= max_gap // _MICROSECOND

    at = F.col("checked_at")
    sliced = instants.withColumn("slice", _slice_of(at, slice_by))
    inside = Window.partitionBy(*SITE, "slice").orderBy("checked_at")
    moment = F.struct("checked_at", "down")
    marked = sliced.withColumns({"before": F.lag(moment).over(inside), "after": F.lead(moment).over(inside)})
    begins = F.col("down") & ~F.coalesce(F.col("before.down") & near(F.col("before.checked_at"), at), F.lit(False))
    recovery = F.when(~F.col("after.down") & near(at, F.col("after.checked_at")), F.col("after.checked_at"))
    runs = (
        marked.withColumn("run", F.sum(begins.cast("int")).over(inside)).filter("down")
        .groupBy(*SITE, "slice", "run").agg(
            F.min(at).alias("outage_start"), F.max(at).alias("outage_end"), F.sum("n_probes").alias("failed_probes"),
            F.max(recovery).alias("recovered_at"),
            F.bool_or(F.col("before").isNull()).alias("opens"), F.bool_or(F.col("after").isNull()).alias("closes"),
        )
    )

    # What each slice's neighbours hold at the border: one row a slice, whatever the site's size.
    over_slices = Window.partitionBy(*SITE).orderBy("slice")
    borders = sliced.groupBy(*SITE, "slice").agg(F.min(moment).alias("first"), F.max(moment).alias("last")).select(
        *SITE, "slice", F.lag("last").over(over_slices).alias("before"), F.lead("first").over(over_slices).alias("after")
    )
    start, end = F.col("outage_start"), F.col("outage_end")
    continues = F.col("opens") & F.coalesce(F.col("before.down") & near(F.col("before.checked_at"), start), F.lit(False))
    later = F.when(~F.col("after.down") & near(end, F.col("after.checked_at")), F.col("after.checked_at"))
    joined = (
        runs.filter("opens or closes").join(borders, [*SITE, "slice"])
        .withColumn("recovered_at", F.when(F.col("closes"), later).otherwise(F.col("recovered_at")))
        .withColumn("chain", F.sum((~continues).cast("int")).over(Window.partitionBy(*SITE).orderBy("outage_start")))
        .groupBy(*SITE, "chain").agg(
            F.min(start).alias("outage_start"), F.max(end).alias("outage_end"), F.sum("failed_probes").alias("failed_probes"),
            F.max_by("recovered_at", "outage_end").alias("recovered_at"),
        )
    )
    columns = [*SITE, "outage_start", "outage_end", "failed_probes", "recovered_at"]
    return runs.filter("not (opens or closes)").select(*columns).unionByName(joined.select(*columns))


def monitoring_gaps(instants: DataFrame, max_gap: timedelta = MAX_GAP, slice_by: timedelta = DAY) -> DataFrame:
    """Times of more than ``max_gap`` in which a site was not probed.

    A gap lies between two moments of a site, or between its last one and the end of the
    log; that one has no ``gap_end``. ``down_before`` tells whether the site was down when it began.
    """
    # Two moments in one slice are never far enough apart, so the slices' first and last ones do.
    length = min(slice_by, max_gap)
    end = from_collected(instants.agg(F.max("checked_at")).first()[0])
    slices = instants.groupBy(*SITE, _slice_of(F.col("checked_at"), length).alias("slice")).agg(
        F.min("checked_at").alias("first"), F.max(F.struct("checked_at", "down")).alias("last")
    )
    following = F.lead("first").over(Window.partitionBy(*SITE).orderBy("slice"))
    start = F.col("last.checked_at")
    passed = F.unix_micros(F.coalesce("gap_end", F.lit(end).cast("timestamp"))) - F.unix_micros(start)
    return slices.withColumn("gap_end", following).filter(passed > max_gap // _MICROSECOND).select(
        "website_key", start.alias("gap_start"), "website_name", "domain", "gap_end", (passed / 1e6).alias("gap_s"),
        F.col("last.down").alias("down_before"),
    )


def concurrent_outages(found: DataFrame, fact: DataFrame, slice_by: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per probed day: sites probed, most sites down at one moment, and the first such moment.

    Every outage adds one when it starts and takes one away when it is over. The sum up
    to each moment runs within a slice of time; what earlier slices leave over is
    one number per slice. A day's first moment counts, so that outages over midnight do.
    """
    days = fact.groupBy("check_date", "website_key").agg(F.lit(1)).groupBy("check_date").agg(
        F.count(F.lit(1)).alias("sites_probed")
    )
    # A site without a recovery is down up to its last failing probe, that moment included.
    over = F.coalesce(F.unix_micros("recovered_at"), F.unix_micros("outage_end") + 1)
    changes = found.select(F.explode(F.array(
        F.struct(F.unix_micros("outage_start").alias("at"), F.lit(1).alias("change")),
        F.struct(over.alias("at"), F.lit(-1).alias("change")),
    )).alias("c")).select("c.*")
    midnights = days.select(F.unix_micros(F.col("check_date").cast("timestamp")).alias("at"), F.lit(0).alias("change"))
    moments = (
        changes.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change"))
        .withColumn("slice", F.floor(F.col("at") / (slice_by // _MICROSECOND)))
    )
    carried = moments.groupBy("slice").agg(F.sum("change").alias("change")).select(
        "slice", F.sum("change").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("carried")
    )
    down = F.sum("change").over(Window.partitionBy("slice").orderBy("at")) + F.coalesce("carried", F.lit(0))
    at = F.timestamp_micros("at")
    peaks = moments.join(carried, "slice").select(at.alias("at"), down.alias("down")).groupBy(
        F.to_date("at").alias("check_date")
    ).agg(F.min(F.struct((-F.col("down")).alias("n"), "at")).alias("peak"))
    n = -F.col("peak.n")
    return days.join(peaks, "check_date").select(
        "check_date", "sites_probed", n.alias("peak_sites_down"), F.when(n > 0, F.col("peak.at")).alias("peak_at")
    )


def monthly_site_availability(found: DataFrame, fact: DataFrame) -> DataFrame:
    """Per site and calendar month with probes: outages begun, seconds down and availability.

    An outage lasts until recovery or else its last failing probe, and is split where a month ends.
    """
    month = F.trunc("check_date", "month").alias("month_start")
    probed = fact.select(*SITE, "check_date").distinct().select(*SITE, month).distinct()
    end = F.coalesce("recovered_at", "outage_end")

    def first_of_month(time: Column) -> Column:
        return F.trunc(time, "month")

    def micros(day: Column) -> Column:
        return F.unix_micros(day.cast("timestamp"))

    start = F.col("month_start")
    after = F.add_months(start, 1)
    parts = (
        found.withColumn("end", end)
        .withColumn("month_start", F.explode(F.sequence(
            first_of_month(F.col("outage_start")), first_of_month(F.col("end")), F.expr("interval 1 month")
        )))
        .groupBy("website_key", "month_start").agg(
            F.count_if(first_of_month(F.col("outage_start")) == start).alias("n_outages"),
            F.sum(F.least(F.unix_micros("end"), micros(after)) - F.greatest(F.unix_micros("outage_start"), micros(start)))
            .alias("down"),
        )
    )
    down_s = F.coalesce(F.col("down"), F.lit(0)) / 1e6
    return probed.join(parts, ["website_key", "month_start"], "left").select(
        "website_key", "month_start", "website_name", "domain", F.coalesce("n_outages", F.lit(0)).alias("n_outages"),
        down_s.alias("downtime_s"), ((1 - down_s / (F.date_diff(after, start) * 86400)) * 100).alias("availability_pct"),
    )
