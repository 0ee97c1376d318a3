"""Operational reports over the log, bronze and the fact.

All are grouped aggregations; where a report needs a second level (shares of
a site's total, the worst hour of a day) it works on the already aggregated
rows, never on raw probes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions import calendar, checks, metrics
from sitepulse.operators import silver
from sitepulse.operators.bronze import is_complete
from sitepulse.sources.incremental import receipt_day_end

# Arrival later than this after the probe counts as late (seconds).
LATE_AFTER_S = 3600


def lag_seconds(checked_at: str = "checked_at", received_at: str = "received_at"):
    """received_at - checked_at in seconds, to the microsecond, as double."""
    return (F.unix_micros(F.col(received_at)) - F.unix_micros(F.col(checked_at))) / 1e6


def late_arrival_report(raw: DataFrame, taken_flag: str = "taken") -> DataFrame:
    """Per probe day: rows, late rows, largest lag and rows a strict cursor
    ingest never loads.

    ``raw`` carries a boolean ``taken_flag`` telling whether the strict cursor
    ingest loads the row (see ``sitepulse.sources.incremental``).
    """
    lag = lag_seconds()
    return (
        raw.filter(F.col("checked_at").isNotNull())
        .groupBy(F.to_date("checked_at").alias("check_date"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(lag > LATE_AFTER_S).alias("n_late"),
            F.max(lag).alias("max_lag_s"),
            F.count_if(is_complete() & ~F.coalesce(F.col(taken_flag), F.lit(False))).alias("n_missed"),
        )
    )


def duplicate_delivery_report(bronze: DataFrame) -> DataFrame:
    """Per site name: bronze rows, rows kept by deduplication, rows removed,
    exact repeats and probe ids that received corrections within the site.

    Bronze is grouped once by full row content; the following levels work on
    those groups. Rows kept by deduplication are the distinct (url,
    checked_at) of a site, since the site is a function of the address.
    """
    cols = bronze.columns
    rows = bronze.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_site = rows.groupBy("website_name").agg(
        F.sum("_n").alias("bronze_rows"),
        F.sum(F.col("_n") - 1).alias("exact_repeats"),
    )
    kept = (
        rows.select("website_name", "url", "checked_at")
        .distinct()
        .groupBy("website_name")
        .agg(F.count(F.lit(1)).alias("kept_rows"))
    )
    corrected_per_site = (
        rows.filter(F.col("id").isNotNull())
        .groupBy("website_name", "id")
        .agg(*[(F.min(c) != F.max(c)).alias(c) for c in ("response_time_ms", "status_code")])
        .filter(F.col("response_time_ms") | F.col("status_code"))
        .groupBy("website_name")
        .agg(F.count(F.lit(1)).alias("corrected_ids"))
    )
    return (
        per_site.join(kept, "website_name", "left")
        .join(corrected_per_site, "website_name", "left")
        .select(
            "website_name",
            F.col("bronze_rows").cast("long"),
            F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
            (F.col("bronze_rows") - F.coalesce("kept_rows", F.lit(0))).cast("long").alias("removed_rows"),
            F.col("exact_repeats").cast("long"),
            F.coalesce("corrected_ids", F.lit(0)).cast("long").alias("corrected_ids"),
        )
    )


def website_status_mix(fact: DataFrame) -> DataFrame:
    """Share of each status group in a site name's probes."""
    counts = fact.groupBy("website_name", "status_group").agg(F.count(F.lit(1)).alias("n_checks"))
    total = F.sum("n_checks").over(Window.partitionBy("website_name"))
    return counts.withColumn("share_pct", metrics.percentage(F.col("n_checks"), total))


def daily_site_report(sla: DataFrame, hourly: DataFrame) -> DataFrame:
    """Daily SLA figures per site with the day's worst hour by mean latency
    (ties to the earliest hour)."""
    worst = hourly.groupBy("website_name", "check_date").agg(
        F.max_by(
            F.struct(
                F.col("check_hour").alias("worst_hour"),
                F.col("avg_response_time_ms").alias("worst_hour_avg_ms"),
                F.col("error_count").alias("worst_hour_errors"),
            ),
            F.struct(F.col("avg_response_time_ms"), (-F.col("check_hour")).alias("h")),
        ).alias("w")
    )
    return sla.join(worst, ["website_name", "check_date"], "left").select(
        "website_name",
        "check_date",
        "total_checks",
        "sla_breach_count",
        "sla_breach_percentage",
        F.col("w.worst_hour").alias("worst_hour"),
        F.col("w.worst_hour_avg_ms").alias("worst_hour_avg_ms"),
        F.col("w.worst_hour_errors").alias("worst_hour_errors"),
    )


def weekly_health_scores(fact: DataFrame) -> DataFrame:
    """Health summary per site key and ISO week (weeks start on Monday)."""
    weekly = fact.withColumn("week_start", calendar.week_start(F.col("check_date")))
    agg = weekly.groupBy("website_key", "week_start", "website_name", "domain").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if("is_success").alias("_ok"),
        F.count_if("is_error").alias("_err"),
        F.count_if("sla_breach").alias("_sla"),
    )
    total = F.col("total_checks")
    rates = agg.withColumns(
        {
            "uptime_percentage": metrics.percentage(F.col("_ok"), total),
            "error_rate": metrics.percentage(F.col("_err"), total),
            "sla_breach_percentage": metrics.percentage(F.col("_sla"), total),
        }
    )
    return rates.select(
        "website_key",
        "week_start",
        "website_name",
        "domain",
        "total_checks",
        "uptime_percentage",
        "error_rate",
        "sla_breach_percentage",
        metrics.health_score(
            F.col("uptime_percentage"), F.col("error_rate"), F.col("sla_breach_percentage")
        ).alias("health_score"),
    )


# Rank accuracy of the approximate percentiles: relative rank error 1/accuracy.
PERCENTILE_ACCURACY = 10_000
# Target relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_latency_percentiles(fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p95 and p99 latency per site name from mergeable
    quantile sketches: partial sketches are built map-side, so a site with a
    large share of all probes never gathers its raw values in one task."""
    q = F.percentile_approx("response_time_ms", [0.5, 0.95, 0.99], accuracy)
    return fact.groupBy("website_name").agg(
        F.count(F.lit(1)).alias("n_checks"), q.alias("_q")
    ).select(
        "website_name",
        "n_checks",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


def approx_daily_unique_websites(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact checks and a HyperLogLog++ estimate of distinct site names per day."""
    return fact.groupBy("check_date").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.approx_count_distinct("website_name", rsd).alias("approx_unique_websites"),
    )


def probe_region_latency(dedup: DataFrame) -> DataFrame:
    """Per probe agent region and day: probes, mean and exact p95 latency,
    error rate and SLA breach percentage, to tell a failing agent from a
    failing site. Probes without a region form their own group (NULL)."""
    ms = F.col("response_time_ms")
    agg = dedup.groupBy("probe_region", "check_date").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.avg(ms).alias("avg_response_time_ms"),
        F.percentile(ms, 0.95).alias("p95_latency_ms"),
        F.count_if("is_error").alias("_err"),
        F.count_if(ms >= checks.SLA_THRESHOLD_MS).alias("_sla"),
    )
    total = F.col("total_checks")
    return agg.select(
        "probe_region",
        "check_date",
        "total_checks",
        "avg_response_time_ms",
        "p95_latency_ms",
        metrics.percentage(F.col("_err"), total).alias("error_rate"),
        metrics.percentage(F.col("_sla"), total).alias("sla_breach_percentage"),
    )


#: Days in each of the two periods that a latency trend compares.
TREND_DAYS = 7


def latency_trends(fact: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Per site and day: mean latency, the mean of the last ``days`` calendar days and of those before.

    Means come from daily sums, so every probe weighs the same, and the frames reach
    over calendar days: days without probes neither count nor widen them.
    """
    site = ["website_key", "website_name", "domain"]
    daily = fact.groupBy(*site, "check_date").agg(
        F.sum("response_time_ms").alias("total"), F.count("response_time_ms").alias("n")
    )
    by_day = Window.partitionBy(*site).orderBy(F.unix_date("check_date"))

    def mean(first: int, last: int):
        frame = by_day.rangeBetween(first, last)
        return F.try_divide(F.sum("total").over(frame), F.sum("n").over(frame))

    return daily.select(
        "website_key", "check_date", "website_name", "domain", F.try_divide("total", "n").alias("avg_response_time_ms"),
        mean(1 - days, 0).alias("avg_7d_ms"), mean(1 - 2 * days, -days).alias("prev_7d_ms"),
    ).withColumn("trend_ratio", F.when(F.col("prev_7d_ms") > 0, F.col("avg_7d_ms") / F.col("prev_7d_ms")))


def error_remedy_report(dedup: DataFrame) -> DataFrame:
    """Per site and error code: how often, from when to when, and the remedy suggested most often.

    Remedies are counted before the best is chosen, so a site with very many errors
    reaches that step as one row per remedy.
    """
    code = ["website_name", "domain", "status_code"]
    remedies = dedup.filter("is_error").groupBy(*code, "fix").agg(
        F.count(F.lit(1)).alias("n"), F.min("checked_at").alias("first"), F.max("checked_at").alias("last")
    )
    return remedies.groupBy(*code).agg(
        F.sum("n").alias("n_errors"), F.min("first").alias("first_error_at"), F.max("last").alias("last_error_at"),
        F.min(F.struct((-F.col("n")).alias("n"), "fix")).alias("top"),
    ).select(*code, "n_errors", "first_error_at", "last_error_at", F.col("top.fix").alias("top_fix"),
             (-F.col("top.n")).alias("top_fix_count"))


def lagged_merge_missed_report(replayed: DataFrame, lag_s: int = LATE_AFTER_S) -> DataFrame:
    """Per probe day: complete rows, those a daily ingest with a lag never reads, and the lag they needed.

    ``replayed`` has the column ``cursor``, where the ingest's cursor stood in the first run that could
    see the row (see ``sitepulse.sources.incremental``). The cursor only moves on, so a row that this run
    leaves out is never read. It is lost if no row that was read has its id, else a repeat or correction.
    """
    behind = F.unix_micros("cursor") - F.unix_micros("checked_at")
    rows = replayed.filter(is_complete()).select(
        "id", F.to_date("checked_at").alias("check_date"), behind.alias("behind"),
        F.coalesce(behind > lag_s * 1_000_000, F.lit(False)).alias("missed"),
    )
    missed = rows.filter("missed")
    # Only ids of missed rows matter, and these are few.
    loaded = rows.filter("not missed").select("id").join(missed.select("id").distinct(), "id", "left_semi").distinct()
    lost = missed.join(loaded, "id", "left_anti").groupBy("check_date").agg(F.count(F.lit(1)).alias("n_lost"))
    return rows.groupBy("check_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("missed").alias("n_missed"),
        (F.max(F.when(F.col("missed"), F.col("behind"))) / 1e6).alias("needed_lag_s"),
    ).join(lost, "check_date", "left").select(
        "check_date", "n_rows", "n_missed", F.coalesce("n_lost", F.lit(0)).alias("n_lost"), "needed_lag_s"
    )


def daily_figures_settling(bronze: DataFrame) -> DataFrame:
    """How each day's checks and errors change from one daily report to the next, until they are final.

    A report at midnight knows what arrived before it. Per address and probe time, the probe
    kept by deduplication is followed from report to report; a day's figures move by what
    changes there, so no report is computed anew.
    """
    probe = ["url", "checked_at"]
    known_at = receipt_day_end(F.col("received_at"))
    rows = bronze.withColumn("known_at", known_at)
    best = silver.latest_load_first(bronze.columns)
    # One row per probe and report first, so copies are dropped before they are moved.
    newest = rows.withColumn("n", F.row_number().over(Window.partitionBy(*probe, "known_at").orderBy(*best))).filter("n = 1")
    by_report = Window.partitionBy(*probe).orderBy("known_at")
    ranked = newest.withColumn("rank", F.row_number().over(Window.partitionBy(*probe).orderBy(*best)))
    kept = ranked.withColumn("failed", F.min(F.struct("rank", "is_error")).over(by_report)["is_error"].cast("int"))
    moves = kept.select(
        "check_date", "known_at", F.lag("failed").over(by_report).alias("before"), "failed"
    ).groupBy("check_date", "known_at").agg(
        F.count_if(F.col("before").isNull()).alias("checks"), F.sum(F.col("failed") - F.coalesce("before", F.lit(0))).alias("errors")
    ).filter("checks <> 0 or errors <> 0")
    by_day = Window.partitionBy("check_date").orderBy("known_at")
    total, errors = F.sum("checks").over(by_day), F.sum("errors").over(by_day)
    return moves.select(
        "check_date", "known_at", F.date_diff(F.to_date("known_at"), F.date_add("check_date", 1)).alias("days_after"),
        total.alias("total_checks"), errors.alias("total_errors"), F.lead("known_at").over(by_day).isNull().alias("is_final"),
    ).select(
        "check_date", "known_at", "days_after", "total_checks", "total_errors",
        metrics.percentage(F.col("total_errors"), F.col("total_checks")).alias("error_rate"), "is_final",
    )
