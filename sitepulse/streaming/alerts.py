"""Alerts when a site goes down or comes back, raised as its probes land.

A site is judged by its newest probe so far: a probe that is not newer than all
taken before it changes nothing, so late probes, repeats and corrections never
raise or withdraw an alert. Between micro-batches only each site's last counting
probe is kept. Alerts and states are written under the number of their micro-batch,
so one that is run again after a stop replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitepulse.sinks.tables import write_table
from sitepulse.streaming.ingest import stream_bronze

ALERT_COLUMNS = ["website_name", "domain", "checked_at", "received_at", "alert"]
STATE_SCHEMA = "site struct<website_name: string, domain: string>, received_at timestamp, checked_at timestamp, failed boolean"


def site_probes(bronze: DataFrame) -> DataFrame:
    """One row per site and moment of probe and receipt, failed if all its bronze rows are errors."""
    return bronze.groupBy(F.struct("website_name", "domain").alias("site"), "received_at", "checked_at").agg(
        F.bool_and("is_error").alias("failed")
    )


def counting_probes(probes: DataFrame, states: DataFrame) -> DataFrame:
    """Probes newer than all that their site had before, with ``was_down``; the states come first and are not ``fresh``.

    A site's probes are taken hour by hour of receipt, so one with very many of them
    fills many groups. Each hour needs only the newest time and the last result before it.
    """
    taken = states.withColumn("fresh", F.lit(False)).unionByName(probes.withColumn("fresh", F.lit(True)))
    taken = taken.withColumn("hour", F.date_trunc("hour", "received_at"))
    hour, hours = ["site", "hour"], Window.partitionBy("site").orderBy("hour")
    newest = taken.groupBy(*hour).agg(F.max("checked_at").alias("newest")).select(
        *hour, F.max("newest").over(hours.rowsBetween(Window.unboundedPreceding, -1)).alias("newest_before")
    )
    before = Window.partitionBy(*hour).orderBy("fresh", "received_at", "checked_at").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest("newest_before", F.max("checked_at").over(before))
    counting = taken.join(newest, hour).withColumn("seen", seen).filter("seen is null or checked_at > seen")
    results = counting.groupBy(*hour).agg(F.max_by("failed", "checked_at").alias("result")).select(
        *hour, F.lag("result", 1, False).over(hours).alias("down_before")
    )
    previous = F.lag("failed").over(Window.partitionBy(*hour).orderBy("checked_at"))
    return counting.join(results, hour).select(
        "site", "received_at", "checked_at", "failed", "fresh", F.coalesce(previous, "down_before").alias("was_down")
    )


def start_alert_stream(spark: SparkSession, landing: str, target: str, states: str, checkpoint: str, schema) -> StreamingQuery:
    """Write alerts to ``target`` until the landed files are done.

    Landed files have no order among themselves, so one micro-batch takes all there are
    and orders their probes. Files must land in the order of receipt.
    """

    def write_alerts(bronze: DataFrame, number: int) -> None:
        session = bronze.sparkSession
        # Two places in turn: the states before this batch stay until the next one has begun.
        known = (
            session.read.schema(STATE_SCHEMA).parquet(f"{states}/{(number - 1) % 2}") if number
            else session.createDataFrame([], STATE_SCHEMA)
        )
        counting = counting_probes(site_probes(bronze), known).persist()
        alerts = counting.filter("fresh and failed != was_down").select(
            "site.*", "checked_at", "received_at", F.when(F.col("failed"), "down").otherwise("up").alias("alert")
        )
        write_table(alerts, f"{target}/batch={number}", mode="overwrite")
        last = counting.groupBy("site").agg(F.max_by(F.struct("received_at", "checked_at", "failed"), "checked_at").alias("last"))
        write_table(last.select("site", "last.*"), f"{states}/{number % 2}", mode="overwrite")
        counting.unpersist()

    return (
        stream_bronze(spark, landing, None, schema).writeStream.foreachBatch(write_alerts)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
