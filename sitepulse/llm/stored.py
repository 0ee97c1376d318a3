"""Intermediate tables of jobs that take several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Shuffle files behind a written table are freed at once, and Python workers get whole texts in
#: smaller batches than by default, which bounds their memory.
SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table.

    A job of many steps thus needs disk for one step at a time, and lost executors cost
    later steps nothing.
    """
    conf = df.sparkSession.conf
    before = {name: conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    return df.sparkSession.read.parquet(path)
