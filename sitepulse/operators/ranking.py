"""Competition ranks over a whole table without gathering it in one task.

``rank()`` over an unpartitioned window moves every row to a single task.
Here the distinct values of each ranked column are counted first (a value
shared by many rows becomes one row), the counts of all ranked columns are
stacked into one table, range-partitioned by (column, value) and checkpointed
once, each range computes its running counts with a window confined to that
range and column, and a table of range totals (one row per partition and
column, broadcast) supplies each range's offset. The rank of a value is one
plus the number of rows ordered before it: ties share a rank and the next
rank skips, as with SQL ``RANK``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.session import ensure_checkpoint_dir


def competition_ranks(df: DataFrame, specs: list[tuple[str, bool, str]]) -> DataFrame:
    """``df`` plus one rank column per ``(column, descending, out)`` spec.

    Ranked columns must be numeric; NULLs are ordered last.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stacked = []
    for i, (column, descending, _) in enumerate(specs):
        value = F.col(column).cast("double")
        stacked.append(
            df.groupBy(F.col(column).isNull().alias("_null"), value.alias("_v"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_m", F.lit(i))
            .withColumn("_s", -F.col("_v") if descending else F.col("_v"))
        )
    order = [F.col("_m").asc(), F.col("_null").asc(), F.col("_s").asc()]
    ranged = (
        reduce(DataFrame.unionByName, stacked)
        .repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    earlier = Window.partitionBy("_part", "_m").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    totals = ranged.groupBy("_part", "_m").agg(F.sum("_n").alias("_total"))
    offsets = totals.select(
        "_part",
        "_m",
        F.coalesce(
            F.sum("_total").over(
                Window.partitionBy("_m").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    ranks = local.join(F.broadcast(offsets), ["_part", "_m"]).select(
        "_m", "_null", "_v", (F.col("_before") + F.col("_offset") + 1).cast("long").alias("_rank")
    )
    out = df
    for i, (column, _, name) in enumerate(specs):
        r = ranks.filter(F.col("_m") == i).select(
            F.col("_null").alias("_rn_null"), F.col("_v").alias("_rn_v"), F.col("_rank").alias(name)
        )
        cond = (F.col(column).isNull() == F.col("_rn_null")) & F.col(column).cast("double").eqNullSafe(
            F.col("_rn_v")
        )
        out = out.join(r, cond, "left").drop("_rn_null", "_rn_v")
    return out


def competition_rank(df: DataFrame, column: str, descending: bool, out: str) -> DataFrame:
    """``df`` plus ``out``: the rank of ``column``, NULLs ordered last."""
    return competition_ranks(df, [(column, descending, out)])
