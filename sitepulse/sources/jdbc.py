"""Parallel reads of relational source tables.

A JDBC read split on a numeric column only covers rows whose column is not
NULL when the slices are built from bounds alone, so an explicit extra slice
for ``column IS NULL`` is added. The row multiset then does not depend on the
number of slices or on the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def slice_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """WHERE clauses that together cover every row exactly once.

    The first slice is open below and the last open above, so values outside
    [lower, upper] are read too; one more slice takes NULLs.
    """
    slices = max(1, slices)
    span = max(1, upper - lower + 1)
    step = max(1, -(-span // slices))
    cuts = [lower + i * step for i in range(1, slices) if lower + i * step <= upper]
    preds: list[str] = []
    prev = None
    for cut in cuts:
        preds.append(f"{column} < {cut}" if prev is None else f"{column} >= {prev} AND {column} < {cut}")
        prev = cut
    preds.append(f"{column} >= {prev}" if prev is not None else f"{column} IS NOT NULL")
    preds.append(f"{column} IS NULL")
    return preds


def read_jdbc_sliced(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    slices: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``slices`` + 1 parallel queries, NULL slice included."""
    return spark.read.jdbc(
        url,
        table,
        predicates=slice_predicates(column, lower, upper, slices),
        properties=properties or {},
    )


def read_jdbc_tables(
    spark: SparkSession, url: str, names: list[str], properties: dict[str, str] | None = None
) -> dict[str, DataFrame]:
    """One DataFrame per named table; a missing table fails at once."""
    return {n: spark.read.jdbc(url, n, properties=properties or {}) for n in names}
