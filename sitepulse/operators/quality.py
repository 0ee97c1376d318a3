"""Declarative column rules and their evaluation.

A rule returns violating rows; it passes when there are none. The suite
evaluates every rule into one report table in a single job: row rules
(not-null, accepted values) of a table share one aggregation pass, unique
rules group by their column, and relationship rules are anti joins. Because
all rules form one plan, identical subplans such as the deduplication under
the four silver views are computed once and reused by every branch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dq_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (empty strings are not NULL)."""
    return df.filter(F.col(column).isNull())


def dq_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with counts ``n``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def dq_accepted_values(df: DataFrame, column: str, accepted: list) -> DataFrame:
    """Non-NULL values of ``column`` outside ``accepted``, with counts ``n``."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def dq_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field``."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return child.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    rule: str
    accepted: tuple = ()
    parent: str = ""
    parent_field: str = ""


def _not_null(model: str, columns: list[str]) -> list[Rule]:
    return [Rule(model, c, "not_null") for c in columns]


def model_rules(columns_of: dict[str, list[str]]) -> list[Rule]:
    """The declared rules of the silver and gold models (107 in all).

    ``columns_of`` maps model names to their column lists; models tested on
    every column take them from there.
    """
    def every(model: str) -> list[Rule]:
        return _not_null(model, columns_of[model])

    rules: list[Rule] = []
    rules += every("dim_website") + [Rule("dim_website", "website_key", "unique")]
    rules += every("dim_time") + [Rule("dim_time", "time_key", "unique")]
    rules += [
        Rule("dim_time", "check_month", "accepted_values", tuple(range(1, 13))),
        Rule("dim_time", "quarter", "accepted_values", (1, 2, 3, 4)),
        Rule("dim_time", "check_hour", "accepted_values", tuple(range(24))),
    ]
    rules += every("dim_status") + [Rule("dim_status", "status_key", "unique")]
    rules += _not_null(
        "fct_website_checks", ["check_key", "website_key", "time_key", "status_key", "response_time_ms"]
    )
    rules += [
        Rule("fct_website_checks", "check_key", "unique"),
        Rule("fct_website_checks", "time_key", "relationships", parent="dim_time", parent_field="time_key"),
        Rule("fct_website_checks", "website_key", "relationships", parent="dim_website",
             parent_field="website_key"),
        Rule("fct_website_checks", "status_key", "relationships", parent="dim_status",
             parent_field="status_key"),
    ]
    rules += _not_null("int_website_dedup", ["website_name", "domain", "url", "checked_at"])
    rules += _not_null(
        "int_latency_metrics", [c for c in columns_of["int_latency_metrics"] if c != "p95_latency_ms"]
    ) + [Rule("int_latency_metrics", "website_name", "unique")]
    rules += _not_null(
        "int_error_metrics",
        ["website_name", "total_requests", "success_rate", "error_rate", "redirect_rate"],
    ) + [Rule("int_error_metrics", "website_name", "unique")]
    rules += _not_null(
        "int_check_enrichment", ["id", "health_status", "sla_breach", "performance_bucket", "status_code"]
    )
    rules += every("gold_website_rankings") + [Rule("gold_website_rankings", "website_name", "unique")]
    rules += every("gold_website_health_summary") + [
        Rule("gold_website_health_summary", "website_key", "unique"),
        Rule("gold_website_health_summary", "website_key", "relationships", parent="dim_website",
             parent_field="website_key"),
    ]
    rules += every("gold_sla_monitoring")
    rules += _not_null(
        "gold_hourly_performance",
        [c for c in columns_of["gold_hourly_performance"]
         if c not in ("check_date", "error_count", "success_count")],
    )
    rules += every("gold_executive_kpis")
    rules += every("gold_error_trends") + [Rule("gold_error_trends", "check_date", "unique")]
    return rules


def _report_row(model: str, column: str, rule: str, failures: Column) -> list[Column]:
    return [
        F.lit(model).alias("model_name"),
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        failures.cast("long").alias("failures"),
    ]


def evaluate_rules(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """One report row per rule: model, column, rule, failures, passed."""
    parts: list[DataFrame] = []
    by_model: dict[str, list[Rule]] = {}
    for r in rules:
        if r.rule in ("not_null", "accepted_values"):
            by_model.setdefault(r.model, []).append(r)
    for model, rs in by_model.items():
        counts = []
        for i, r in enumerate(rs):
            c = F.col(r.column)
            bad = c.isNull() if r.rule == "not_null" else (c.isNotNull() & ~c.isin(list(r.accepted)))
            counts.append(F.count_if(bad).alias(f"r{i}"))
        agg = tables[model].agg(*counts)
        entries = [
            F.struct(*_report_row(r.model, r.column, r.rule, F.col(f"r{i}"))) for i, r in enumerate(rs)
        ]
        parts.append(agg.select(F.explode(F.array(*entries)).alias("x")).select("x.*"))
    for r in rules:
        if r.rule == "unique":
            dupes = dq_unique(tables[r.model], r.column).agg(F.count(F.lit(1)).alias("f"))
            parts.append(dupes.select(*_report_row(r.model, r.column, r.rule, F.col("f"))))
        elif r.rule == "relationships":
            orphans = dq_relationships(
                tables[r.model].select(r.column), r.column, tables[r.parent], r.parent_field
            ).agg(F.count(F.lit(1)).alias("f"))
            parts.append(orphans.select(*_report_row(r.model, r.column, r.rule, F.col("f"))))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)
