"""Hand-worked boundary rows and small scenarios with expected values."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.functions import checks, metrics
from sitepulse.operators import bronze as bronze_ops
from sitepulse.operators import gold, quality, silver
from sitepulse.plans import models as model_plan
from sitepulse.session import new_workspace
from sitepulse.sinks import keyed
from sitepulse.sources.tables import CHECK_LOG_SCHEMA

UTC = dt.timezone.utc
RAW_SCHEMA = T.StructType(CHECK_LOG_SCHEMA.fields + [T.StructField("probe_region", T.StringType())])


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


# Made-up probes placed on every bucket, status and calendar boundary.
BOUNDARY = [
    (1, " HTTPS://Alpha.com/ ", 200, "m", 199.0, " Retry ", ts(2024, 1, 5, 8, 59, 59)),
    (2, "http://alpha.com", 200, "m", 200.0, " Retry ", ts(2024, 1, 5, 9, 0, 0)),
    (3, "alpha.com/a//", 301, "m", 200.5, " Retry ", ts(2024, 1, 5, 18, 59, 59)),
    (4, "alpha.com", 404, "m", 800.0, " Retry ", ts(2024, 1, 5, 19, 0, 0)),
    (5, "https://www.beta.org", 200, "m", 1000.0, " Retry ", ts(2024, 1, 6, 10, 0, 0)),
    (6, "https://www.gamma.org", 503, "m", 3000.0, " Retry ", ts(2024, 1, 6, 10, 30, 0)),
    (7, "user@alpha.co.uk:8080/x", 999, "m", 801.0, " Retry ", ts(2024, 1, 7, 0, 0, 0)),
    (8, "https://", 102, "m", 2000.0, " Retry ", ts(2024, 12, 30, 12, 0, 0)),
]


@pytest.fixture(scope="module")
def chain(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [r + (r[6] + dt.timedelta(minutes=1), "eu") for r in BOUNDARY]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    b = bronze_ops.bronze_checks(raw, ts(2024, 2, 1))
    lazy = model_plan.build_silver(b)
    fact = model_plan.build_fact(lazy)
    return b, lazy, fact


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_bronze_boundaries(chain):
    b, lazy, fact = chain
    rows = by_id(b)
    assert [rows[i]["website_name"] + "," + rows[i]["domain"] for i in range(1, 9)] == [
        "alpha,com", "alpha,com", "alpha,com", "alpha,com", "www,org", "www,org", "alpha,uk", "unknown,unknown"]
    assert [rows[i]["performance_bucket"] for i in range(1, 9)] == [
        "fast", "fast", "critical", "moderate", "slow", "critical", "slow", "critical"]
    assert [rows[i]["status_group"] for i in range(1, 9)] == [
        "success", "success", "redirection", "client_error", "success", "server_error", "invalid_error",
        "invalid_error"]
    assert rows[7]["status_message"] == "Invalid"
    assert rows[1]["fix"] == "retry"
    assert rows[8]["url"] == ""
    assert not rows[8]["is_error"]
    assert [rows[i]["is_slow_response"] for i in range(1, 9)] == [False] * 5 + [True, False, True]


def test_silver_boundaries(chain):
    b, lazy, fact = chain
    f = by_id(fact)
    assert [f[i]["performance_bucket"] for i in range(1, 9)] == [
        "fast", "moderate", "moderate", "moderate", "slow", "very_slow", "moderate", "slow"]
    assert [f[i]["health_status"] for i in range(1, 9)] == [
        "healthy", "healthy", "healthy", "critical", "degraded", "critical", "critical", "critical"]
    assert [f[i]["sla_breach"] for i in range(1, 9)] == [False] * 4 + [True, True, False, True]
    d = by_id(lazy["int_website_dedup"])
    assert [d[i]["is_weekend"] for i in range(1, 9)] == [False] * 4 + [True, True, True, False]
    assert [d[i]["is_business_hour"] for i in range(1, 9)] == [
        False, True, True, False, True, True, False, True]
    assert d[7]["check_day_of_week"] == 0
    times = {r["check_date"]: r for r in lazy["dim_time"].collect()}
    last = times[dt.date(2024, 12, 30)]
    assert (last["check_year"], last["quarter"], last["week_of_year"]) == (2024, 4, 1)
    assert lazy["dim_website"].count() == 4
    assert lazy["dim_status"].count() == 6
    assert len(times) == 4
    assert fact.filter(F.col("website_key").isNull() | F.col("time_key").isNull()
                       | F.col("status_key").isNull()).count() == 0


def test_gold_boundaries(chain):
    b, lazy, fact = chain
    hs = {(r["website_name"], r["domain"]): r for r in gold.gold_website_health_summary(fact).collect()}
    a = hs[("alpha", "com")]
    assert (a["total_checks"], a["successful_checks"], a["failed_checks"]) == (4, 2, 1)
    assert a["avg_response_time_ms"] == pytest.approx(349.875)
    assert a["p95_latency_ms"] == pytest.approx(710.075)
    assert (a["uptime_percentage"], a["error_rate"], a["sla_breach_percentage"], a["health_score"]) == (
        50.0, 25.0, 0.0, 97.5)
    w = hs[("www", "org")]
    assert (w["p95_latency_ms"], w["health_score"]) == (pytest.approx(2900.0), 55.0)
    assert hs[("alpha", "uk")]["health_score"] == 50.0
    assert hs[("unknown", "unknown")]["health_score"] == 70.0
    rk = {r["website_name"]: r for r in gold.gold_website_rankings(fact).collect()}
    assert (rk["alpha"]["avg_response_time_ms"], rk["alpha"]["error_rate"]) == (pytest.approx(440.1), 40.0)
    assert [(rk[n]["fastest_rank"], rk[n]["error_rank"], rk[n]["sla_rank"]) for n in ("alpha", "www", "unknown")] == [
        (1, 1, 3), (2, 2, 1), (2, 3, 2)]
    k = gold.gold_executive_kpis(fact).first()
    assert (k["total_checks"], k["total_websites"], k["successful_checks"], k["failed_checks"],
            k["sla_breach_count"]) == (8, 3, 3, 3, 3)
    assert k["avg_response_time_ms"] == pytest.approx(1025.0625)
    assert (k["uptime_percentage"], k["error_rate"], k["sla_breach_percentage"]) == (37.5, 37.5, 37.5)
    trend = [r["error_rate"] for r in gold.gold_error_trends(fact).orderBy("check_date").collect()]
    assert trend == [25.0, 50.0, 100.0, 0.0]


def test_empty_fact_gives_one_kpi_row(chain):
    b, lazy, fact = chain
    empty = fact.limit(0)
    rows = gold.gold_executive_kpis(empty).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["total_checks"], r["total_websites"]) == (0, 0)
    assert r["successful_checks"] is None and r["avg_response_time_ms"] is None
    assert (r["uptime_percentage"], r["error_rate"], r["sla_breach_percentage"]) == (0.0, 0.0, 0.0)
    assert gold.gold_hourly_performance(empty).count() == 0


def test_rounding_and_health_edges(spark):
    df = spark.createDataFrame([(23, 160), (23, 4000), (0, 0)], "n long, t long")
    got = df.select(metrics.percentage(F.col("n"), F.col("t")).alias("p"),
                    metrics.scaled_rate(F.col("n"), F.col("t")).alias("s")).collect()
    assert [(r.p, r.s) for r in got] == [(14.37, 14.38), (0.57, 0.57), (0.0, 0.0)]
    h = spark.createDataFrame([(200, 499.0, False), (200, 500.0, False), (200, 1999.0, False),
                               (200, None, False), (404, 100.0, False)], "c int, ms double, e boolean")
    labels = [r[0] for r in h.select(checks.health_status(F.col("c"), F.col("ms"), F.col("e"))).collect()]
    assert labels == ["healthy", "degraded", "degraded", "unknown", "warning"]
    scores = spark.createDataFrame([(100.0, 0.0, 0.0), (0.0, 100.0, 100.0)], "u double, e double, s double")
    got = [r[0] for r in scores.select(metrics.health_score(F.col("u"), F.col("e"), F.col("s"))).collect()]
    assert got == [120.0, 20.0]


def test_incomplete_rows_are_dropped_with_reason(spark):
    base = BOUNDARY[0]
    rows = []
    for i in (2, 1, 5, 4, 3):
        r = list(base) + [base[6], "eu"]
        r[i] = None
        rows.append(tuple(r))
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    assert bronze_ops.bronze_checks(raw, ts(2024, 2, 1)).count() == 0
    reasons = [r["reason"] for r in bronze_ops.with_missing_reason(raw).collect()]
    assert reasons == ["status_code", "url", "fix", "response_time_ms", "status_message"]


def test_dedup_keeps_latest_load(spark, chain):
    b, _, _ = chain
    again = spark.createDataFrame(
        [(1, "alpha.com", 200, "m", 50.0, " Retry ", ts(2024, 1, 5, 8, 59, 59), ts(2024, 1, 6), "eu")], RAW_SCHEMA)
    later = bronze_ops.bronze_checks(again, ts(2024, 2, 2))
    d = silver.int_website_dedup(b.unionByName(later))
    kept = d.filter(F.col("checked_at") == F.lit(ts(2024, 1, 5, 8, 59, 59))).collect()
    assert len(kept) == 1 and kept[0]["response_time_ms"] == 50.0


def test_missing_id_gets_hashed_key(spark):
    row = list(BOUNDARY[0])
    row[0] = None
    raw = spark.createDataFrame([tuple(row) + (row[6], "eu")], RAW_SCHEMA)
    b = bronze_ops.bronze_checks(raw, ts(2024, 2, 1))
    fact = model_plan.build_fact(model_plan.build_silver(b))
    key = fact.first()["check_key"]
    assert len(key) == 32 and all(c in "0123456789abcdef" for c in key)


def test_keyed_loads(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    batch = spark.createDataFrame([(2, "c"), (3, "d")], "id long, v string")

    def rows(df):
        return sorted((r.id, r.v) for r in df.collect())

    assert len(target.unionByName(batch).collect()) == 4
    assert rows(keyed.merge(target, batch, "id")) == [(1, "a"), (2, "c"), (3, "d")]
    merged, bad = keyed.upsert(target, batch, "id")
    assert rows(merged) == [(1, "a"), (2, "c"), (3, "d")] and bad.count() == 0
    assert rows(keyed.insert_only(target, batch, "id")) == [(1, "a"), (2, "b"), (3, "d")]
    history = target.select("id", "v", F.lit(ts(2024, 1, 1)).alias("valid_from"),
                            F.lit(None).cast("timestamp").alias("valid_to"))
    h = keyed.scd2_apply(history, batch, ts(2024, 1, 2), "id", ["v"]).collect()
    closed = sorted((r.id, r.v) for r in h if r.valid_to is not None)
    opened = sorted((r.id, r.v) for r in h if r.valid_to is None)
    assert closed == [(1, "a"), (2, "b")] and opened == [(2, "c"), (3, "d")]


def test_upsert_quarantines_null_and_repeated_ids(spark):
    target = spark.createDataFrame([(1, "a")], "id long, v string")
    batch = spark.createDataFrame([(None, "x"), (2, "y"), (2, "z"), (3, "w")], "id long, v string")
    merged, bad = keyed.upsert(target, batch, "id")
    assert sorted((r.id, r.v) for r in merged.collect()) == [(1, "a"), (3, "w")]
    assert bad.count() == 3


def test_fact_high_water_mark(spark, chain):
    b, lazy, fact = chain
    existing = fact.filter(F.col("id").isin(1, 2))
    top = existing.agg(F.max("checked_at")).first()[0]
    probe = fact.filter(F.col("id") == 3)
    probes = [probe.withColumn("checked_at", F.lit(top) + F.expr(f"INTERVAL {m} MINUTES"))
              .withColumn("check_key", F.lit(f"id:{100 + i}")) for i, m in enumerate((-30, 0, 1))]
    rebuilt = existing.unionByName(probes[0]).unionByName(probes[1]).unionByName(probes[2])
    table = model_plan.FactTable(spark, new_workspace(spark, "test_newer") + "/fact")
    table.create(existing)
    out = table.merge_newer(rebuilt)
    assert sorted(r.check_key for r in out.collect()) == ["id:1", "id:102", "id:2"]


def test_quality_rules_catch_seeded_faults(spark, chain):
    b, lazy, fact = chain
    tables = {**lazy, "fct_website_checks": fact}
    tables.update(model_plan.build_marts(fact))
    columns_of = {n: tables[n].columns for n in model_plan.MODEL_ORDER}
    rules = quality.model_rules(columns_of)
    assert len(rules) == 107
    clean = {(r.model_name, r.column_name, r.rule): r.failures
             for r in quality.evaluate_rules(tables, rules).collect()}
    assert len(clean) == 107
    assert all(v == 0 for k, v in clean.items() if k[0] != "int_check_enrichment")
    bad_time = lazy["dim_time"].unionByName(
        lazy["dim_time"].limit(1).withColumn("check_month", F.lit(13)))
    bad_fact = fact.unionByName(fact.limit(1)).unionByName(
        fact.limit(1).withColumn("check_key", F.lit(None).cast("string"))
        .withColumn("status_key", F.lit("orphan")))
    seeded = dict(tables, dim_time=bad_time, fct_website_checks=bad_fact)
    got = {(r.model_name, r.column_name, r.rule): r.failures
           for r in quality.evaluate_rules(seeded, rules).collect()}
    assert got[("dim_time", "check_month", "accepted_values")] == 1
    assert got[("dim_time", "time_key", "unique")] == 1
    assert got[("fct_website_checks", "check_key", "not_null")] == 1
    assert got[("fct_website_checks", "check_key", "unique")] == 1
    assert got[("fct_website_checks", "status_key", "relationships")] == 1


def test_partitioned_merge_touches_only_its_partitions(spark):
    root = new_workspace(spark, "test_partitioned") + "/t"
    table = keyed.PartitionedTable(spark, root, "day", ["id", "v", "day"])
    table.append(spark.createDataFrame([(1, "a", "d1"), (2, "b", "d2"), (None, "n", "d2")],
                                       "id long, v string, day string"))
    table.merge(spark.createDataFrame([(2, "c", "d2"), (3, "d", "d3")], "id long, v string, day string"), "id")
    assert sorted((r.id or 0, r.v, r.day) for r in table.read().collect()) == [
        (0, "n", "d2"), (1, "a", "d1"), (2, "c", "d2"), (3, "d", "d3")]
    # The only row of a day moves to another one.
    table.merge(spark.createDataFrame([(1, "moved", "d3")], "id long, v string, day string"), "id")
    left = [(0, "n", "d2"), (1, "moved", "d3"), (2, "c", "d2"), (3, "d", "d3")]
    assert sorted((r.id or 0, r.v, r.day) for r in table.read().collect()) == left
    table.merge(spark.createDataFrame([(4, "no day", None)], "id long, v string, day string"), "id")
    table.merge(spark.createDataFrame([(5, "no day", None)], "id long, v string, day string"), "id")
    assert sorted((r.id or 0, r.v) for r in table.read().filter("day is null").collect()) == [(4, "no day"), (5, "no day")]
    table.replace_partitions(table.read().limit(0), ["d2", "d3", "d9"])
    assert sorted(r.id for r in table.read().collect()) == [4, 5]


def test_replaced_partitions_are_written_once(spark, monkeypatch):
    root = new_workspace(spark, "test_replaced") + "/t"
    table = keyed.PartitionedTable(spark, root, "site", ["id", "site"])
    table.append(spark.createDataFrame([(1, "a:80"), (2, "b c"), (3, "d%")], "id long, site string"))

    def staged(*args, **options):
        raise AssertionError("rows were staged")

    monkeypatch.setattr(keyed, "write_table", staged)
    changed = table.read().filter("id != 2").withColumn("id", F.col("id") + 10)
    table.replace_partitions(changed, ["a:80", "b c", "d%"])
    assert sorted(tuple(r) for r in table.read().collect()) == [(11, "a:80"), (13, "d%")]


def _sorted_rows(df):
    return sorted((tuple((v is None, v) for v in r) for r in df.collect()))


def _files_by_day(table):
    files = {}
    for path in table.read().inputFiles():
        files.setdefault(path.split("check_date=")[1].split("/")[0], set()).add(path)
    return files


def test_new_probes_leave_the_files_of_other_days(spark, chain):
    _, _, fact = chain
    day = F.expr("timestamp'2026-03-01 10:00:00'")

    def on_days(rows):
        # One made-up probe per (check key, day of March).
        base = fact.limit(1)
        parts = [
            base.withColumns({"check_key": F.lit(k), "checked_at": day + F.expr(f"interval {d} days")})
            .withColumn("check_date", F.to_date("checked_at")) for k, d in rows
        ]
        return reduce(DataFrame.unionByName, parts)

    table = model_plan.FactTable(spark, new_workspace(spark, "test_days") + "/fact")
    table.create(on_days([("id:1", 0), ("id:2", 1), ("id:3", 2), ("id:4", 3)]))
    before = _files_by_day(table)
    table.merge_newer(on_days([("id:1", 0), ("id:2", 4), ("id:5", 4), ("id:9", 2)]))
    after = _files_by_day(table)
    kept = {d for d in before if before[d] == after.get(d)}
    assert kept == {"2026-03-01", "2026-03-03", "2026-03-04"}
    assert sorted((r.check_key, r.check_date.day) for r in table.read().collect()) == [
        ("id:1", 1), ("id:2", 5), ("id:3", 3), ("id:4", 4), ("id:5", 5)]


def test_replaying_keyed_loads_changes_nothing(spark):
    target = spark.createDataFrame([(1, "a", "d1"), (2, "b", "d2"), (None, "n", "d1")], "id long, v string, day string")
    batch = spark.createDataFrame([(2, "c", "d2"), (3, "d", "d3"), (4, "e", "d1")], "id long, v string, day string")
    table = keyed.PartitionedTable(spark, new_workspace(spark, "test_replay") + "/t", "day", target.columns)
    table.append(target)
    table.merge(batch, "id")
    once = _sorted_rows(table.read())
    table.merge(batch, "id")
    assert _sorted_rows(table.read()) == once
    merged = keyed.merge(target, batch, "id")
    assert _sorted_rows(keyed.merge(merged, batch, "id")) == _sorted_rows(merged)
    inserted = keyed.insert_only(target, batch, "id")
    assert _sorted_rows(keyed.insert_only(inserted, batch, "id")) == _sorted_rows(inserted)


def test_mart_totals_equal_fact_count(spark, sf0001):
    from sitepulse.plans.standard import standard_fact

    fact = standard_fact(spark, sf0001, "test_totals")
    n = fact.count()
    marts = model_plan.build_marts(fact)
    for name in ("gold_website_health_summary", "gold_website_rankings", "gold_sla_monitoring",
                 "gold_hourly_performance", "gold_error_trends", "gold_executive_kpis"):
        assert marts[name].agg(F.sum("total_checks")).first()[0] == n, name
