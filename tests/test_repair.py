"""Repair of incomplete probe days on a small warehouse."""

from pyspark.sql import functions as F

from sitepulse.operators import gold
from sitepulse.operators.bronze import bronze_checks
from sitepulse.plans import repair
from sitepulse.plans.standard import FIRST_LOAD_TIME, STANDARD_LOAD_TIME, check_log, standard_fact
from sitepulse.session import new_workspace


def files_by_day(table):
    files = {}
    for path in table.read().inputFiles():
        files.setdefault(path.split("check_date=")[1].split("/")[0], set()).add(path)
    return files


def rows(df):
    return sorted(df.select(*sorted(df.columns)).collect(), key=str)


def test_only_incomplete_days_change_and_marts_follow(spark, sf0001):
    log = check_log(spark, sf0001)
    day = F.to_date("checked_at").cast("string")
    # One day is absent and one lacks its afternoon.
    held = log.filter((day != "2026-03-10") & ~((day == "2026-04-02") & (F.hour("checked_at") >= 12)))
    warehouse = repair.DailyWarehouse(spark, new_workspace(spark, "test_repair"))
    warehouse.load(bronze_checks(held, FIRST_LOAD_TIME))
    tables = {"bronze": warehouse.bronze, "fact": warehouse.fact, **warehouse.daily}
    before = {name: files_by_day(table) for name, table in tables.items()}

    report = {str(r.check_date): r for r in repair.repair_late_days(warehouse, log, STANDARD_LOAD_TIME).collect()}
    assert set(report) == {"2026-03-10", "2026-04-02"}
    assert report["2026-03-10"].bronze_rows_before == report["2026-03-10"].total_checks_before == 0
    for name, table in tables.items():
        after = files_by_day(table)
        changed = {d for d in after if after[d] != before[name].get(d)}
        assert changed == set(report), name
    fact = standard_fact(spark, sf0001, "test_repair")
    for name, mart in warehouse.marts().items():
        expected = gold.GOLD_MARTS[name](fact)
        assert mart.count() == expected.count(), name
        if name == "gold_error_trends":
            assert rows(mart) == rows(expected)

    assert repair.repair_late_days(warehouse, log, STANDARD_LOAD_TIME).count() == 0
    assert {name: files_by_day(table) for name, table in tables.items()}["fact"] == files_by_day(warehouse.fact)
