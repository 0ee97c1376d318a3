"""Daily loaders against a plain-Python simulation of their rules, on a small
made-up log with late rows, ties at the cursor, repeats and missing fields."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.operators.bronze import REQUIRED_FIELDS, bronze_checks
from sitepulse.plans import ingest
from sitepulse.session import new_workspace
from sitepulse.sources import incremental
from sitepulse.sources.tables import CHECK_LOG_SCHEMA

UTC = dt.timezone.utc
SCHEMA = T.StructType(CHECK_LOG_SCHEMA.fields + [T.StructField("probe_region", T.StringType())])
COLS = SCHEMA.fieldNames()


def t(day, h, m=0):
    return dt.datetime(2026, 3, day, h, m, tzinfo=UTC)


def row(i, url, checked, received, ms=100.0, code=200, fix="none"):
    return (i, url, code, "OK", ms, fix, checked, received, "eu")


# Made-up deliveries over four receipt days.
LOG = [
    row(1, "a.test", t(1, 10), t(1, 10, 1)),
    row(2, "b.test", t(1, 12), t(1, 12, 5)),
    row(2, "b.test", t(1, 12), t(1, 12, 5)),                  # exact repeat
    row(3, "a.test", t(1, 23, 50), t(2, 0, 5)),               # arrives next day, above cursor
    row(4, "c.test", t(1, 9), t(2, 8)),                       # late: below cursor, never loaded
    row(5, "a.test", t(2, 10), t(2, 10, 1)),
    row(6, "d.test", t(2, 10), t(3, 1)),                      # tie with the cursor, new row
    row(5, "a.test", t(2, 10), t(3, 2), ms=900.0),            # correction at the cursor
    row(7, "e.test", None, t(1, 5)),                          # no probe time, first run only
    row(8, "e.test", None, t(3, 5)),                          # no probe time, later run: skipped
    row(None, "f.test", t(3, 9), t(3, 9, 30)),                # no id
    row(9, "g.test", t(3, 9, 10), t(4, 2), fix=None),         # incomplete: taken, not in bronze
    row(10, "a.test", t(3, 8, 30), t(4, 3), ms=50.0),         # within an hour of the cursor
    row(5, "a.test", t(2, 10), t(4, 4), ms=950.0),            # second correction, far behind
]


def run_times():
    return [dt.datetime(2026, 3, d, tzinfo=UTC) for d in (2, 3, 4, 5)]


def simulate_strict():
    taken, cursor, seen_at_cursor = [], None, []
    for i, end in enumerate(run_times()):
        visible = [r for r in LOG if r[7] < end]
        if i == 0:
            batch = visible
        else:
            batch = [r for r in visible if r[6] is not None and
                     (r[6] > cursor or (r[6] == cursor and r not in seen_at_cursor))]
        stamped = [(r, end) for r in batch]
        taken += stamped
        times = [r[6] for r in batch if r[6] is not None]
        if times:
            new = max([cursor] + times) if cursor else max(times)
            if new != cursor:
                seen_at_cursor = []
            cursor = new
            seen_at_cursor += [r for r in batch if r[6] == cursor]
    return taken


def complete(r):
    return all(r[COLS.index(f)] is not None for f in REQUIRED_FIELDS)


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(LOG, SCHEMA)


def bronze_keys(df):
    return sorted((r.id or -1, r.url, r.received_at, r.response_time_ms, r.load_time) for r in df.collect())


def expected_keys(pairs, spark):
    rows = [r for r, _ in pairs if complete(r)]
    ends = [e for r, e in pairs if complete(r)]
    df = spark.createDataFrame([r + (e,) for r, e in zip(rows, ends)],
                               T.StructType(SCHEMA.fields + [T.StructField("_e", T.TimestampType())]))
    return bronze_keys(bronze_checks(df, F.col("_e")))


def test_strict_loader_matches_simulation_and_resumes(spark, log):
    ws = new_workspace(spark, "test_strict")
    loader = ingest.CursorLoader(spark, ws + "/bronze", ws + "/state")
    ingest.run_daily(loader, log, until=run_times()[1])
    resumed = ingest.CursorLoader(spark, ws + "/bronze", ws + "/state")
    ingest.run_daily(resumed, log)
    ingest.run_daily(resumed, log)
    got = bronze_keys(resumed.read(bronze_checks(log, None).schema))
    assert got == expected_keys(simulate_strict(), spark)


def test_a_daily_run_opens_no_log_files_of_later_days(spark, log):
    seen = []

    class Recorder:
        def run(self, source, run_time):
            plan = source._jdf.queryExecution().executedPlan().toString()
            filters = re.search(r"PartitionFilters: \[(.*?)\]", plan)
            seen.append((source.columns, source.count(), filters[1], run_time))

    ingest.run_daily(Recorder(), log)
    assert [s[3] for s in seen] == run_times()
    for columns, count, filters, run_time in seen:
        assert columns == log.columns
        assert count == sum(r[7] < run_time for r in LOG)
        assert f"< {run_time.date()}" in filters


@pytest.mark.parametrize("kind", [ingest.CursorLoader, ingest.LaggedMergeLoader])
def test_a_run_stopped_before_its_cursor_is_published_repeats_no_row(spark, log, monkeypatch, kind):
    ws = new_workspace(spark, "test_stopped")
    loader = kind(spark, ws + "/bronze", ws + "/state")
    ingest.run_daily(loader, log, until=run_times()[1])

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "publish_text", stop)
        with pytest.raises(KeyboardInterrupt):
            ingest.run_daily(loader, log)
    resumed = kind(spark, ws + "/bronze", ws + "/state")
    ingest.run_daily(resumed, log)
    strict = kind is ingest.CursorLoader
    got = resumed.read(bronze_checks(log, None).schema) if strict else resumed.table.read()
    assert bronze_keys(got) == expected_keys(simulate_strict() if strict else simulate_lagged(), spark)


def test_strict_replay_flags_the_same_rows(spark, log):
    flagged = incremental.strict_cursor_taken(log).filter("taken").drop("taken")
    expect = sorted((r[0] or -1, r[1], r[7]) for r, _ in simulate_strict())
    got = sorted((r.id or -1, r.url, r.received_at.astimezone(UTC)) for r in flagged.collect())
    assert got == expect


def simulate_lagged(lag=dt.timedelta(hours=1)):
    table, nulls, cursor = {}, [], None
    for i, end in enumerate(run_times()):
        visible = [r for r in LOG if r[7] < end]
        read = visible if i == 0 else [r for r in visible if r[6] is not None and r[6] >= cursor - lag]
        good = [r for r in read if complete(r)]
        best = {}
        for r in good:
            if r[0] is None:
                nulls.append((r, end))
            elif r[0] not in best or r[7] > best[r[0]][7]:
                best[r[0]] = r
        for k, r in best.items():
            table[k] = (r, end)
        times = [r[6] for r in read if r[6] is not None]
        if times:
            cursor = max([cursor] + times) if cursor else max(times)
    return list(table.values()) + nulls


def test_lagged_merge_loader_matches_simulation(spark, log):
    ws = new_workspace(spark, "test_lagged")
    cols = bronze_checks(log, None).columns
    loader = ingest.LaggedMergeLoader(spark, ws + "/bronze", ws + "/state", columns=cols)
    ingest.run_daily(loader, log, until=run_times()[0])
    resumed = ingest.LaggedMergeLoader(spark, ws + "/bronze", ws + "/state", columns=cols)
    ingest.run_daily(resumed, log)
    got = bronze_keys(resumed.table.read())
    assert got == expected_keys(simulate_lagged(), spark)


def test_replay_matches_sql(spark, sf001):
    """The one-pass replay (equal to the daily loop, see above) against SQL."""
    from compare import assert_same, duck

    from sitepulse.operators import sql as ref
    from sitepulse.plans.standard import check_log

    raw = check_log(spark, sf001)
    taken = incremental.strict_cursor_taken(raw).filter("taken").drop("taken")
    replay = bronze_checks(taken, incremental.receipt_day_end(F.col("received_at")))
    assert_same(replay, duck(sf001), ref.BRONZE_INCREMENTAL_LOAD)
