"""Alerts of a stream against SQL over the whole log, and over batches of any size."""

import random
from datetime import datetime, timedelta

import pytest

from sitepulse.operators import sql as ref
from sitepulse.plans import streams
from sitepulse.streaming.alerts import STATE_SCHEMA, counting_probes

from compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_alerts_match_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same(streams.stream_status_alerts_job(spark, source), duck(source), ref.STREAM_STATUS_ALERTS)


def plain_alerts(probes):
    """Take the probes one by one, as they were received."""
    newest, down, alerts = {}, {}, []
    for received, checked, site, failed in sorted(probes, key=lambda p: p[:2]):
        if site in newest and checked <= newest[site]:
            continue
        newest[site] = checked
        if failed != down.get(site, False):
            down[site] = failed
            alerts.append((site, checked, failed))
    return sorted(alerts, key=str)


@pytest.mark.parametrize("batches", [1, 3])
def test_batches_do_not_change_alerts(spark, batches):
    """Probes made up for the test: late within an hour, over hours and over batches; one site has no name."""
    rng = random.Random(batches)
    start = datetime(2026, 3, 1)
    probes = {}
    for minute in range(0, 900, 3):
        received, site = start + timedelta(minutes=minute), rng.choice(["a", None])
        checked = received - timedelta(minutes=rng.choice([0, 1, 5, 90]))
        probes[received, checked, site] = rng.random() < 0.5
    rows = [(*key, failed) for key, failed in probes.items()]
    states, alerts, size = spark.createDataFrame([], STATE_SCHEMA), [], len(rows) // batches
    for at in range(0, len(rows), size):
        batch = spark.createDataFrame(
            [((site, "test"), received, checked, failed) for received, checked, site, failed in rows[at : at + size]], STATE_SCHEMA
        )
        counting = counting_probes(batch, states).collect()
        alerts += [(r.site.website_name, r.checked_at, r.failed) for r in counting if r.fresh and r.failed != r.was_down]
        last = {r.site: (r.site, r.received_at, r.checked_at, r.failed) for r in sorted(counting, key=lambda r: r.checked_at)}
        states = spark.createDataFrame(list(last.values()), STATE_SCHEMA)
    assert sorted(alerts, key=str) == plain_alerts(rows)
