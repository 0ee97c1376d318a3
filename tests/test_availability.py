"""Outages against a plain walk through each site's probes."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from sitepulse.operators import availability

START = datetime(2026, 3, 30, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)


def fact(spark, probes):
    """Probes made up for the test: (site, hours after START, failed)."""
    rows = [(s, s, "test", START + h * HOUR, f, (START + h * HOUR).date()) for s, h, f in probes]
    return spark.createDataFrame(
        rows, "website_key string, website_name string, domain string, checked_at timestamp, is_error boolean, check_date date"
    )


def utc(value):
    return None if value is None else value.astimezone(timezone.utc)


def found(spark, probes, slice_by):
    rows = availability.outages(availability.site_instants(fact(spark, probes)), slice_by=slice_by).collect()
    return sorted(
        (r.website_key, utc(r.outage_start), utc(r.outage_end), r.failed_probes, utc(r.recovered_at)) for r in rows
    )


def walked(probes):
    out = []
    for site in sorted({s for s, _, _ in probes}):
        moments = {}
        for s, h, failed in probes:
            if s == site:
                moments.setdefault(h, []).append(failed)
        current = None
        for h in sorted(moments):
            down = all(moments[h])
            if current and h - current[1] <= 24 and not down:
                current[3] = START + h * HOUR
            if current and (not down or h - current[1] > 24):
                out.append((site, START + current[0] * HOUR, START + current[1] * HOUR, current[2], current[3]))
                current = None
            if down:
                current = current or [h, h, 0, None]
                current[1], current[2] = h, current[2] + len(moments[h])
        if current:
            out.append((site, START + current[0] * HOUR, START + current[1] * HOUR, current[2], None))
    return sorted(out)


@pytest.mark.parametrize("slice_by", [timedelta(minutes=30), timedelta(hours=7), timedelta(days=1), timedelta(days=400)])
def test_outages_do_not_depend_on_slices(spark, slice_by):
    rng = random.Random(2)
    probes = [
        (rng.choice("abc"), rng.choice((rng.randrange(0, 300), 24 * rng.randrange(0, 12))), rng.random() < 0.7) for _ in range(400)
    ]
    # Sparse probes: gaps of exactly a day, a little more, and several days.
    probes += [("d", h, True) for h in (0, 24, 48, 72.5, 200, 224)] + [("d", 248, False), ("e", 0, True), ("e", 25, False)]
    assert found(spark, probes, slice_by) == walked(probes)


def test_days_and_months_share_outages_over_their_borders(spark):
    # Site a is down from March 30, 22:00 to April 1, 06:00, site b on March 31 from 10:00 to its last probe at 12:00.
    probes = [("a", h, True) for h in range(22, 54)] + [("a", 54, False), ("b", 34, True), ("b", 36, True), ("c", 80, False)]
    df = fact(spark, probes)
    outages = availability.outages(availability.site_instants(df))
    days = {r.check_date.isoformat(): r for r in availability.concurrent_outages(outages, df).collect()}
    assert [(d, r.sites_probed, r.peak_sites_down, utc(r.peak_at)) for d, r in sorted(days.items())] == [
        ("2026-03-30", 1, 1, START + 22 * HOUR),
        ("2026-03-31", 2, 2, START + 34 * HOUR),
        ("2026-04-01", 1, 1, START + 48 * HOUR),
        ("2026-04-02", 1, 0, None),
    ]
    months = {(r.website_key, r.month_start.month): r for r in availability.monthly_site_availability(outages, df).collect()}
    assert {k: (r.n_outages, r.downtime_s / 3600) for k, r in months.items()} == {
        ("a", 3): (1, 26.0), ("a", 4): (0, 6.0), ("b", 3): (1, 2.0), ("c", 4): (0, 0.0),
    }
    assert months["a", 4].availability_pct == pytest.approx((1 - 6 / 720) * 100)


def test_no_probes(spark):
    empty = fact(spark, [])
    outages = availability.outages(availability.site_instants(empty))
    assert availability.slice_length(availability.site_instants(empty)) == availability.DAY
    assert availability.concurrent_outages(outages, empty).count() == 0
    assert availability.monthly_site_availability(outages, empty).count() == 0
