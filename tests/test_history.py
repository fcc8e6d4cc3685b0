"""Jobs over past states and service, against plain Python on the small tables."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from math import asin, cos, radians, sin, sqrt

import pandas as pd
import pytest

from gridwatch.plans import history, network, service, state
from gridwatch.plans.common import asset_records, fault_records, table, upserted_assets, upserted_faults

DAY = timedelta(days=1)


def metres(a, b, c, d):
    a, b, c, d = map(radians, (a, b, c, d))
    return 2 * 6378137 * asin(sqrt(sin((c - a) / 2) ** 2 + cos(a) * cos(c) * sin((d - b) / 2) ** 2))


class Tables:
    """Rows that several tests start from."""

    def __init__(self, spark, data_dir):
        self.registry = table(spark, data_dir, "asset_registry").collect()
        self.points = table(spark, data_dir, "gazetteer").collect()
        self.asset_records = sorted(asset_records(spark, data_dir, keep=("arrived_at",)).collect(), key=lambda r: r.seq)
        self.fault_records = sorted(fault_records(spark, data_dir, keep=("arrived_at",)).collect(), key=lambda r: r.seq)
        self.stored_faults = table(spark, data_dir, "fault_registry").collect()
        self.faults = upserted_faults(spark, data_dir).collect()
        self.live = upserted_assets(spark, data_dir).filter("not is_deleted").collect()
        self.beside = defaultdict(set)
        for e in network.network_edges(spark, data_dir).collect():
            self.beside[e.src].add(e.dst)
            self.beside[e.dst].add(e.src)

    def address(self, lat, lon):
        near = [(metres(lat, lon, p.latitude, p.longitude), p.point_id, p) for p in self.points if abs(p.latitude - lat) < 0.001]
        best = min(near, default=(61, 0, None))
        return best[2] if best[0] <= 60 else None

    def images(self):
        """Per asset its images (seq, arrived_at, latitude, longitude, is_deleted, street) in order."""
        found = defaultdict(list)
        for r in self.registry:
            found[r.id].append((None, None, r.latitude, r.longitude, r.is_deleted, r.street_name.lower()))
        for r in self.asset_records:
            at = self.address(r.latitude, r.longitude)
            found[r.id].append((r.seq, r.arrived_at, r.latitude, r.longitude, r.is_deleted, at.street_name.lower() if at else ""))
        return found


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return Tables(spark, small_dir)


def test_versions_of_assets(spark, small_dir, rows):
    expected = []
    for asset, images in rows.images().items():
        opening = [b for a, b in zip([None, *images], images) if a is None or a[4:] != b[4:]
                   or abs(a[2] - b[2]) >= 1e-6 or abs(a[3] - b[3]) >= 1e-6]
        ends = [i[1] for i in opening[1:]] + [None]
        expected += [(asset, n + 1, *i[2:], *i[:2], end) for n, (i, end) in enumerate(zip(opening, ends))]
    assert sorted(map(tuple, history.asset_history(spark, small_dir).collect())) == sorted(expected)


def test_street_when_a_fault_message_arrived(spark, small_dir, rows):
    images, expected = rows.images(), []
    for f in rows.fault_records:
        own = images.get(f.asset_id, [])
        then = [i for i in own if i[1] is None or i[1] <= f.arrived_at]
        expected.append((f.seq, f.id, f.asset_id, ("deleted" if then[-1][4] else "live") if then else "unknown",
                         then[-1][5] if then else "", own[-1][5] if own else ""))
    assert sorted(map(tuple, history.fault_street_as_of(spark, small_dir).collect())) == sorted(expected)


def test_groups_of_every_day(spark, small_dir, rows):
    expected = []
    for n in range(182):
        day = datetime(2026, 1, 1) + n * DAY
        faults = {f.id: f for f in rows.stored_faults} | {f.id: f for f in rows.fault_records if f.arrived_at < day}
        faulty = defaultdict(set)
        for f in faults.values():
            if f.closed_on is None and f.error_key is not None and f.asset_id is not None:
                faulty[f.error_key].add(f.asset_id)
        for key, left in faulty.items():
            sizes = []
            while left:
                group, new = set(), {left.pop()}
                while new:
                    group |= new
                    new = {b for a in new for b in rows.beside[a]} & left
                    left -= new
                sizes.append(len(group))
            if large := [s for s in sizes if s >= 3]:
                expected.append((day.date(), key, len(large), sum(large), max(large)))
    assert sorted(map(tuple, history.daily_open_groups(spark, small_dir).collect())) == sorted(expected)


def test_days_of_a_block_have_groups_of_their_own():
    """A chain of four assets whose middle edge stands on day 1 only, and the same assets under another key."""
    rows = [("A", 2, 1, 2, 0b11), ("A", 2, 2, 3, 0b10), ("A", 2, 3, 4, 0b11), ("B", 2, 1, 2, 0b10)]
    found = history._group_sizes_by_day(pd.DataFrame(rows, columns=["error_key", "block", "src", "dst", "days"]))
    day = 2 * history.DAYS_PER_BLOCK
    assert sorted(found.itertuples(index=False, name=None)) == [("A", day, 2), ("A", day, 2), ("A", day + 1, 4), ("B", day + 1, 2)]


def test_addresses_without_a_working_asset(spark, small_dir, rows):
    since = defaultdict(list)
    for f in rows.faults:
        if f.closed_on is None:
            since[f.asset_id].append(f.first_reported_on)
    expected = []
    for p in rows.points:
        near = [a.id for a in rows.live if abs(a.latitude - p.latitude) < 0.001
                and metres(a.latitude, a.longitude, p.latitude, p.longitude) <= 60]
        if all(a in since for a in near):
            expected.append((p.point_id, p.street_name, len(near), max([min(since[a]) for a in near], default=None)))
    assert sorted(map(tuple, service.dark_address_points(spark, small_dir).collect())) == sorted(expected)


def test_down_time_counts_overlaps_once(spark, small_dir, rows):
    spans, expected = defaultdict(list), {}
    for f in rows.faults:
        spans[f.asset_id].append((f.first_reported_on, f.closed_on or datetime.max))
    for m in range(1, 7):
        begin, finish = datetime(2026, m, 1), datetime(2026, m + 1, 1)
        for a in rows.live:
            down, at = timedelta(0), begin
            for start, stop in sorted(spans[a.id]):
                down += max(timedelta(0), min(stop, finish) - max(start, at))
                at = max(at, min(stop, finish)) if stop > start else at
            n, total = expected.get((date(2026, m, 1), a.country_name, a.city_name), (0, 0.0))
            expected[date(2026, m, 1), a.country_name, a.city_name] = n + 1, total + down.total_seconds() / 3600
    got = {(r.month, r.country_name, r.city_name): r for r in service.monthly_downtime(spark, small_dir).collect()}
    assert got.keys() == expected.keys()
    for key, (n, hours) in expected.items():
        in_month = (datetime(2026, key[0].month + 1, 1) - datetime(2026, key[0].month, 1)).days * 24
        assert got[key].n_assets == n and got[key].down_hours == pytest.approx(hours)
        assert got[key].down_share == pytest.approx(hours / n / in_month)


def test_faults_that_follow_others(spark, small_dir, rows):
    known = [f for f in rows.faults if f.error_key is not None and f.asset_id is not None]
    on, total, expected = defaultdict(list), Counter(f.error_key for f in known), Counter()
    for f in known:
        on[f.asset_id].append(f)
    for f in known:
        for place, where in (("same", [f.asset_id]), ("neighbor", rows.beside[f.asset_id])):
            for key in {e.error_key for a in where for e in on[a] if timedelta(0) < f.first_reported_on - e.first_reported_on <= DAY}:
                expected[place, key, f.error_key] += 1
    got = {tuple(r)[:3]: r for r in service.fault_followups(spark, small_dir).collect()}
    assert {k: r.n_followups for k, r in got.items()} == expected
    assert all(r.share == pytest.approx(r.n_followups / total[k[2]]) for k, r in got.items())


def test_faults_meet_only_reports_of_the_days_before(spark, small_dir, monkeypatch):
    taken, running_total = [], service.running_total
    monkeypatch.setattr(service, "running_total", lambda df, *a, **k: taken.append(df) or running_total(df, *a, **k))
    service.fault_followups(spark, small_dir)
    reports, asked, day = defaultdict(set), [], 86_400_000_000
    for r in taken[0].collect():
        if r.id is None:
            reports[r.place, r.asset_id, r.first_key].add(r.t // day)
        else:
            asked.append(((r.place, r.asset_id, r.first_key), r.t // day))
    assert asked and all(reports[place] & {d, d - 1} for place, d in asked)


def test_rerun_replaces_stored_tables(spark, small_dir, scratch_dir):
    first = state.fault_upsert(spark, small_dir, scratch_dir).count()
    assert state.fault_upsert(spark, small_dir, scratch_dir).count() == first
