"""Link-change log jobs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from linkrank.jobs import link_events as le
from linkrank.operators.events import (copies_after_changes, copies_by_day, dedup_events, edge_copies, link_periods,
                                       merge_events)
from linkrank.plans import snapshots
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = [
    ("hourly_link_changes", le.hourly_link_changes, le.HOURLY_LINK_CHANGES_SQL, ["hour"]),
    ("merge_link_events", le.merge_link_events, le.MERGE_LINK_EVENTS_SQL, ["src", "dst"]),
    ("link_history", le.link_history, le.LINK_HISTORY_SQL, ["src", "dst", "valid_from"]),
    ("daily_link_ranks", le.daily_link_ranks, le.DAILY_LINK_RANKS_SQL, ["day", "id"]),
    ("rank_after_link_events", le.rank_after_link_events, le.RANK_AFTER_LINK_EVENTS_SQL, ["id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    assert_same_rows(job(spark, sf001), duck(sf001), sql, key=key)


def test_rank_movers(spark, sf001):
    got = le.rank_movers(spark, sf001).collect()
    want = duck(sf001).sql(le.RANK_MOVERS_SQL).fetchall()
    assert len(got) == len(want) == 100
    for g, w in zip(got, want):
        assert g["id"] == w[0]
        assert g["change"] == pytest.approx(w[3], rel=1e-9, abs=1e-12)


def _fold(start, events):
    """Brute force: apply events one by one in order."""
    counts = dict(start)
    for _, _, src, dst, action in sorted(events):
        c = counts.get((src, dst), 0)
        counts[(src, dst)] = c + 1 if action == "add" else max(0, c - 1)
    return {k: v for k, v in counts.items() if v > 0}


def test_merge_matches_brute_force_fold(spark):
    t0 = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    h = dt.timedelta(minutes=37)
    # made-up events: removals below zero, a pair spanning many hours, replays and odd actions
    raw = [(1, t0 + 0 * h, t0 + 0 * h, 1, 2, "remove"), (2, t0 + 1 * h, t0 + 1 * h, 1, 2, " ADD"),
           (3, t0 + 2 * h, t0 + 2 * h, 1, 2, "add"), (3, t0 + 2 * h, t0 + 9 * h, 1, 2, "add"),
           (4, t0 + 3 * h, t0 + 40 * h, 1, 2, "remove "), (5, t0 + 3 * h, t0 + 3 * h, 3, 3, "add"),
           (6, t0 + 4 * h, t0 + 4 * h, 5, 6, "remove"), (7, t0 + 5 * h, t0 + 5 * h, 5, 6, "remove"),
           (8, t0 + 5 * h, t0 + 6 * h, 5, 6, "add"), (9, t0 + 9 * h, t0 + 9 * h, 7, 8, "drop"),
           (10, t0 + 9 * h, t0 + 9 * h, 5, 6, "Remove")]
    raw += [(100 + i, t0 + i * h, t0 + i * h, 9, 9, "add" if i % 3 else "remove") for i in range(60)]
    ev = spark.createDataFrame(raw, "event_id long, event_time timestamp, arrived_at timestamp, "
                                    "src long, dst long, action string")
    edges = spark.createDataFrame([(5, 6), (5, 6), (1, 2), (7, 8), (9, 9), (4, None)], "src long, dst long")
    got = {(r["src"], r["dst"]): r["copies"] for r in merge_events(edge_copies(edges), dedup_events(ev)).collect()}
    start = {(5, 6): 2, (1, 2): 1, (7, 8): 1, (9, 9): 1}
    seen, kept = set(), []
    for r in sorted(raw, key=lambda r: r[2]):
        a = r[5].strip().lower()
        if r[0] in seen or a not in ("add", "remove"):
            continue
        seen.add(r[0])
        kept.append((r[1], r[0], r[3], r[4], a))
    assert got == _fold(start, kept)
    by_day = {}
    for row in copies_by_day(edge_copies(edges), dedup_events(ev)).collect():
        by_day.setdefault(row.day, {})[row.src, row.dst] = row.copies
    assert by_day == {day: _fold(start, [event for event in kept if event[0].date() <= day])
                      for day in (t0.date(), t0.date() + dt.timedelta(days=1))}


def test_link_periods_follow_every_event(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    pick = random.Random(4)
    events = [(i, start + dt.timedelta(minutes=20 * pick.randrange(30)), pick.randrange(2), 7, pick.choice(["add", "remove", "remove"]))
              for i in range(120)]
    copies = {(0, 7): 2, (5, 5): 1}
    log = spark.createDataFrame(events, "event_id int, event_time timestamp, src long, dst long, action string")
    before = spark.createDataFrame([(*pair, n) for pair, n in copies.items()], "src long, dst long, copies long")
    found = link_periods(before, copies_after_changes(before, log).cache()).select(
        "src", "dst", *(F.unix_timestamp(name).alias(name) for name in ("valid_from", "valid_to")), "copies").collect()
    for minute in range(-10, 620, 10):
        at = start + dt.timedelta(minutes=minute)
        standing = [(row.src, row.dst, row.copies) for row in found if (row.valid_from is None or row.valid_from <= at.timestamp())
                    and (row.valid_to is None or row.valid_to > at.timestamp())]
        now = _fold(copies, [(time, i, src, dst, action) for i, time, src, dst, action in events if time <= at])
        assert sorted(standing) == sorted((*pair, n) for pair, n in now.items() if n)
    for row in found:
        assert not any(other.valid_from == row.valid_to and other.copies == row.copies for other in found
                       if row.valid_to and (other.src, other.dst) == (row.src, row.dst))


def test_more_states_than_fit_in_a_run_are_ranked_alone(spark):
    """Each state equals a ranking of its own links; a state without links has no rows."""
    pick = random.Random(5)
    count = snapshots.TOGETHER + 2
    copies = {(a, b): [pick.choice([0, 0, 1, 2]) if i != 3 else 0 for i in range(count)] for a in range(6) for b in range(7)}
    links = spark.createDataFrame([(*pair, n) for pair, n in copies.items()], "src long, dst long, copies array<long>")
    found = {}
    for row in snapshots.rank_snapshots(links, count, 3).collect():
        found.setdefault(row.snapshot, {})[row.id] = row.rank
    assert sorted(found) == [i for i in range(count) if i != 3]
    for i, ranks in found.items():
        rows = {pair: n[i] for pair, n in copies.items() if n[i]}
        ids = {v for pair in rows for v in pair}
        degree = {v: sum(n for (a, _), n in rows.items() if a == v) for v in ids}
        want = dict.fromkeys(ids, 1 / len(ids))
        for _ in range(3):
            lost = sum(want[v] for v in ids if not degree[v])
            want = {v: 0.15 / len(ids) + 0.85 * (lost / len(ids) + sum(
                want[a] * n / degree[a] for (a, b), n in rows.items() if b == v)) for v in ids}
        assert ranks == pytest.approx(want)
