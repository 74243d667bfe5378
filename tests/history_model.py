"""Plain-Python statements of the jobs that follow records, sources and totals through time.

Times are microseconds since 1970. Rows are scored records with all their columns.
"""

from __future__ import annotations

import collections
import datetime as dt
import math

HOUR = 3600 * 10**6
COUNTED = ("ok", "non_positive")


def moment(micros):
    return None if micros is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def day(micros):
    return moment(micros).date()


def total(areas):
    areas = list(areas)
    try:
        return math.fsum(areas)
    except (OverflowError, ValueError):
        return float(sum(areas))


def grouped(rows, key):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def versions(rows):
    """Each record's distinct messages, oldest first."""
    found = collections.defaultdict(dict)
    for r in rows:
        found[r.record_id][r.msg_seq] = r
    return {k: sorted(v.values(), key=lambda r: (r.ingested_at, r.msg_seq)) for k, v in found.items()}


def silences(rows, hours=6):
    clock = max(r.ingested_at for r in rows)
    for source, own in grouped(rows, lambda r: r.source_id).items():
        times = sorted({r.ingested_at for r in own})
        for since, resumed in zip(times, [*times[1:], None]):
            if source is not None and (resumed or clock) - since > hours * HOUR:
                yield source, since, resumed


def silence_backfill(rows):
    records = grouped(versions(rows).values(), lambda v: v[-1].source_id)
    for source, since, resumed in silences(rows):
        if resumed is not None:
            late = [v for v in records[source] if v[-1].event_time is not None
                    and since < v[-1].event_time < resumed <= v[0].ingested_at > v[-1].event_time + HOUR]
            yield (source, moment(since), moment(resumed), len(late), total(v[-1].area for v in late),
                   moment(max((v[0].ingested_at for v in late), default=None)))


def sessions(rows, minutes=30):
    known = [r for r in rows if r.source_id is not None and r.event_time is not None]
    for source, own in grouped(known, lambda r: r.source_id).items():
        session = []
        for r in [*sorted(own, key=lambda r: r.event_time), None]:
            if session and (r is None or r.event_time - session[-1].event_time > minutes * HOUR // 60):
                yield (source, moment(session[0].event_time), moment(session[-1].event_time),
                       len({s.record_id for s in session}))
                session = []
            session.append(r)


def source_area_baseline(rows):
    latest = [v[-1] for v in versions(rows).values() if v[-1].source_id is not None and v[-1].event_time is not None]
    areas = {k: [r.area for r in v] for k, v in grouped(latest, lambda r: (r.source_id, day(r.event_time))).items()}
    for (source, date), own in areas.items():
        before = [total(areas[source, d]) for d in (date - dt.timedelta(n) for n in range(1, 29)) if (source, d) in areas]
        before.sort(key=lambda a: (math.isnan(a), a))
        n = len(before)
        base = None if not n else before[n // 2] if n % 2 else (before[n // 2 - 1] + before[n // 2]) / 2
        yield source, date, len(own), total(own), n, base, total(own) / base if base else None


def area_rollup(rows, sites):
    for level in range(5):
        for key, own in grouped(rows, lambda r: (sites.get(r.source_id), r.source_id, r.kind,
                                                 day(r.ingested_at))[:level]).items():
            yield (level, *key, *[None] * (4 - level), len(own), sum(r.status not in COUNTED for r in own),
                   total(r.area for r in own))


def daily_total_ledger(rows):
    moves = [(None, v[0]) for v in versions(rows).values()]
    moves += [pair for v in versions(rows).values() for pair in zip(v, v[1:])]
    by_day, held = grouped(moves, lambda m: day(m[1].ingested_at)), {}
    for n in range((max(by_day) - min(by_day)).days + 1):
        date = min(by_day) + dt.timedelta(n)
        today = by_day.get(date, [])
        for _, r in sorted(today, key=lambda m: (m[1].ingested_at, m[1].msg_seq)):
            held[r.record_id] = r.area
        new, later = [r for old, r in today if old is None], [m for m in today if m[0] is not None]
        yield (date, len(new), total(r.area for r in new), len(later), total(old.area for old, _ in later),
               total(r.area for _, r in later), len(held), total(held.values()))


def failure_repair_report(rows):
    failures = collections.defaultdict(list)
    for own in versions(rows).values():
        begun = None
        for r in own:
            if r.status not in COUNTED:
                begun = begun or r
            elif begun:
                failures[begun.source_id, begun.status].append((begun.ingested_at, r.ingested_at))
                begun = None
        if begun:
            failures[begun.source_id, begun.status].append((begun.ingested_at, None))
    for key, found in failures.items():
        still = [a for a, b in found if b is None]
        hours = [(b - a) / HOUR for a, b in found if b is not None]
        yield (*key, len(found), len(still), moment(min(still, default=None)),
               sum(hours) / len(hours) if hours else None, max(hours, default=None))
