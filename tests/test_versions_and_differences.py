"""Progress by version, database changes and suspect quantities against plain readings of their rules."""

from __future__ import annotations

import collections
import datetime as dt
import zoneinfo
from cadence.plans import mutations, oracles
from cadence.sources.tables import table_path

from compare import assert_same
from test_engagement import DAY, ZONES, period


def plain_progress(history, users, logs):
    """Every version walks through its periods and asks which version was in force when each began."""
    by_habit, times = collections.defaultdict(dict), collections.defaultdict(list)
    for v in history:
        by_habit[v["habit_id"]][v["version"]] = v
    for log in logs:
        times[log["habit_id"]].append((log["occurred_at"], log["quantity"]))
    out = {}
    for h, own in by_habit.items():
        for number, v in own.items():
            name = v["tz"] if v["tz"] is not None else users.get(v["user_id"])
            if name not in ZONES or not times[h]:
                continue
            zone = zoneinfo.ZoneInfo(name)
            found = collections.defaultdict(list)
            for at, quantity in times[h]:
                if p := period(v, at.astimezone(zone).date()):
                    found[p].append(quantity)
            if not found:
                continue
            p, last, n, met = min(found), max(found), 0, 0
            while p <= last:
                begin = dt.datetime.combine(p[0], dt.time(), zone)
                if max([u for u, x in own.items() if x["valid_from"].astimezone(dt.timezone.utc) <= begin], default=1) == number:
                    qs = found.get(p, [])
                    value = {"sum": sum(qs), "count": len(qs), "boolean": min(1, len(qs))}[v["agg"]]
                    n, met = n + 1, met + (0 < v["target_per_period"] <= value)
                p = period(v, p[1] + DAY)
            if n:
                out[h, number] = n, met
    return out


def test_suspect_quantities_match_reference_sql(spark, sql_root, scratch):
    assert_same(mutations.suspect_quantities(spark, sql_root, output=scratch), sql_root, oracles.oracle_sql("suspect_quantities"))
