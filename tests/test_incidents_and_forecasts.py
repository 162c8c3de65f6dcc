"""Incidents against a plain replay of the warnings, and forecasts of series whose future is known."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fieldpulse.operators import incidents
from fieldpulse.plans import access


def test_warnings_fall_into_incidents_across_days(spark):
    rng = random.Random(3)  # the warnings are made up for the test
    start = datetime(2025, 3, 1, 22, tzinfo=timezone.utc)
    times = [(u, start + timedelta(minutes=rng.choice([0, 30, 31]) * i)) for u in (1, 2, None) for i in range(120)]
    times += [(3, start + timedelta(minutes=25 * i)) for i in range(200)]  # one incident that lasts for days
    rows = [(rng.choice(incidents.KINDS), i, u, t, rng.choice(["a", "b", None])) for i, (u, t) in enumerate(times) if u]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "kind string, id long, user_id long, created_at timestamp, ip_address string")
    expected, last = {}, {}
    for kind, _, user, at, ip in sorted(rows, key=lambda r: (r[2], r[3])):
        if user not in last or at - last[user][1] > timedelta(minutes=30):
            last[user] = (at, at)
        last[user] = (last[user][0], at)
        incident = expected.setdefault((user, last[user][0]), [at, [], set()])
        incident[0] = at
        incident[1].append(kind)
        incident[2] |= {ip} - {None}
    found = {
        (r.user_id, r.started_at.astimezone(timezone.utc)): (r.ended_at.astimezone(timezone.utc), r.warnings, *[r[k] for k in incidents.KINDS], r.addresses)
        for r in incidents.incidents(incidents.with_incidents(df)).collect()
    }
    assert found == {k: (end, len(kinds), *[kinds.count(x) for x in incidents.KINDS], len(ips)) for k, (end, kinds, ips) in expected.items()}
    assert len([k for k in found if k[0] == 3]) == 1


def test_every_warning_about_an_account_is_in_one_incident(spark, sf001, scratch_dir):
    found = access.access_incident_run(spark, sf001, f"{scratch_dir}/out").agg(*[F.sum(c).alias(c) for c in ("warnings", *incidents.KINDS)]).first()
    switches = access.suspicious_logins(spark, sf001).count()
    denied = access.permission_audit(spark, sf001).filter("not allowed and user_id is not null").count()
    assert found.warnings == sum(found[k] for k in incidents.KINDS)
    assert (found.suspicious_logins, found.denied_actions) == (switches, denied)
