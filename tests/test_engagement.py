"""Inactivity sessions and the session funnel, checked against a brute-force Python sessioniser."""

import datetime as dt
import random

from pipekit.plans.engagement import session_funnel, sessions
from tests.support import assert_same_rows, spark_rows

T0 = dt.datetime(2026, 11, 2, 0, 0, tzinfo=dt.timezone.utc)
GAP = dt.timedelta(minutes=30)
TYPES = ["page_view", "add_to_cart", "purchase", "search", None]


def _brute_sessions(rows):
    by_user = {}
    for user, ts, etype, conv in rows:
        by_user.setdefault(user, []).append((ts, etype, conv))
    out = []
    for user, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        current = [evs[0]]
        for e in evs[1:]:
            if e[0] - current[-1][0] <= GAP:
                current.append(e)
            else:
                out.append((user, current))
                current = [e]
        out.append((user, current))
    result = []
    for user, evs in out:
        start, end = evs[0][0], evs[-1][0]
        result.append((user, start, end, (end - start) / dt.timedelta(seconds=1), len(evs),
                       sum(e[1] == "page_view" for e in evs), sum(e[1] == "add_to_cart" for e in evs),
                       sum(e[1] == "purchase" for e in evs), sum(bool(e[2]) for e in evs)))
    return result


def _rows(seed):
    rng = random.Random(seed)
    rows = []
    # One hot user with many events, clustered so sessions cross bucket edges.
    t = T0
    for _ in range(600):
        t += rng.choice([dt.timedelta(seconds=rng.randint(0, 600)), GAP, GAP + dt.timedelta(microseconds=1),
                         dt.timedelta(minutes=rng.randint(29, 95)), dt.timedelta(0)])
        etype = rng.choice(TYPES)
        rows.append(("hot", t, etype, etype == "purchase"))
    for u in range(40):
        t = T0 + dt.timedelta(minutes=rng.randint(0, 3000))
        for _ in range(rng.randint(1, 12)):
            t += dt.timedelta(minutes=rng.choice([0, 1, 29, 30, 31, 60]), seconds=rng.choice([0, 0, 59]))
            etype = rng.choice(TYPES)
            rows.append((f"user_{u}", t, etype, etype == "purchase"))
    # Exactly on a bucket edge and one microsecond either side.
    edge = T0 + 3 * GAP
    rows += [("edge", edge - dt.timedelta(microseconds=1), "page_view", False), ("edge", edge, "add_to_cart", False),
             ("edge", edge + GAP, "purchase", True), ("edge", edge + 2 * GAP + dt.timedelta(microseconds=1),
                                                      "page_view", False)]
    return rows


def test_sessions_match_brute_force(spark):
    for seed in (1, 2, 3):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, "user_id string, timestamp timestamp, event_type string, "
                                         "is_conversion boolean").repartition(7)
        expected = spark_rows(spark.createDataFrame(
            _brute_sessions(rows), "user_id string, session_start timestamp, session_end timestamp, "
            "duration_seconds double, events long, page_views long, add_to_carts long, purchases long, "
            "conversions long"))
        assert_same_rows(spark_rows(sessions(df)), expected)


def test_edge_rows_form_two_sessions(spark):
    edge = T0 + 3 * GAP
    rows = [r for r in _rows(1) if r[0] == "edge"]
    got = sessions(spark.createDataFrame(rows, "user_id string, timestamp timestamp, event_type string, "
                                              "is_conversion boolean")).orderBy("session_start")
    starts = [(r[0], r[1]) for r in got.selectExpr("unix_micros(session_start)", "events").collect()]

    def micros(t):
        return (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)

    assert starts == [(micros(edge) - 1, 3), (micros(edge + 2 * GAP) + 1, 1)]


def test_funnel_counts_steps_only_with_earlier_steps(spark):
    day = dt.date(2026, 11, 2)
    s = spark.createDataFrame([
        ("a", T0, T0, 0.0, 2, 1, 1, 0, 0),   # view + cart
        ("b", T0, T0, 0.0, 2, 0, 1, 1, 1),   # cart + purchase without a view: not in the funnel
        ("c", T0, T0, 0.0, 3, 1, 1, 1, 1),   # all three steps
        ("d", T0, T0, 0.0, 1, 1, 0, 0, 0),   # view only
    ], "user_id string, session_start timestamp, session_end timestamp, duration_seconds double, events long, "
       "page_views long, add_to_carts long, purchases long, conversions long")
    row = session_funnel(s).collect()[0]
    assert (row.session_date, row.sessions, row.viewed, row.carted, row.purchased, row.converted) == (day, 4, 3, 2, 1, 2)
    assert row.view_to_cart_rate == 2 / 3 and row.cart_to_purchase_rate == 0.5 and row.conversion_rate == 0.5
