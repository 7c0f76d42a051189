"""Erasing closed accounts on made-up profiles."""

from __future__ import annotations

import json

from emporium.operators import privacy as P
from helpers import bronze_df, bronze_row


def test_only_profiles_of_closed_accounts_change_and_only_once(spark):
    # made-up people
    def event(n, user, topic="users_events", **more):
        return bronze_row(topic, {"event_id": f"e{n}", "event_timestamp": "2025-10-20T09:00:00+05:30", "user_id": user,
                                  "email": "ann@example.com", "full_name": "Ann", "is_active": n != 2, **more})

    bronze = bronze_df(spark, [event(1, "gone", city="Rome", phone="123"), event(2, "gone", signup_ts=""), event(3, "here", phone="5"),
                               event(4, "gone", "orders_events", order_id="o"), event(5, None), event(6, "GONE")])
    closed = spark.createDataFrame([("gone",)], "user_id string")
    once = P.erase_events(bronze, closed)
    rows, before = {r.event_id: r for r in once.collect()}, {r.event_id: r for r in bronze.collect()}
    assert {e for e in before if rows[e] != before[e]} == {"e1", "e2"} and len(rows) == 6
    assert json.loads(rows["e1"].payload) == {
        "event_id": "e1", "event_timestamp": "2025-10-20T09:00:00+05:30", "user_id": "gone", "email": "unknown@example.com",
        "full_name": "Unknown User", "is_active": True}
    assert sorted(P.erase_events(once, closed).collect()) == sorted(rows.values())


def test_the_newest_profile_decides(spark):
    kind = "user_id string, is_active boolean"
    silver = spark.createDataFrame([("back", True), ("left", False), (None, False)], kind)
    stored = spark.createDataFrame([("back", False), ("left", True), ("old", False), ("kept", True)], kind)
    assert sorted(r.user_id for r in P.closed_accounts(silver, stored).collect()) == ["left", "old"]
