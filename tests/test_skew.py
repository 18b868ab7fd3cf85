"""Hot keys: one conversation or one user holding most rows (made up for
these tests) gives the same answers as plain Python."""

import datetime as dt
import random
from vinca.operators import ratings as rt

T0 = dt.datetime(2024, 5, 1)


def test_hot_user_history_positions(spark):
    rows = [(7, f"u{i % 300}", 1.0 + i % 5, T0 + dt.timedelta(minutes=i % 450), i) for i in range(3000)]
    rows += [(u, "u1", 3.0, T0, 10_000 + u) for u in range(20)]
    current = rt.latest_per_pair(spark.createDataFrame(
        rows, "user_id long, item_url string, value double, ts timestamp, seq long"))
    catalog = spark.createDataFrame([(f"u{i}", f"name {i}", "icon") for i in range(300)],
                                    "url string, name string, icon_url string")
    got = rt.rating_history(current.repartition(8), catalog).collect()
    by_user = {}
    for r in current.collect():
        by_user.setdefault(r["user_id"], []).append(r)
    want = set()
    for u, rs in by_user.items():
        for pos, r in enumerate(sorted(rs, key=lambda r: (r["ts"], r["seq"]), reverse=True), start=1):
            want.add((u, pos, r["item_url"]))
    assert {(r["user_id"], r["pos"], r["item_url"]) for r in got} == want
    assert max(r["pos"] for r in got if r["user_id"] == 7) == 300


def test_salted_event_lookup(spark):
    """One title and one user hold most events; the answer does not change."""
    events = spark.createDataFrame(
        [(i, T0, "ann" if i % 9 else "nobody", "Chess" if i % 7 else None, "rating", str(i % 6)) for i in range(900)],
        "seq long, ts timestamp, username string, item_name string, interaction_type string, raw_value string")
    accounts = spark.createDataFrame([(1, "ann"), (2, "bob")], "user_id long, username string")
    index = spark.createDataFrame([("chess", "u1", "Chess", 0)], "name_key string, url string, name string, row_pos long")
    plain, salted = (rt.classify_events(events, accounts, index, salts) for salts in (1, 8))
    assert sorted(map(str, salted.collect())) == sorted(map(str, plain.collect()))
    assert plain.schema == salted.schema and plain.where("status = 'ok'").count() > 500
