"""Steps whose tasks must not need more memory when tables grow."""

import gc
import re
import tracemalloc
import weakref

import numpy as np

from vinca.operators import blocked, ratings


def test_a_worker_keeps_one_shard():
    kept = []

    class Shard:
        def load(self):
            items = blocked.ItemMatrix(*[np.zeros(1)] * 6, 1)
            kept.append(weakref.ref(items))
            return items

    for _ in range(4):
        blocked.loaded(Shard())
    gc.collect()
    assert sum(items() is not None for items in kept) == 1


def test_many_exact_products_take_little_memory():
    n, terms = 1000, 30
    items = blocked.ItemMatrix(np.arange(n), None, np.arange(n), np.arange(0, n * terms + 1, terms),
                               np.tile(np.arange(terms), n), np.ones(n * terms), terms)
    pairs = np.arange(200_000)
    tracemalloc.start()
    found = items.products(np.ones((10, terms)), pairs % 10, pairs % n)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == terms).all() and peak < 50e6


def test_a_longer_log_is_checked_in_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(ratings, "ROWS_PER_TASK", 100)
    log = spark.range(4000).selectExpr("id % 3900 seq", "timestamp'2024-01-01' ts", "id % 7 user_id",
                                       "concat('u', id % 5) item_url", "'view' interaction_type",
                                       "cast(null as double) value")
    checked = ratings.check_interactions(log, spark.range(6).toDF("user_id"),
                                         spark.range(4).selectExpr("concat('u', id) url"))
    checked.explain()
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(seq#\d+L?, 40\)", plan) and "SortMergeJoin" not in plan
    assert checked.count() == 3900


def test_streamed_events_are_not_sorted_for_lookups(spark, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = spark.range(100).selectExpr("id seq", "concat('n', id % 9) username")
        found = ratings.resolve_users(events, spark.range(5).selectExpr("id user_id", "concat('n', id) username"), salts=4)
        found.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert found.where("user_id is not null").count() == 56
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
