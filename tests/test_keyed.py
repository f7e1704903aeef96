"""Keyed-table upsert, lookup and write-batch audits on rows built here (all made up)."""

from linetally.operators import changed_keys, conflicting_writes, kv_get, kv_put, latest_writes, stale_writes, write_counts

STORE = [("k1", "old", 1), ("k2", "keep", 5)]
UPDATES = [(1, "k1", "new", 2), (2, "k2", "stale", 3), (3, "k3", "x", 4), (4, "k3", "y", 4), (4, "k3", "y", 4)]


def frames(spark):
    store = spark.createDataFrame(STORE, "k string, v string, seq bigint")
    updates = spark.createDataFrame(UPDATES, "update_id bigint, k string, v string, seq bigint")
    return store, updates


def test_put_newest_wins_and_ties_take_greatest_value(spark):
    store, updates = frames(spark)
    assert sorted(tuple(r) for r in kv_put(store, updates).collect()) == [("k1", "new", 2), ("k2", "keep", 5), ("k3", "y", 4)]


def test_put_is_idempotent_and_batch_independent(spark):
    store, updates = frames(spark)
    once = kv_put(store, updates)
    twice = kv_put(once, updates)
    first, second = updates.where("update_id <= 2"), updates.where("update_id > 2")
    split = kv_put(kv_put(store, first), second)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == sorted(map(tuple, split.collect()))


def test_get_exact_keys_and_nulls(spark):
    store, updates = frames(spark)
    keys = spark.createDataFrame([(1, "k1"), (2, "k1"), (3, "k9"), (4, None), (5, "K1"), (6, "k1 ")], "request_id bigint, k string")
    got = sorted((r.request_id, r.k, r.v) for r in kv_get(keys, kv_put(store, updates)).collect())
    assert got == [(1, "k1", "new"), (2, "k1", "new"), (3, "k9", None), (4, None, None), (5, "K1", None), (6, "k1 ", None)]


def test_write_audits(spark):
    store, updates = frames(spark)
    latest = sorted(tuple(r) for r in latest_writes(updates).collect())
    assert latest == [("k1", "new", 2, 1), ("k2", "stale", 3, 1), ("k3", "y", 4, 2)]
    changed = sorted(tuple(r) for r in changed_keys(store, updates).collect())
    assert changed == [("k1", "old", 1, "new", 2), ("k3", None, None, "y", 4)]
    stale = sorted(tuple(r) for r in stale_writes(store, updates).collect())
    assert stale == [(2, "k2", 3, 5)]
    conflicts = sorted(tuple(r) for r in conflicting_writes(updates).collect())
    assert conflicts == [("k3", 4, 2, "y")]
    assert sorted(tuple(r) for r in write_counts(updates).collect()) == [("k1", 1), ("k2", 1), ("k3", 2)]
