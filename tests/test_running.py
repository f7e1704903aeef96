"""Running aggregates and what is built on them, against plain Python on made-up rows with one group of a third of them."""

import collections
import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from linetally.operators import file_coverage, kv_get_as_of, kv_value_history, similar_sets, with_number, with_running
from linetally.plans import costs
from linetally.plans.articles import audience_changes

UTC = dt.timezone.utc


@pytest.fixture()
def many_partitions(spark):
    """Small shuffles stay apart, so that groups are split as they would be on large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def moment(n):
    return dt.datetime(2026, 10, 1, tzinfo=UTC) + dt.timedelta(minutes=n)


def test_running_aggregates_of_groups_split_over_tasks(many_partitions):
    rnd, spark = random.Random(1), many_partitions
    rows = [("hot" if i % 3 == 0 else rnd.choice(["a", "b", None]), i, float(rnd.randint(-9, 9))) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, i int, x double").repartition(5)
    result = with_running(df, ["g"], ["i"], including={"total": (F.sum, "x"), "place": (F.sum, F.lit(1))}, before={"high": (F.max, "x"), "low": (F.min, "x")}, whole={"rows": (F.sum, F.lit(1))})
    assert result.columns == ["g", "i", "x", "total", "place", "high", "low", "rows"]
    found = {r.i: r for r in result.collect()}
    sizes = collections.Counter(g for g, *_ in rows)
    seen = {}
    for g, i, x in rows:
        before = seen.setdefault(g, [])
        assert (found[i].high, found[i].low) == ((max(before), min(before)) if before else (None, None))
        before.append(x)
        assert (found[i].total, found[i].place, found[i].rows) == (sum(before), len(before), sizes[g])
    assert result.where("g = 'hot'").select(F.spark_partition_id()).distinct().count() > 1


def test_groups_that_fit_in_a_task_are_shuffled_once(many_partitions):
    rows = many_partitions.range(900).withColumn("g", F.col("id") % 90)
    result = with_running(rows, ["g"], ["id"], including={"place": (F.sum, F.lit(1))})
    assert result._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [r.place for r in result.where("g = 7").orderBy("id").collect()] == list(range(1, 11))


@pytest.fixture()
def cost_folder(many_partitions, scratch):
    """Made-up cost lines: an account with half of them, one with a single cost, copies, and lines that are no records."""
    rnd = random.Random(5)
    texts = [f"{rnd.choice(['hot', 'a', 'b', ''])}\t{rnd.choice([0.0, 1.5, 2.0, 2.5, 3.0, 90.0])}" if i % 2 else f"hot\t{rnd.randint(1, 9)}" for i in range(600)]
    texts += ["once\t5", "a\tInfinity", "b\t-Infinity", "b\tNaN", "endless\tInfinity", "a\t-70\tnote", "a", "a\tfive", "", "\t\t", None]
    rows = [(f"f{i % 3}", i, text, moment(i % 7)) for i, text in enumerate(texts)]
    rows += rows[::4] + rows[600:]
    many_partitions.createDataFrame(rows, "source_file string, byte_offset bigint, line string, file_time timestamp").repartition(3).write.parquet(f"{scratch}/cost_lines.parquet")
    records = {}
    for file, offset, text, time in sorted(set(rows), key=lambda r: (r[3], r[0], r[1])):
        account, cost, *_ = [*(text or "").split("\t"), "", ""]
        if cost not in ("", "five"):
            records.setdefault(account, []).append((file, offset, float(cost)))
    return scratch, records


def test_unusual_costs_take_every_line_once(many_partitions, cost_folder):
    folder, records = cost_folder
    expected = {}
    for account, costs_of in records.items():
        usual = sorted(c for *_, c in costs_of if math.isfinite(c))
        if usual:
            q1, q3 = usual[math.ceil(len(usual) / 4) - 1], usual[math.ceil(len(usual) * 3 / 4) - 1]
            low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            expected |= {(file, offset): (account, c, low, high) for file, offset, c in costs_of if c < low or c > high}
    result = costs.unusual_costs(many_partitions, folder)
    assert "parquet" not in result._jdf.queryExecution().executedPlan().toString().lower()  # the table is not read again
    found = result.collect()
    assert len(found) == len(expected) > 10 and {(r.source_file, r.byte_offset): tuple(r)[2:] for r in found} == expected


def test_account_statements_take_every_line_once(many_partitions, cost_folder):
    folder, records = cost_folder
    found = collections.defaultdict(list)
    for r in costs.account_running_totals(many_partitions, folder).orderBy("account", "entry").collect():
        found[r.account].append((r.source_file, r.byte_offset, str(r.cost), r.entry, str(r.total)))
    for account, costs_of in records.items():
        totals = itertools.accumulate(c for *_, c in costs_of)
        assert found.pop(account) == [(file, offset, str(c), i, str(total)) for i, ((file, offset, c), total) in enumerate(zip(costs_of, totals, strict=True), 1)]
    assert not found


def test_running_sums_carry_what_is_not_a_number(many_partitions):
    rows = [("g", i, math.inf if i == 40 else -math.inf if i == 60 else 1.0) for i in range(90)]
    df = many_partitions.createDataFrame(rows, "g string, i int, x double")
    found = [r.total for r in with_running(df, ["g"], ["i"], including={"total": (F.sum, "x")}).orderBy("i").collect()]
    assert found[39] == 40 and set(found[40:60]) == {math.inf} and all(map(math.isnan, found[60:]))
    assert with_number(df.limit(0), ["g"], ["i"]).count() == 0


def test_similar_sets_equal_comparing_all_pairs(many_partitions):
    """Sets of 0 to 12 members, near copies among them, and a member that a third of the sets have."""
    rnd = random.Random(2)
    sets = {f"s{i:03}": {rnd.randint(1, 60) for _ in range(rnd.randint(0, 12))} | ({0} if i % 3 == 0 else set()) for i in range(250)}
    for i in range(0, 60, 2):
        sets[f"c{i:03}"] = {m for m in sets[f"s{i:03}"] if rnd.random() > 0.2} | {rnd.randint(1, 60)}
    rows = [(item, str(m)) for item, members in sets.items() for m in members for _ in range(1 + (m == 3))] + [(None, "1"), ("s000", None)]
    df = many_partitions.createDataFrame(rows, "item string, member string").repartition(4)
    for part, whole in ((1, 2), (4, 5)):
        expected = {}
        names = sorted(name for name in sets if sets[name])
        for i, a in enumerate(names):
            for b in names[i + 1 :]:
                shared, together = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if shared * whole >= together * part:
                    expected[a, b] = (shared, together)
        found = [tuple(r) for r in similar_sets(df, "item", "member", part, whole).collect()]
        assert len(found) == len(expected) > 20 and {(a, b): rest for a, b, *rest in found} == {k: list(v) for k, v in expected.items()}


def test_a_popular_member_does_not_pair_up_all_sets(spark):
    """600 sets that share one member and nothing else: only rare members are joined on."""
    rows = spark.range(600).select(F.col("id").alias("item"), F.explode(F.array(F.lit(-1), F.col("id") * 2, F.col("id") * 2 + 1)).alias("member"))
    pairs = similar_sets(rows, "item", "member")
    assert pairs.count() == 0
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "place" in plan and "CartesianProduct" not in plan


def held_at(key, at, store, writes):
    known = [(seq, v) for k, v, seq in store if k == key] + [(seq, v) for k, v, seq, sent in writes if k == key and at is not None and sent <= at]
    return max(known, default=(None, None))


@pytest.fixture(scope="module")
def kept_values():
    rnd = random.Random(3)
    store = [("hot", "start", 5), ("idle", "kept", 1), ("a", "", 3)]
    writes = [(rnd.choice(["hot", "a", "b", "B"]) if i % 3 else "hot", f"v{rnd.randint(0, 4)}", rnd.randint(1, 400), moment(rnd.randint(0, 300))) for i in range(900)]
    return store, writes + writes[:20]


def kept_frames(spark, store, writes):
    return (
        spark.createDataFrame(store, "k string, v string, seq bigint"),
        spark.createDataFrame(writes, "k string, v string, seq bigint, updated_at timestamp").repartition(3),
    )


def test_lookups_get_what_the_key_held_when_asked(many_partitions, kept_values):
    store, writes = kept_values
    asked = [(i, k, moment(t)) for i, (k, t) in enumerate((k, t) for k in ("hot", "a", "b", "B", "idle", "none", None) for t in range(-5, 310, 7))]
    asked.append((9999, "hot", None))
    lookups = many_partitions.createDataFrame(asked, "request_id int, k string, asked_at timestamp")
    answered = kv_get_as_of(lookups, *kept_frames(many_partitions, store, writes))
    assert answered.columns == ["request_id", "k", "asked_at", "v", "seq"]
    found = {r.request_id: (r.seq, r.v) for r in answered.collect()}
    assert found == {i: held_at(k, at, store, writes) for i, k, at in asked}


def test_history_names_every_value_held(many_partitions, kept_values):
    store, writes = kept_values
    found = {}
    for k, v, seq, start, end in kv_value_history(*kept_frames(many_partitions, store, writes)).collect():
        found.setdefault(k, []).append((start and start.astimezone(UTC), end and end.astimezone(UTC), (seq, v)))
    for key in {k for k, *_ in store + writes}:
        expected, times = [], sorted({w[3] for w in writes if w[0] == key})
        for at in [None, *times]:
            value = held_at(key, at, store, writes)
            if value != (None, None) and (not expected or expected[-1][1] != value):
                expected.append((at, value))
        ends = [at for at, _ in expected[1:]] + [None]
        periods = sorted(found[key], key=lambda p: (p[0] is not None, p[0]))
        assert periods == [(at, end, value) for (at, value), end in zip(expected, ends, strict=True)]


def test_coverage_finds_holes_overlaps_and_null_lines(many_partitions):
    """One large file of a thousand lines with two holes, and small odd ones."""
    large = [("large", 10 * i, "123456789") for i in range(1000) if i not in (400, 401, 700)]
    rows = large + large[:5] + [("late", 7, "é"), ("late", 8, ""), ("late", 12, None), ("null", 0, None), ("null", 4, "x")]
    df = many_partitions.createDataFrame(rows, "source_file string, byte_offset bigint, line string")
    found = {r.source_file: tuple(r)[1:] for r in file_coverage(df).collect()}
    assert found == {"large": (997, 10_000, 30, 2), "late": (3, 13, 9, 2), "null": (2, 6, 3, 1)}


def test_audience_changes_between_exports(many_partitions):
    """An article with many exports, one with repeated and empty users, and one whose users all leave."""
    rnd = random.Random(4)
    exports = [("hot", {f"u{rnd.randint(0, 20)}" for _ in range(rnd.randint(0, 15))}) for _ in range(200)]
    exports += [("a", {"u1", "u2"}), ("a", set()), ("a", set()), ("a", {"u3"}), ("once", {"u1"})]
    rows = [("f", i, "\t".join([article, "", *users, *list(users)[:1]]), moment(i)) for i, (article, users) in enumerate(exports)]
    rows += [rows[3], ("f", 9000, "\t\t", moment(1))]
    df = many_partitions.createDataFrame(rows, "source_file string, byte_offset bigint, line string, file_time timestamp").repartition(3)
    expected, last = {}, {}
    for i, (article, users) in enumerate(exports):
        if article in last:
            expected[i] = (article, len(users - last[article]), len(last[article] - users), len(users & last[article]))
        last[article] = users
    found = audience_changes(df).collect()
    assert len(found) == len(expected) and {r.byte_offset: (r.article_id, r.joined, r.gone, r.stayed) for r in found} == expected
