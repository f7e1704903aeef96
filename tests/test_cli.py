"""The command-line jobs, run in a separate process on files written here (all made up)."""

import glob
import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def read_parts(path):
    out = []
    for name in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(name, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_word_count_and_secondary_sort_from_the_command_line(scratch):
    corpus, costs = os.path.join(scratch, "corpus"), os.path.join(scratch, "costs")
    os.makedirs(corpus)
    os.makedirs(costs)
    with open(os.path.join(corpus, "a.txt"), "w") as fh:
        fh.write("b a  a\n")
    with open(os.path.join(costs, "c.tsv"), "w") as fh:
        fh.write("b\t2\na\t10\na\t-1\n")
    env = dict(os.environ, PYTHONPATH=ROOT, PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    lists = os.path.join(scratch, "lists")
    os.makedirs(lists)
    with open(os.path.join(lists, "l.tsv"), "w") as fh:
        fh.write("x\tu1\tu2\ny\tu1\nz\tu1\n")
    store, updates = os.path.join(scratch, "store.parquet"), os.path.join(scratch, "updates.parquet")
    import pyarrow as pa
    import pyarrow.parquet as pq

    pq.write_table(pa.table({"k": ["k1", "k2"], "v": ["old", "keep"], "seq": [1, 5]}), store)
    pq.write_table(pa.table({"update_id": [1, 2], "k": ["k1", "k2"], "v": ["new", "stale"], "seq": [2, 3]}), updates)
    dated = os.path.join(scratch, "dated.parquet")
    times = pa.array([1_790_000_000, 1_795_000_000], pa.timestamp("s", tz="UTC"))
    pq.write_table(pa.table({"k": ["k1", "k1"], "v": ["month 1", "month 2"], "seq": [2, 3], "updated_at": times}), dated)
    keys = os.path.join(scratch, "keys.parquet")
    pq.write_table(pa.table({"k": ["k1", "absent", "k1"]}), keys)
    script = (
        "from linetally.__main__ import run;"
        f"run(['word-count', {corpus!r}, {os.path.join(scratch, 'wc')!r}]);"
        f"run(['secondary-sort', {costs!r}, {os.path.join(scratch, 'ss')!r}]);"
        f"run(['top-articles', {lists!r}, {os.path.join(scratch, 'top')!r}, '--n', '2']);"
        f"run(['kv-put', {store!r}, {updates!r}, {os.path.join(scratch, 'store2')!r}]);"
        f"run(['kv-get', {os.path.join(scratch, 'store2')!r}, {keys!r}, {os.path.join(scratch, 'found')!r}]);"
        f"run(['kv-versions', {store!r}, {dated!r}, {os.path.join(scratch, 'versions')!r}]);"
        f"run(['kv-get', {os.path.join(scratch, 'versions', 'version=1')!r}, {keys!r}, {os.path.join(scratch, 'found1')!r}])"
    )
    subprocess.run([sys.executable, "-c", script], check=True, env=env, timeout=600, capture_output=True)
    assert read_parts(os.path.join(scratch, "wc")) == ["\t1", "a\t2", "b\t1"]
    assert read_parts(os.path.join(scratch, "ss")) == ["a\t-1.0", "a\t10.0", "b\t2.0"]
    assert read_parts(os.path.join(scratch, "top")) == ["2\tx,u1,u2", "1\ty,u1", "1\tz,u1"]
    saved = pq.read_table(os.path.join(scratch, "store2")).to_pylist()
    assert sorted((r["k"], r["v"], r["seq"]) for r in saved) == [("k1", "new", 2), ("k2", "keep", 5)]
    assert sorted(read_parts(os.path.join(scratch, "found"))) == ["absent\t", "k1\tnew", "k1\tnew"]
    assert sorted(read_parts(os.path.join(scratch, "found1"))) == ["absent\t", "k1\tmonth 1", "k1\tmonth 1"]
