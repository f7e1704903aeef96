"""Text sources and sinks on files written here: bytes, order across part files, overwrite and refusal."""

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from linetally.plans import articles, costs
from linetally.plans.articles import top_articles_files
from linetally.plans.costs import secondary_sort_files
from linetally.plans.words import word_count_files
from linetally.sinks import OutputOverlapsInput, sink_key_clustered, sink_kv_text, sink_overwrite
from linetally.sources import scan_text_lines


def read_parts(path):
    out = []
    for name in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(name, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_text_reader_line_ends_bom_hidden_and_gzip(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "wb") as fh:
        fh.write("\ufeff".encode() + b"a\r\nb\rc\n\nd")
    for hidden in ("_x", ".y"):
        with open(os.path.join(folder, hidden), "w") as fh:
            fh.write("hidden\n")
    with gzip.open(os.path.join(folder, "g.gz"), "wt") as fh:
        fh.write("zipped line\n")
    lines = sorted(r.line for r in scan_text_lines(spark, folder).collect())
    assert lines == sorted(["a", "b", "c", "", "d", "zipped line"])


def test_kv_sink_writes_fields_unchanged(spark, scratch):
    rows = [("", "empty key"), (" padded ", ' quoted "v" '), ("k", ""), ("ключ", "значение"), (None, "null key")]
    df = spark.createDataFrame(rows, "k string, v string").coalesce(1)
    out = os.path.join(scratch, "kv")
    sink_kv_text(df, "k", "v", out)
    assert read_parts(out) == ["\tempty key", ' padded \t quoted "v" ', "k\t", "ключ\tзначение", "\tnull key"]


def test_overwrite_replaces_and_refuses_own_input(spark, scratch):
    out = os.path.join(scratch, "out")
    first = spark.createDataFrame([("old1",), ("old2",)], "line string")
    sink_overwrite(first, out)
    sink_overwrite(spark.createDataFrame([("new",)], "line string"), out)
    assert read_parts(out) == ["new"]
    src = os.path.join(scratch, "src")
    sink_overwrite(spark.createDataFrame([("keep me",)], "line string"), src)
    reread = spark.read.text(src).select(F.col("value").alias("line"))
    with pytest.raises(OutputOverlapsInput):
        sink_overwrite(reread, src)
    with pytest.raises(OutputOverlapsInput):
        sink_overwrite(reread, scratch)
    assert read_parts(src) == ["keep me"]


def test_clustered_write_one_file_per_key_sorted(spark, scratch):
    rows = [(f"acc{i % 13}", float((i * 7) % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "account string, cost double")
    out = os.path.join(scratch, "clustered")
    sink_key_clustered(df, "account", [F.col("cost").asc()], 4, out, value="cost")
    files = sorted(glob.glob(os.path.join(out, "part-*")))
    assert len(files) == 4
    seen = {}
    for name in files:
        with open(name, encoding="utf-8") as fh:
            lines = [line.split("\t") for line in fh.read().split("\n")[:-1]]
        keys = [(a.encode(), float(c)) for a, c in lines]
        assert keys == sorted(keys)
        for a, _ in lines:
            assert seen.setdefault(a, name) == name
    assert sum(1 for _ in seen) == 13


def test_word_count_file_to_file(spark, scratch):
    src = os.path.join(scratch, "corpus")
    os.makedirs(src)
    with open(os.path.join(src, "part.txt"), "w", encoding="utf-8") as fh:
        fh.write("b a  a\nB\n\n   \nzé a\n")
    out = os.path.join(scratch, "counts")
    word_count_files(spark, src, out)
    lines = read_parts(out)
    assert lines == ["\t2", "B\t1", "a\t3", "b\t1", "zé\t1"]
    with pytest.raises(OutputOverlapsInput):
        word_count_files(spark, src, src)
    assert os.path.exists(os.path.join(src, "part.txt"))


def test_top_articles_file_to_file(spark, scratch):
    src = os.path.join(scratch, "lists")
    os.makedirs(src)
    # Made-up ids; counts 5, 4, 4, 4, 2, 1.
    rows = ["a\t1\t2\t3\t4\t5", "b\t1\t2\t3\t4", "c\t1\t2\t3\t4", "d\t1\t2\t3\t4", "e\t1\t2", "f\t1"]
    with open(os.path.join(src, "lists.tsv"), "w") as fh:
        fh.write("\n".join(rows) + "\n")
    out = os.path.join(scratch, "top")
    top_articles_files(spark, src, out, n=2)
    assert read_parts(out) == ["5\ta,1,2,3,4,5", "4\tb,1,2,3,4", "4\tc,1,2,3,4", "4\td,1,2,3,4"]


def test_secondary_sort_file_to_file(spark, scratch):
    src = os.path.join(scratch, "costs")
    os.makedirs(src)
    with open(os.path.join(src, "costs.tsv"), "w") as fh:
        fh.write("a\t10\n a \t9.5\na\t9.5\tnote\na\t-1\nB\t1e7\n9\t1\n10\t1\n")
    out = os.path.join(scratch, "sorted")
    secondary_sort_files(spark, src, out)
    assert read_parts(out) == ["10\t1.0", "9\t1.0", "B\t1.0E7", "a\t-1.0", "a\t9.5", "a\t9.5", "a\t10.0"]
    with open(os.path.join(src, "costs.tsv"), "a") as fh:
        fh.write("a\tx\n")
    bad_out = os.path.join(scratch, "sorted-bad")
    with pytest.raises(Exception, match="Invalid cost record"):
        secondary_sort_files(spark, src, bad_out)
    assert read_parts(bad_out) == []


@pytest.mark.parametrize("accounts", [0, 2, 30])
def test_clustered_writer_gives_exactly_the_files_asked_for(spark, scratch, accounts):
    records = spark.range(accounts * 3).select((F.col("id") % max(accounts, 1)).cast("string").alias("account"), F.col("id").cast("double").alias("cost"))
    out = os.path.join(scratch, "clustered")
    for _ in range(2):
        sink_key_clustered(records, "account", ["cost"], 8, out)
    files = [name for name in os.listdir(out) if name.startswith("part-")]
    assert len(files) == 8
    held = [{line.split("\t")[0] for line in open(os.path.join(out, name))} for name in files]
    assert sum(map(len, held)) == len(set().union(*held)) == accounts


# List sizes of the 86 audience lines of the sample top-articles run, in the order the
# saved result lists them (largest first).
SAMPLE_LIST_SIZES = [
    2274, 1051, 296, 261, 204, 194, 182, 180, 178, 162, 139, 134, 120, 111, 74, 72, 71, 69, 52, 46, 44, 39, 38, 34,
    33, 27, 26, 25, 25, 24, 23, 22, 22, 22, 21, 19, 17, 17, 15, 15, 15, 14, 14, 14, 13, 12, 12, 11, 11, 10, 10, 10, 10, 10,
    9, 9, 9, 8, 6, 6, 5, 4, 4, 3, 3, 3, 3, 3, 2, 2, 2, 2, 2, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1,
]


def test_top_articles_reproduces_the_sample_run_shape(spark, scratch):
    # Made-up article and user ids with the sample's list sizes, in shuffled line order.
    import random

    rnd = random.Random(11)
    lines = []
    for i, size in enumerate(SAMPLE_LIST_SIZES):
        prefix = "3_" if i % 3 else "7_"
        users = [f"{rnd.getrandbits(60):015d}"[:15] for _ in range(size)]
        lines.append("\t".join([f"{prefix}{100000 + i}"] + users))
    rnd.shuffle(lines)
    src = os.path.join(scratch, "sample")
    os.makedirs(src)
    with open(os.path.join(src, "word"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    out = os.path.join(scratch, "result")
    top_articles_files(spark, src, out, n=100)
    written = read_parts(out)
    assert [int(line.split("\t")[0]) for line in written] == SAMPLE_LIST_SIZES
    payloads = {line.replace("\t", ",") for line in lines}
    assert {line.split("\t", 1)[1] for line in written} == payloads
    for line in written:
        count, payload = line.split("\t", 1)
        assert payload.count(",") == int(count)


def test_typed_loaders_read_text_files(spark, tmp_path):
    (tmp_path / "costs.txt").write_text("b\t2.5\na\t1\n")
    (tmp_path / "lists.txt").write_text("art\tu1\t\tu2\nlone\n")
    assert {tuple(r) for r in costs.load_costs(spark, str(tmp_path / "costs.txt")).collect()} == {("b", 2.5), ("a", 1.0)}
    found = articles.load_audience_lists(spark, str(tmp_path / "lists.txt")).select("article_id", "members")
    assert {r.article_id: r.members for r in found.collect()} == {"art": ["u1", "", "u2"], "lone": []}
