"""Splitting, tokenizing and record parsing on small rows built here (all made up)."""

import math

import pytest
from pyspark.sql import Row

from linetally.functions import SPACE, TAB, field_count, fields, first_field, is_java_double, java_double, java_trim
from linetally.operators import (
    article_user_pairs,
    bad_cost_lines,
    list_size,
    scan_id_lists,
    strict_costs,
    tokenize_words,
    valid_costs,
    word_count,
)


def lines_df(spark, lines):
    return spark.createDataFrame([Row(source_file="f", byte_offset=i, line=v) for i, v in enumerate(lines)], "source_file string, byte_offset bigint, line string")


TOKEN_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("A a, a\tb", ["A", "a,", "a\tb"]),
]


@pytest.mark.parametrize("line,tokens", TOKEN_CASES)
def test_space_fields(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "line string").select(fields("line", SPACE).alias("f")).first().f
    assert got == tokens


def test_null_line_has_no_tokens(spark):
    df = lines_df(spark, [None, "x"])
    assert [r.word for r in tokenize_words(df).collect()] == ["x"]


def test_word_count_of_fixture_lines(spark):
    df = lines_df(spark, [line for line, _ in TOKEN_CASES])
    got = sorted((r.word, r.n) for r in word_count(df).collect())
    assert got == [("", 3), ("A", 1), ("a", 5), ("a\tb", 1), ("a,", 1), ("b", 2)]


def test_counts_sum_to_tokens(spark):
    df = lines_df(spark, [line for line, _ in TOKEN_CASES] + ["x y z", "é é", None])
    total = sum(r.n for r in word_count(df).collect())
    assert total == tokenize_words(df).count()


def test_no_break_space_and_accents_stay_distinct(spark):
    # Composed and decomposed accents are different words; a no-break space is inside a token.
    df = lines_df(spark, ["x\u00a0y \u00e9 e\u0301"])
    assert sorted(r.word for r in tokenize_words(df).collect()) == sorted(["x\u00a0y", "\u00e9", "e\u0301"])


AUDIENCE_CASES = [
    ("a\tu1\tu2", 2, "a,u1,u2", "a", ["u1", "u2"]),
    ("a\tu3", 1, "a,u3", "a", ["u3"]),
    ("b\tu1\tu1", 2, "b,u1,u1", "b", ["u1", "u1"]),
    ("c\t\tu1", 2, "c,,u1", "c", ["", "u1"]),
    ("d\tu1\t\t", 1, "d,u1,,", "d", ["u1"]),
    ("e", 0, "e", "e", []),
    ("", 0, "", "", []),
    ("\t\t", 0, ",,", None, []),
    (" 3_1\tU\tu", 2, " 3_1,U,u", " 3_1", ["U", "u"]),
]


def test_audience_rows(spark):
    df = lines_df(spark, [c[0] for c in AUDIENCE_CASES])
    sized = {r.byte_offset: r for r in list_size(df).collect()}
    parsed = {r.byte_offset: r for r in scan_id_lists(df).collect()}
    for i, (line, count, payload, article, members) in enumerate(AUDIENCE_CASES):
        assert sized[i].user_count == count, line
        assert sized[i].payload == payload, line
        assert sized[i].article_id == article, line
        assert parsed[i].members == members, line
        assert parsed[i].line == line


def test_field_count_matches_split(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(c[0],) for c in AUDIENCE_CASES], "line string")
    sizes = df.select(F.size(fields("line", TAB)).cast("long").alias("a"), field_count("line", TAB).alias("b"))
    for r in sizes.collect():
        assert r.a == r.b


def test_pairs_count_equals_user_count_sum(spark):
    df = lines_df(spark, [c[0] for c in AUDIENCE_CASES])
    assert article_user_pairs(df).count() == sum(c[1] for c in AUDIENCE_CASES)


def test_first_field(spark):
    df = spark.createDataFrame([("a\tb",), ("\tb",), ("",), ("\t",), (None,)], "line string")
    assert [r.f for r in df.select(first_field("line", TAB).alias("f")).collect()] == ["a", "", "", None, None]


JAVA_NUMBERS = [
    ("10", 10.0),
    ("9.5", 9.5),
    ("-1", -1.0),
    ("1e7", 1e7),
    ("1.2340e+02", 123.4),
    ("2d", 2.0),
    ("1.5D", 1.5),
    ("1.1f", 1.1),
    ("0x1p3", 8.0),
    ("0X1.8P1", 3.0),
    ("+5", 5.0),
    ("007.50", 7.5),
    ("-0.0", -0.0),
    (".5", 0.5),
    ("5.", 5.0),
    ("NaN", math.nan),
    ("-Infinity", -math.inf),
    ("Infinity", math.inf),
]
NOT_NUMBERS = ["n/a", "12,50", "1.2.3", "€14.00", "null", "- 5", "", "nan", "inf", "Inf", "0x1", "1e", "e5", "."]


def test_java_double_grammar(spark):
    rows = [(t,) for t, _ in JAVA_NUMBERS] + [(t,) for t in NOT_NUMBERS]
    got = spark.createDataFrame(rows, "t string").select("t", java_double("t").alias("v"), is_java_double("t").alias("ok")).collect()
    expected = dict(JAVA_NUMBERS)
    for r in got:
        if r.t in expected:
            want = expected[r.t]
            assert r.ok, r.t
            assert (math.isnan(r.v) and math.isnan(want)) or (r.v == want and math.copysign(1, r.v) == math.copysign(1, want)), r.t
        else:
            assert not r.ok and r.v is None, r.t


def test_java_trim(spark):
    df = spark.createDataFrame([("\u000b a b \u0000\t",), (" x ",)], "t string")
    assert [r.t for r in df.select(java_trim("t").alias("t")).collect()] == ["a b", " x "]


COST_CASES = ["a\t10", " a \t9.5", "a\t9.5\tnote", "a\t-1", "B\t1e7", "9\t1", "10\t1"]


def test_cost_records(spark):
    df = lines_df(spark, COST_CASES)
    got = sorted((r.account, r.cost) for r in valid_costs(df).collect())
    assert got == sorted([("a", 10.0), ("a", 9.5), ("a", 9.5), ("a", -1.0), ("B", 1e7), ("9", 1.0), ("10", 1.0)])


@pytest.mark.parametrize("bad", ["a", "a\t", "a\tx", ""])
def test_bad_cost_line_fails_even_a_count(spark, bad):
    df = lines_df(spark, COST_CASES + [bad])
    with pytest.raises(Exception, match="Invalid cost record"):
        strict_costs(df).count()
    with pytest.raises(Exception, match="Invalid cost record"):
        strict_costs(df).collect()


def test_quarantine_reasons(spark):
    df = lines_df(spark, COST_CASES + ["a", "a\t", "a\tx", "", "\t\t", None])
    reasons = sorted((r.line, r.reason) for r in bad_cost_lines(df).collect() if r.line is not None)
    assert reasons == sorted([("a", "missing cost"), ("a\t", "missing cost"), ("a\tx", "bad cost"), ("", "missing cost"), ("\t\t", "missing cost")])
    assert valid_costs(df).count() + bad_cost_lines(df).count() == df.count()
